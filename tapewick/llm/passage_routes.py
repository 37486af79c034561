"""Candidate generation for passage deduplication, avoiding an all-pairs comparison.

A route pairs a passage with an earlier passage that it may duplicate. Documents are split into
passages that overlap by one word less than a window, so each window belongs to exactly one passage.
Windows are grouped by 64-bit fingerprint, and each passage is paired with the first passage to
contain each of its windows.

Each batch of texts is deduplicated before the shuffle, so even the most frequent window is shuffled
only once per batch. The same route is emitted by every bucket that contains one of its windows, so
routes are also packed into arrays until they are deduplicated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewick.llm.arrays import (
    split_batches_by_bytes,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from tapewick.llm.frames import block_count, total_text_bytes
from tapewick.llm.words import TokenizedTexts, hash_to_bucket, pair_hashes

BATCH_BYTES = 4 * 2**20

_WINDOWS_SCHEMA = (
    "bucket int, fingerprint array<bigint>, doc_id array<bigint>, passage array<int>"
)
_BUCKETED_ROUTES_SCHEMA = "bucket int, doc_id array<bigint>, passage array<int>, source_id array<bigint>, source_passage array<int>"
_ROUTES_SCHEMA = "doc_id bigint, passage int, source_id bigint, source_passage int"


def find_routes(texts: DataFrame, window: int, passage_windows: int) -> DataFrame:
    """Return distinct pairs of a passage (`doc_id`, `passage`) and an earlier one (`source_id`, `source_passage`).

    Passage n of a document contains `passage_windows` windows, starting at word n * `passage_windows`.
    """
    num_buckets = block_count(texts.sparkSession, total_text_bytes(texts), BATCH_BYTES)
    partition_fn = partial(_partition_windows, window, passage_windows, num_buckets)
    # Sort within partitions so that a retried task produces the same batches.
    windows_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        partition_fn, _WINDOWS_SCHEMA
    )
    routes_df = windows_df.groupBy("bucket").applyInArrow(
        lambda windows: _route_bucket(windows, num_buckets), _BUCKETED_ROUTES_SCHEMA
    )
    return routes_df.groupBy("bucket").applyInArrow(
        lambda routes: _deduplicate_entries(_flatten_bucket(routes)), _ROUTES_SCHEMA
    )


def _partition_by_hash(
    entries: dict[str, np.ndarray], hashes: np.ndarray, num_buckets: int
) -> pa.Table:
    """Hash-partition the entries into one row per non-empty bucket, with each column's values as an array."""
    bucket_ids = hash_to_bucket(hashes, num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    list_columns = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in entries.items()
    }
    return pa.table({"bucket": unique_buckets.astype(np.int32), **list_columns})


def _flatten_bucket(bucket: pa.Table) -> dict[str, np.ndarray]:
    """Flatten a bucket's list columns into one array per column."""
    return {
        name: from_list_array(bucket[name])[0]
        for name in bucket.column_names
        if name != "bucket"
    }


def _deduplicate_entries(entries: dict[str, np.ndarray]) -> pa.Table:
    return pa.table(entries).group_by(list(entries), use_threads=False).aggregate([])


def _find_first_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Return the indices of first occurrences and the routes from later documents to them.

    For each fingerprint, one index is returned per passage containing it in the document with the lowest id.
    """
    order = np.argsort(fingerprints)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.diff(fingerprints[order]) != 0
    group_ids = np.cumsum(is_group_start) - 1
    sorted_doc_ids = doc_ids[order]
    is_later_doc = (
        sorted_doc_ids
        != np.minimum.reduceat(sorted_doc_ids, np.flatnonzero(is_group_start))[
            group_ids
        ]
    )
    first_idx = np.full(is_group_start.sum(), len(order))
    min_doc_idx = order[~is_later_doc]
    min_doc_groups = group_ids[~is_later_doc]
    np.minimum.at(first_idx, min_doc_groups, min_doc_idx)
    repeat_idx = np.flatnonzero(
        passages[min_doc_idx] != passages[first_idx[min_doc_groups]]
    )
    _, unique_idx = np.unique(
        (min_doc_groups[repeat_idx] << 32) | passages[min_doc_idx[repeat_idx]],
        return_index=True,
    )
    duplicate_idx = order[is_later_doc]
    source_idx = first_idx[group_ids[is_later_doc]]
    routes = {
        "doc_id": doc_ids[duplicate_idx],
        "passage": passages[duplicate_idx],
        "source_id": doc_ids[source_idx],
        "source_passage": passages[source_idx],
    }
    return np.append(
        first_idx, min_doc_idx[repeat_idx[unique_idx]]
    ), _deduplicate_entries(routes)


def _routes_to_windows(routes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each known route as a synthetic window shared only by its two passages."""
    doc_id, passage, source_id, source_passage = (
        column.to_numpy() for column in routes.columns
    )
    endpoint_hashes = _passage_hashes(doc_id, passage), _passage_hashes(
        source_id, source_passage
    )
    return (
        np.tile(pair_hashes(*endpoint_hashes), 2),
        np.append(doc_id, source_id),
        np.append(passage, source_passage),
    )


def _partition_windows(
    window: int, passage_windows: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        words = TokenizedTexts(batch["text"])
        hashes, counts = words.ngrams(words.hashes(), window)
        passage_ids = (concat_ranges(0, counts) // passage_windows).astype(np.int32)
        windows = hashes, np.repeat(batch["doc_id"].to_numpy(), counts), passage_ids
        first_idx, routes = _find_first_occurrences(*windows)
        first_idx.sort()
        fingerprints, doc_ids, passages = (
            np.append(real[first_idx], synthetic)
            for real, synthetic in zip(windows, _routes_to_windows(routes), strict=True)
        )
        entries = {
            "fingerprint": fingerprints.view(np.int64),
            "doc_id": doc_ids,
            "passage": passages,
        }
        yield from _partition_by_hash(entries, fingerprints, buckets).to_batches()


def _route_bucket(windows: pa.Table, buckets: int) -> pa.Table:
    routes = _find_first_occurrences(*_flatten_bucket(windows).values())[1]
    entries = {name: routes[name].to_numpy() for name in routes.column_names}
    return _partition_by_hash(
        entries, _passage_hashes(entries["doc_id"], entries["passage"]), buckets
    )


def _passage_hashes(doc_ids: np.ndarray, passages: np.ndarray) -> np.ndarray:
    return pair_hashes(doc_ids, passages.astype(np.int64))
