"""Sparse incidence matrix of documents by word n-grams (shingles), with singleton columns pruned.

Nearly all shingles occur in only one document and cannot contribute to an overlap. To find them,
column counts are pre-aggregated per row block and summed per column block, and totals above 1 are
joined back to the row blocks. Counts are shuffled as arrays, at a few bytes each, and even the most
frequent shingle is sent only once per row block.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapewick.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    row_indices,
    concat_ranges,
    to_list_array,
)
from tapewick.llm.frames import block_count, hash_block_id, total_text_bytes
from tapewick.llm.words import TokenizedTexts, hash_to_bucket, rolling_hashes, mix64

BLOCK_BYTES = 4 * 2**20

_COUNTS_SCHEMA = (
    "row_block int, column_block int, columns array<int>, counts array<int>"
)
_SHINGLE_ROWS_SCHEMA = "doc_id bigint, n_shingles bigint, digest array<bigint>, shared array<bigint>, prefix_length bigint"


def find_shared_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document, with the size (`n_shingles`) and 128-bit `digest` of its shingle set.

    `shared` holds the 64-bit hashes of shingles that may also occur in other documents, rarest
    first. Any two rows that meet `threshold` have a common hash within their first `prefix_length`
    entries. `shared` is empty if a row has too few shared shingles to meet the threshold.
    """
    n_blocks = block_count(texts.sparkSession, total_text_bytes(texts), BLOCK_BYTES)
    row_blocks = texts.withColumn(
        "row_block", hash_block_id(n_blocks, "doc_id")
    ).groupBy("row_block")
    partial_counts = row_blocks.applyInArrow(
        lambda block: _count_columns(block, width, n_blocks), _COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("column_block").applyInArrow(
        _find_repeated_columns, _COUNTS_SCHEMA
    )
    cogrouped = row_blocks.cogroup(totals.groupBy("row_block"))
    return cogrouped.applyInArrow(
        lambda block, counts: _prune_unique_shingles(
            block, counts, width, n_blocks, threshold
        ),
        _SHINGLE_ROWS_SCHEMA,
    )


def build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their offsets. A text under `width` words is one shingle."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams, counts = words.ngrams(hashes, width)
    offsets = lengths_to_offsets(np.maximum(counts, words.counts > 0))
    shingles = np.empty(offsets[-1], np.uint64)
    shingles[concat_ranges(offsets[:-1], counts)] = ngrams
    for length in range(1, width):
        short_rows = np.flatnonzero(words.counts == length)
        shingles[offsets[short_rows]] = rolling_hashes(
            hashes[concat_ranges(words.bounds[short_rows], words.counts[short_rows])],
            length,
        )[::length]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _shingle_column_ids(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Pack each shingle's block and low 32 bits into a column id. Collisions are safe: they only inflate counts."""
    return (hash_to_bucket(shingles, n_blocks) << 32) | (shingles & 0xFFFFFFFF)


def _count_columns(rows: pa.Table, width: int, n_blocks: int) -> pa.Table:
    columns, counts = np.unique(
        _shingle_column_ids(build_shingle_sets(rows["text"], width)[0], n_blocks),
        return_counts=True,
    )
    column_blocks, lengths = np.unique(columns >> 32, return_counts=True)
    return pa.table(
        {
            "row_block": pa.repeat(rows["row_block"][0], len(column_blocks)),
            "column_block": column_blocks.astype(np.int32),
            "columns": to_list_array(
                columns.astype(np.int32), lengths_to_offsets(lengths)
            ),
            "counts": to_list_array(
                counts.astype(np.int32), lengths_to_offsets(lengths)
            ),
        }
    )


def _find_repeated_columns(received: pa.Table) -> pa.Table:
    columns, offsets = from_list_array(received["columns"])
    indices = pa.array(columns).dictionary_encode().indices.to_numpy()
    totals = np.bincount(indices, from_list_array(received["counts"])[0])[indices]
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, offsets)
    result = {
        "row_block": received["row_block"],
        "column_block": received["column_block"],
        "columns": to_list_array(columns[repeated], offsets),
        "counts": to_list_array(
            totals[repeated].clip(max=2**31 - 1).astype(np.int32), offsets
        ),
    }
    return pa.table(result).filter(np.diff(offsets) > 0)


def _lookup_frequencies(columns: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each column's document frequency in `totals`, defaulting to 1."""
    low_bits, offsets = from_list_array(totals["columns"])
    block_ids = np.repeat(
        totals["column_block"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    indices = pc.index_in(
        columns, pa.array((block_ids << 32) | low_bits.view(np.uint32))
    )
    return pc.fill_null(
        pa.array(from_list_array(totals["counts"])[0]).take(indices), 1
    ).to_numpy()


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = shingles.cumsum(), mix64(shingles).cumsum()
    return to_list_array(
        np.diff(prefix_sums[offsets], axis=0).ravel().view(np.int64),
        2 * np.arange(len(offsets)),
    )


def _prune_unique_shingles(
    rows: pa.Table, totals: pa.Table, width: int, n_blocks: int, threshold: Fraction
) -> pa.Table:
    shingles, offsets = build_shingle_sets(rows["text"], width)
    sizes = np.diff(offsets)
    row_ids = row_indices(sizes)
    frequency = _lookup_frequencies(_shingle_column_ids(shingles, n_blocks), totals)
    n_shared = np.bincount(row_ids[frequency > 1], minlength=len(sizes))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)
    shared_indices = np.flatnonzero((frequency > 1) & is_candidate[row_ids])
    # Each row is already sorted by hash, so a stable sort breaks frequency ties by hash.
    shared_indices = shared_indices[
        np.argsort(
            (row_ids[shared_indices] << 32) | frequency[shared_indices], kind="stable"
        )
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "digest": _compute_digests(shingles, offsets),
            "shared": to_list_array(
                shingles[shared_indices].view(np.int64),
                lengths_to_offsets(n_shared * is_candidate),
            ),
            "prefix_length": (n_shared - min_overlap + 1) * is_candidate,
        }
    )
