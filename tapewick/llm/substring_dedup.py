"""Remove long passages duplicated from earlier documents, using per-shard suffix automata.

The reference is the text that later documents may duplicate. It is partitioned into bounded-size
shards, and each shard's automaton is built in a Spark task. Documents are streamed through the automata
to compute matching statistics, and every maximal match of at least `window` words is removed.

Matching every passage against every shard would take quadratic time, so `passage_routes` first selects
the candidate shards for each passage. Removal depends only on exact word matches in the automata. A
small reference is broadcast; a larger one is shuffled so that tasks receive only the shards they need.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    octet_length,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapewick.llm.arrays import split_batches_by_bytes, lengths_to_offsets
from tapewick.llm.frames import (
    block_count,
    hash_block_id,
    explode_range,
    split_words,
    texts_by_id,
)
from tapewick.llm.passage_routes import BATCH_BYTES, find_routes
from tapewick.llm.staging import StagingArea, materialize
from tapewick.llm.suffix_automaton import AUTOMATON_SCHEMA, SuffixAutomaton
from tapewick.llm.words import TokenizedTexts

SHARD_BYTES = 2**20
# An automaton is typically about 7 times the size of its text, and at most 35 times.
MAX_BROADCAST_BYTES = 4 * 2**20
# Broadcast up to this many routes or removed spans (at most 200 bytes each) to avoid shuffling the texts.
MAX_BROADCAST_ENTRIES = 500_000

_SPAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "first": pa.int64(), "last": pa.int64()}
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    windows_per_passage: int = 512,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from each document (`doc_id`, `text`) every `window`-word sequence also found in one with a lower id.

    Words are split on ASCII whitespace and compared in the original texts without normalization.
    Returns one row per document: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    (zero-based `first` and `last` word indices) and the remaining `text` with its spacing preserved.
    The automata are broadcast if the reference text is at most `max_broadcast_bytes`; this does not
    affect the result.

    Duplicates within a document are kept. Null text has no words and stays null. Rows with a null
    id are dropped, and duplicate ids are deduplicated by keeping the minimum text. Other columns
    are ignored. Empty input produces empty output.
    """
    spark = documents.sparkSession
    texts = texts_by_id(documents)
    with StagingArea(spark) as staging:
        routes = staging.store(find_routes(texts, window, windows_per_passage))
        passages = staging.store(
            _extract_passages(texts, routes, window, windows_per_passage)
        )
        reference = passages.where("is_reference")
        reference_bytes = reference.agg(F.sum("bytes")).first()[0] or 0
        n_shards = block_count(spark, reference_bytes, SHARD_BYTES)
        sharded = reference.select(
            "doc_id",
            "first",
            "text",
            hash_block_id(n_shards, "doc_id", "passage").alias("shard"),
        )
        grouped_by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
        automata = grouped_by_shard.applyInArrow(
            _build_shard, f"shard int, {AUTOMATON_SCHEMA}"
        )
        if reference_bytes <= max_broadcast_bytes:
            matches = _match_broadcast(
                _replicate_to_source_shards(passages, n_shards), automata, window
            )
        else:
            matches = _match_shuffled(
                _replicate_to_source_shards(passages, n_shards),
                automata,
                window,
                staging,
            )
        unmerged_spans = matches.groupBy("doc_id").agg(
            collect_set(struct("first", "last")).alias("spans")
        )
        spans = materialize(
            unmerged_spans.mapInArrow(_merge_spans, unmerged_spans.schema)
        )
    spans = _broadcast_if_small(spans, spans.agg(F.sum(size("spans"))).first()[0] or 0)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_CLEANED_SCHEMA)
    )


def _broadcast_if_small(df: DataFrame, n_entries: int) -> DataFrame:
    return broadcast(df) if n_entries <= MAX_BROADCAST_ENTRIES else df


def _extract_passages(
    texts: DataFrame, routes: DataFrame, window: int, windows_per_passage: int
) -> DataFrame:
    """Extract the query and source passages of each route, joining their words with single spaces."""
    queries = routes.select(
        "doc_id", "passage", struct("source_id", "source_passage").alias("source")
    )
    endpoints = queries.union(
        routes.select("source_id", "source_passage", lit(None)).distinct()
    )
    passage_roles = endpoints.groupBy("doc_id", "passage").agg(
        bool_or(col("source").isNull()).alias("is_reference"),
        collect_list("source").alias("sources"),
    )
    passages_by_doc = passage_roles.groupBy("doc_id").agg(
        collect_list(struct("passage", "is_reference", "sources")).alias("wanted")
    )
    word_offset = col("passage") * windows_per_passage
    text = array_join(
        F.slice("words", word_offset + 1, windows_per_passage + window - 1), " "
    )
    return (
        texts.join(_broadcast_if_small(passages_by_doc, routes.count()), "doc_id")
        .select("doc_id", "wanted", split_words("text").alias("words"))
        .select("doc_id", "words", inline("wanted"))
        .select(
            "doc_id",
            "passage",
            "is_reference",
            "sources",
            word_offset.alias("first"),
            text.alias("text"),
        )
        .withColumn("bytes", octet_length("text") + 1)
    )


def _replicate_to_source_shards(passages: DataFrame, n_shards: int) -> DataFrame:
    """Replicate each passage once per shard that contains one of its sources."""
    source_shards = transform(
        "sources",
        lambda source: hash_block_id(
            n_shards, source["source_id"], source["source_passage"]
        ),
    )
    return passages.select(
        "doc_id",
        "first",
        "text",
        "bytes",
        explode(array_distinct(source_shards)).alias("shard"),
    )


def _word_lists(passages: pa.Table) -> pa.ListArray:
    return pc.split_pattern(passages["text"].combine_chunks(), " ")


def _build_shard(passages: pa.Table) -> pa.Table:
    passages = passages.sort_by([("doc_id", "ascending"), ("first", "ascending")])
    automaton = SuffixAutomaton.build(
        passages["doc_id"].to_numpy(), _word_lists(passages)
    )
    return pa.table({"shard": passages["shard"][:1], **automaton.to_row()})


def _match_broadcast(queries: DataFrame, automata: DataFrame, window: int) -> DataFrame:
    broadcast_automata = queries.sparkSession.sparkContext.broadcast(automata.toArrow())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_by_shard = {
            shard: row
            for row, shard in enumerate(broadcast_automata.value["shard"].to_pylist())
        }
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            shards = batch["shard"].to_numpy()
            for shard in np.unique(shards).tolist():
                automaton = SuffixAutomaton.from_row(
                    broadcast_automata.value, row_by_shard[shard]
                )
                yield from _find_maximal_matches(
                    automaton, pa.table(batch.filter(shards == shard)), window
                ).to_batches()

    return queries.mapInArrow(match_batches, from_arrow_schema(_SPAN_SCHEMA))


def _match_shuffled(
    queries: DataFrame, automata: DataFrame, window: int, staging: StagingArea
) -> DataFrame:
    """Salt each shard's query passages into bounded-size groups and match each against a copy of the automaton."""

    def match_group(automaton: pa.Table, passages: pa.Table) -> pa.Table:
        return _find_maximal_matches(
            SuffixAutomaton.from_row(automaton, 0), passages, window
        )

    salt_counts = staging.store(
        queries.groupBy("shard").agg(ceil(F.sum("bytes") / BATCH_BYTES).alias("parts"))
    )
    replicated_automata = automata.join(salt_counts, "shard").withColumn(
        "part", explode_range(col("parts"))
    )
    salted_queries = queries.join(salt_counts, "shard").withColumn(
        "part", hash_block_id(col("parts"), "doc_id", "first")
    )
    cogrouped = (
        replicated_automata.drop("parts")
        .groupBy("shard", "part")
        .cogroup(salted_queries.drop("parts").groupBy("shard", "part"))
    )
    return cogrouped.applyInArrow(match_group, from_arrow_schema(_SPAN_SCHEMA))


def _find_maximal_matches(
    automaton: SuffixAutomaton, passages: pa.Table, window: int
) -> pa.Table:
    """Find matches of at least `window` words that cannot be extended in either direction within their passage."""
    words = _word_lists(passages)
    offsets = lengths_to_offsets(pc.list_value_length(words).to_numpy())
    symbols = automaton.symbols(words.flatten())
    # A match cannot span an out-of-vocabulary word, so only scan sufficiently long runs of known words.
    unknown_positions = np.flatnonzero(symbols < 0)
    run_offsets = np.sort(
        np.concatenate([offsets, unknown_positions, unknown_positions + 1])
    )
    doc_ids = passages["doc_id"].to_pylist()
    passage_starts = passages["first"].to_pylist()
    spans = []
    for run in np.flatnonzero(np.diff(run_offsets) >= window):
        row = np.searchsorted(offsets, run_offsets[run], "right") - 1
        match_lengths = np.array(
            automaton.matching_statistics(
                symbols[run_offsets[run] : run_offsets[run + 1]].tolist(), doc_ids[row]
            )
        )
        for end in np.flatnonzero(
            (match_lengths >= window)
            & (np.append(match_lengths[1:], 0) <= match_lengths)
        ):
            last = passage_starts[row] + run_offsets[run] - offsets[row] + end
            spans.append(
                {
                    "doc_id": doc_ids[row],
                    "first": last - match_lengths[end] + 1,
                    "last": last,
                }
            )
    return pa.Table.from_pylist(spans, _SPAN_SCHEMA)


def _merge_intervals(spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=lambda span: span["first"]):
        if merged and span["first"] <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(merged[-1]["last"], span["last"])
        else:
            merged.append(span)
    return merged


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans, since matches from different passages and shards usually overlap."""
    for batch in batches:
        yield pa.record_batch(
            [batch["doc_id"], list(map(_merge_intervals, batch["spans"].to_pylist()))],
            schema=batch.schema,
        )


def _remove_spans_from_text(
    words: TokenizedTexts, row: int, spans: list[dict]
) -> bytes:
    """Remove the given spans and their trailing whitespace from one text."""
    starts = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]],
        words.text_bounds[row + 1],
    )
    span_offsets = [
        starts[word_index]
        for span in spans
        for word_index in (span["first"], span["last"] + 1)
    ]
    retained_ranges = zip(
        [words.text_bounds[row], *span_offsets[1::2]],
        [*span_offsets[::2], starts[-1]],
        strict=True,
    )
    return b"".join(words.data[start:end].data for start, end in retained_ranges)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BATCH_BYTES):
        words = TokenizedTexts(batch["text"])
        spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
        removed_counts = [
            sum(span["last"] - span["first"] + 1 for span in doc_spans)
            for doc_spans in spans
        ]
        texts = batch["text"].cast(pa.binary()).to_pylist()
        cleaned_texts = [
            _remove_spans_from_text(words, row, doc_spans) if doc_spans else texts[row]
            for row, doc_spans in enumerate(spans)
        ]
        columns = [
            batch["doc_id"],
            words.counts,
            removed_counts,
            spans,
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        ]
        yield pa.record_batch(columns, schema=_CLEANED_SCHEMA)
