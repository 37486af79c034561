"""Benchmark decontamination by winnowing, using only built-in DataFrame functions.

Winnowing keeps the minimum k-gram hash in each window of words (Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", SIGMOD 2003). Identical windows have the
same fingerprint, so joining on fingerprints has no false negatives. Each match is then extended to
its candidate windows, which are compared word for word to eliminate false positives.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tapewick.functions import id_sets
from tapewick.llm.frames import (
    lower_ascii,
    deduplicate_by_id,
    split_words,
    texts_by_id,
    exclude_doc_ids,
)
from tapewick.llm.staging import StagingArea, materialize

# Non-alphanumeric ASCII, listed individually: Java regex uses a lookup table for characters but tests ranges in turn.
SEPARATORS = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Benchmarks with more fingerprints than this (about 100 bytes each) use a shuffle join.
# Smaller ones are broadcast, so the corpus is scanned once and never shuffled.
MAX_BROADCAST_FINGERPRINTS = 1_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    broadcast_threshold: int = MAX_BROADCAST_FINGERPRINTS,
) -> DataFrame:
    """Find the passages that documents (`doc_id`, `text`) share with benchmark items (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item's
    windows are its sequences of `window` consecutive words; a shorter item is a single window. A
    document word is a hit if it falls within an occurrence of any window.

    Returns one row per document: `doc_id`, `n_words`, `n_hit`, the maximal `spans` of hits (0-based
    `first` and `last` word positions), the sorted matching `item_ids`, and `contaminated`, which is
    true if there is at least one hit and at least `percent` percent of the words are hits.

    Null or empty text has no words in either input, and an empty benchmark matches nothing. Items
    with a null id produce hits but are not listed, and duplicate items are listed once. Documents
    with a null id are dropped, and duplicate ids keep the text that sorts first. Other columns are
    ignored.
    """
    texts = texts_by_id(documents)
    with StagingArea(documents.sparkSession) as staging:
        windows = staging.store(_build_benchmark_windows(benchmark, window))
        lengths = collect_set("length").alias("lengths")
        benchmark_index = staging.store(
            windows.groupBy("fingerprint").agg(
                lengths, F.max("choices").alias("choices")
            )
        )
        reaches = sorted(
            row.reach for row in windows.select("reach").distinct().collect()
        )
        fingerprints = _select_fingerprints(texts, reaches or [window])
        if benchmark_index.count() <= broadcast_threshold:
            seeds = _find_seed_matches(fingerprints, broadcast(benchmark_index))
        else:
            seeds = _with_document_words(
                _find_seed_matches(fingerprints.drop("words"), benchmark_index), texts
            )
        return materialize(
            _build_contamination_report(
                staging.store(_extend_seeds(seeds)), windows, percent, staging
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return exclude_doc_ids(
        documents,
        find_contamination(documents, benchmark, window, percent).filter(
            "contaminated"
        ),
    )


def _tokenize_text() -> Column:
    return split_words("text", SEPARATORS)


def _with_window_text(rows: DataFrame) -> DataFrame:
    """Add the normalized `window` text: `length` words starting at `first`, or null if out of bounds."""
    first, length = col("first"), col("length")
    window_text = when(
        first + length <= col("n_words"),
        array_join(F.slice("words", first + 1, length), " "),
    )
    # For ASCII-only text, `lower` gives the same result as `lower_ascii` and is much faster.
    lowered = when(
        F.length("window") == octet_length("window"), lower("window")
    ).otherwise(lower_ascii("window"))
    return rows.withColumn("window", window_text).withColumn("window", lowered)


def _kgram_size(reach: int) -> int:
    """Return k for windows of `reach` words. Each window contains `reach` - k + 1 candidate hashes."""
    return math.ceil(0.6 * reach)


def _winnow(texts: DataFrame, reaches: Sequence[int]) -> DataFrame:
    """Compute winnowing fingerprints for each window size in `reaches`.

    Returns one row per word position `first`, with the text's `words` and `n_words`. A text with no
    words still gets one row.

    `least_<reach>` is the minimum hash of the window starting there, or null if the window runs
    past the end of the text. `new_<reach>` is the same hash, or null if the previous window selected
    the same k-gram. This all runs as generated code that reads the word hashes without copying them.
    """
    # Words that match after ASCII lowercasing also match after Unicode lowercasing, which is faster.
    hashes = transform("words", lambda word: xxhash64(lower(word)))
    first, n_words = col("first"), col("n_words")
    word_cols = {
        f"word_{i}": coalesce(get("hashes", first + i - 1), lit(0))
        for i in range(max(reaches) + 1)
    }
    df = (
        texts.withColumn("words", _tokenize_text())
        .withColumns({"hashes": hashes, "n_words": size("words")})
        .withColumn("first", explode(sequence(lit(0), greatest(n_words - 1, lit(0)))))
        .withColumns(word_cols)
    )
    for reach in reaches:
        k = _kgram_size(reach)
        kgram_cols = {
            f"gram_{i}": _combine_hashes(list(word_cols)[i : i + k])
            for i in range(reach - k + 2)
        }
        prev_kgram, *kgrams = map(col, kgram_cols)
        min_hash = col(f"least_{reach}")
        df = (
            df.withColumns(kgram_cols)
            .withColumn(
                f"least_{reach}",
                when(first + reach <= n_words, least(kgrams[0], *kgrams)),
            )
            .withColumn(
                f"new_{reach}",
                when(
                    (first == 0) | (kgrams[-1] == min_hash) | (prev_kgram < min_hash),
                    min_hash,
                ),
            )
        )
    return df


def _combine_hashes(word_hashes: Sequence[str]) -> Column:
    return reduce(
        lambda acc, word_hash: shiftleft(acc, 1).bitwiseXOR(word_hash),
        map(col, word_hashes),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's windows, with the fingerprint of their first `reach` words.

    `choices` is the number of candidate hashes for that fingerprint. The reach of a short item is
    rounded down to a power of two, which limits the number of winnowing passes over the documents
    regardless of how many distinct item lengths there are.
    """
    reaches = sorted({window, *(2**power for power in range(window.bit_length()))})
    length = col("length")

    def winnow_at(reach: int) -> Column:
        choices = lit(reach - _kgram_size(reach) + 1).alias("choices")
        return struct(
            lit(reach).alias("reach"),
            col(f"least_{reach}").alias("fingerprint"),
            choices,
        )

    return (
        _winnow(benchmark.select("item_id", "text"), reaches)
        .withColumn("length", least("n_words", lit(window)))
        .filter((length > 0) & (col("first") + length <= col("n_words")))
        .transform(_with_window_text)
        .withColumn(
            "own",
            coalesce(
                *[
                    when(length >= reach, winnow_at(reach))
                    for reach in reversed(reaches)
                ]
            ),
        )
        .select("item_id", "length", "window", "own.*")
        .distinct()
    )


def _select_fingerprints(texts: DataFrame, reaches: Sequence[int]) -> DataFrame:
    """Return each fingerprint at the `first` window that selected it, always keeping a document's first row."""
    return (
        _winnow(texts, reaches)
        .withColumn(
            "fingerprint", explode(array(*[f"new_{reach}" for reach in reaches]))
        )
        .filter((col("first") == 0) | col("fingerprint").isNotNull())
        .select("doc_id", "words", "n_words", "first", "fingerprint")
    )


def _find_seed_matches(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Keep fingerprints found in the benchmark index, plus each document's first row to preserve its word count."""
    return fingerprints.join(index, "fingerprint", "left").filter(
        (col("first") == 0) | col("lengths").isNotNull()
    )


def _with_document_words(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Join document words back onto the seeds. Seeds are grouped first so each text is shuffled only once."""
    seed_list = collect_list(struct("n_words", "first", "choices", "lengths")).alias(
        "seeds"
    )
    joined = texts.join(seeds.groupBy("doc_id").agg(seed_list), "doc_id")
    return joined.withColumn("words", _tokenize_text()).select(
        "doc_id", "words", inline("seeds")
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Expand each seed into the candidate windows that could have selected it, for each matching window length."""
    first = col("first")
    last = col("first") + col("length") - 1
    return (
        seeds.withColumn("length", explode_outer("lengths"))
        .withColumn("first", explode_outer(sequence(first, first + col("choices") - 1)))
        .transform(_with_window_text)
        .select(
            "doc_id", col("n_words").cast("long"), "first", last.alias("last"), "window"
        )
    )


def _maximal_spans(positions: Column) -> Column:
    """Collapse a sorted array of positions into spans of consecutive values."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            positions,
            lambda position, i: ~get(positions, i + step).eqNullSafe(position + step),
        )

    return zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _collect_hit_positions(hits: DataFrame) -> DataFrame:
    """Collect each document's sorted hit `positions`. Overlapping hits are merged as bitmaps before the shuffle."""
    bitmaps = (
        hits.select("doc_id", explode(sequence("first", "last")).alias("position"))
        .groupBy("doc_id", (64 * id_sets.word("position")).alias("start"))
        .agg(id_sets.bitmap_agg("position").alias("bitmap"))
    )
    positions = F.filter(
        sequence("start", col("start") + 63), lambda _, bit: getbit("bitmap", bit) == 1
    )
    return bitmaps.groupBy("doc_id").agg(
        sort_array(flatten(collect_list(positions))).alias("positions")
    )


def _hash_item_sets(windows: DataFrame) -> DataFrame:
    """Return each distinct `window` with `item_set`, a 128-bit hash of the items that contain it."""
    halves = [
        bit_xor(xxhash64(lit(half), "item_id")).alias(half) for half in ("high", "low")
    ]
    return windows.groupBy("window").agg(struct(*halves).alias("item_set"))


def _collect_hit_items(hits: DataFrame, members: DataFrame) -> DataFrame:
    """Collect each document's sorted `item_ids`. Hits are deduplicated so an item set expands once per document."""
    matched_items = (
        hits.select("doc_id", "item_set").distinct().join(members, "item_set")
    )
    return matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _build_contamination_report(
    candidates: DataFrame, windows: DataFrame, percent: int, staging: StagingArea
) -> DataFrame:
    item_sets = staging.store(_hash_item_sets(windows))
    members = staging.store(
        windows.join(item_sets, "window").select("item_set", "item_id").distinct()
    )
    hits = candidates.join(item_sets, "window")
    hits_by_doc = _collect_hit_positions(hits).join(
        _collect_hit_items(hits, members), "doc_id"
    )
    positions = coalesce("positions", array())
    n_hit = size(positions).cast("long")
    word_counts = candidates.select("doc_id", "n_words").distinct()
    return word_counts.join(hits_by_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _maximal_spans(positions).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )
