"""Queries that run the corpus operators with default settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, source), `benchmark` (item_id, text), `labels` (doc_id,
quality), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html), as `<name>.parquet`.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from tapewick.llm import neighbours, quality
from tapewick.llm.decontamination import find_contamination
from tapewick.llm.encoding import tokenizer_path
from tapewick.llm.frames import split_words
from tapewick.llm.jaccard_join import jaccard_join
from tapewick.llm.mixing import Source, mix_sources
from tapewick.llm.sharding import assign_shards
from tapewick.llm.staging import StagingArea, materialize
from tapewick.llm.substring_dedup import remove_repeated_passages
from tapewick.llm.token_counts import length_histogram
from tapewick.llm.token_files import write_tokens
from tapewick.llm.url_filter import ALLOW, BLOCK, classify_pages, create_rule_table
from tapewick.sources.dataset import input_path

SHARDS = 16
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def stored_size() -> Column:
    """Return the document size in UTF-8 bytes, plus one for the terminator."""
    return octet_length(text_or_empty()).cast("long") + 1


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def repeating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign a weight to each source by cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train a classifier on the `quality` labels, excluding held-out documents."""
    return quality.train(
        documents,
        labels.filter(~is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = sha2(
        array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    assignments = assign_shards(
        materialize(doc_metadata), shards, col("text_hash"), col("size"), col("doc_id")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each vector whose id is a multiple of `query_step`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = materialize(neighbours.build_index(embeddings))
    results = neighbours.search(
        index, embeddings.filter(col("vec_id") % query_step == 0), k
    )
    return results.withColumnRenamed("distance", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked using `URL_RULES`, falling back to link-based host trust."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and edge count, based on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document lengths in byte-level BPE tokens, with totals, quantiles and retention per limit."""
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return length_histogram(read_table(spark, data_dir, "documents"), tokenizer)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `QUALITY_THRESHOLD`."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_quality_model(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def written_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, then read back each document's position and checksum.

    If `output_dir` is not set, the files are deleted when the application exits.
    """
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    path = output_dir or StagingArea(spark).folder.path
    dataset = write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer, END_ID
    )
    return dataset.positions().join(
        dataset.documents().select("doc_id", crc32("ids").alias("ids_crc32")), "doc_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents, returning word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(array_join(split_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"),
        repeating_weights,
        whole_documents=False,
    )
    sampled_counts = mix.draws.groupBy("doc_id").agg(F.sum("taken").alias("taken"))
    return mix.documents.join(sampled_counts, "doc_id", "left").fillna(0, "taken")


QUERIES = (
    benchmark_contamination,
    balanced_shards,
    nearest_neighbours,
    url_verdicts,
    near_copy_components,
    token_length_histogram,
    quality_scores,
    written_token_ids,
    repeated_passages,
    source_mix,
)
