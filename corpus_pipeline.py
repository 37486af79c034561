"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the directory of auxiliary tables. Every stage preserves all input columns, regardless of name, and
returns an empty result for empty input. Documents are evaluated whole; their text is never modified.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewick.llm.decontamination import drop_contaminated
from tapewick.llm.jaccard_join import drop_near_duplicates
from tapewick.llm.mixing import mix_sources
from tapewick.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    train_quality_model,
    read_table,
    repeating_weights,
    stored_size,
    text_or_empty,
)
from tapewick.llm.sharding import assign_shards, write_shards
from tapewick.llm.staging import StagingArea
from tapewick.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on `labels`. Null text is treated as empty."""
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).accepted(
        docs, QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts with no words never count as duplicates. Null ids are dropped and repeated ids are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which `benchmark` passages cover at least 5% of the text.

    Texts with no words are kept. Null ids are dropped and repeated ids are deduplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) to match the target source weights.

    The null source also has a weight. Texts with no words and null ids are dropped, and a repeated
    id counts as one document.
    """
    return mix_sources(docs, repeating_weights).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates and nulls. Identical texts share a shard."""
    return assign_shards(docs, SHARDS, text_or_empty(), stored_size(), col("doc_id"))


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_staging = None
    for _, stage in PIPELINE_STAGES:
        staging = StagingArea(spark)
        docs = staging.store(stage(spark, docs, sf_dir))
        if previous_staging:
            previous_staging.discard()
        previous_staging = staging
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents, labels and benchmark, each as <name>.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    write_shards(run(spark, options.data_dir), options.output_dir)


if __name__ == "__main__":
    main()
