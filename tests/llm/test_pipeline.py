"""Test the pipeline on a synthetic corpus with low-quality, duplicate and benchmark-contaminated documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, nullif, pmod

import corpus_pipeline
from tapewick.llm.staging import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_words,
    records,
    table,
)

BENCHMARK_ITEM = generate_words(999, 30)
CLEAN_DOCS = {n: generate_words(n, 100) for n in range(60)} | {
    60: generate_words(60, 900) + BENCHMARK_ITEM
}
LOW_QUALITY_DOCS = {
    n: [f"{word.upper()}!!" for word in generate_words(n, 80)] for n in range(100, 130)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[1],
    201: apply_random_edits(CLEAN_DOCS[2], 0, 1),
    202: apply_random_edits(CLEAN_DOCS[2], 1, 2),
}
CONTAMINATED_DOCS = {300: generate_words(300, 100) + BENCHMARK_ITEM}
ROWS = [
    (n, " ".join(words))
    for n, words in (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    ).items()
]


def corpus(spark, rows):
    return documents(spark, rows).withColumn(
        "source", nullif(pmod("doc_id", lit(3)), lit(2)).cast("string")
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [*((n, 1) for n in range(40)), *((n, 0) for n in range(100, 120))]
    corpus(spark, ROWS).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    table(
        spark, [(1, " ".join(BENCHMARK_ITEM))], "item_id bigint, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_filter_stage_drops_only_targeted_documents(spark, data_dir):
    docs_df = corpus(spark, ROWS)
    expected_by_stage = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.PIPELINE_STAGES[:3], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert sorted(row["doc_id"] for row in records(docs_df)) == sorted(expected)


def test_cli_writes_weighted_mix_of_clean_documents(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "shards")])
    actual = records(spark.read.parquet(str(tmp_path / "shards")))
    word_counts = Counter()
    for row in actual:
        assert row["text"].split() == CLEAN_DOCS[row["doc_id"]]
        word_counts[row["source"]] += len(CLEAN_DOCS[row["doc_id"]])
    words_per_weight_unit = sum(map(len, CLEAN_DOCS.values())) / 8
    assert word_counts["0"] == pytest.approx(5 * words_per_weight_unit, abs=450)
    assert [word_counts["1"], word_counts[None]] == pytest.approx(
        [2 * words_per_weight_unit, words_per_weight_unit], abs=50
    )
    assert len({(row["shard"], row["slot"]) for row in actual}) == len(actual)
    assert (
        len({(row["doc_id"], row["shard"]) for row in actual})
        == len({row["doc_id"] for row in actual})
        < len(actual)
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_cases_and_preserves_columns(spark, data_dir, stage, rows):
    docs_df = corpus(spark, rows)
    result_df = materialize(
        dict(corpus_pipeline.PIPELINE_STAGES)[stage](spark, docs_df, data_dir)
    )
    assert result_df.drop("shard", "slot").dtypes == docs_df.drop("shard").dtypes
    actual = records(result_df)
    assert bool(actual) == bool(rows)
    assert all(
        (row["doc_id"], row["text"]) in rows and row["size"] == row["row"] == "mine"
        for row in actual
    )
