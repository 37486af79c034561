"""Test the built-in queries on the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tapewick.llm import queries, queries_sql, staging
from tapewick.llm.__main__ import main
from tapewick.llm.encoding import tokenizer_path
from tapewick.sources.dataset import input_path
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpora import collect_by_id, records


@pytest.fixture(scope="module")
def sample(data_folder):
    return data_folder("sf0.001")


def column(data_dir, table_name, key_col, value_col):
    return {
        row[key_col]: row[value_col]
        for row in records(pq.read_table(input_path(data_dir, table_name)))
    }


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_copy_components", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(input_path(sample, table)).create(table)
    assert_matches_sql(
        getattr(queries, name)(spark, sample),
        connection,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.url_verdicts]
)
def test_plans_avoid_python_execution_and_cross_joins(
    spark, sample, monkeypatch, query
):
    plans, write_table = [], staging.write_table

    def capture_plan_and_write(df, path):
        plans.append(get_physical_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(staging, "write_table", capture_plan_and_write)
    plans.append(get_physical_plan(query(spark, sample)))
    forbidden_nodes = (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert len(plans) > 1 and not [
        node for node in forbidden_nodes if node in "".join(plans)
    ]


def test_shards_are_balanced_by_byte_size(spark, data_folder):
    data_dir = data_folder("sf0.01")
    shard_bytes = Counter()
    actual = collect_by_id(queries.balanced_shards(spark, data_dir))
    for doc_id, text in column(data_dir, "documents", "doc_id", "text").items():
        row, text_bytes = actual[doc_id], text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_bytes[row["shard"]] += row["size"]
    assert sorted(shard_bytes) == list(range(16)) and max(
        shard_bytes.values()
    ) < 1.01 * min(shard_bytes.values())


def test_nearest_neighbours_meet_recall_threshold(spark, data_folder):
    vectors = column(data_folder("sf0.1"), "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    exact_neighbours = {
        n: ids[np.linalg.norm(matrix - vectors[n], axis=1).argsort()[1:11]]
        for n in ids[ids % 100 == 0]
    }
    actual = records(queries.nearest_neighbours(spark, data_folder("sf0.1")))
    assert sum(
        row["vec_id"] in exact_neighbours[row["query_id"]] for row in actual
    ) >= 0.95 * 10 * len(exact_neighbours)


def test_quality_model_generalizes_to_held_out_documents(spark, data_folder):
    actual = collect_by_id(queries.quality_scores(spark, data_folder("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in actual.items()
    )
    labels = column(data_folder("sf0.01"), "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                actual[n]["predicted"] == label
                for n, label in labels.items()
                if actual[n]["held_out"]
            ]
        )
        >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, sample):
    docs_df, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    assert not queries.train_quality_model(
        docs_df, labels_df.where(queries.is_held_out())
    ).weights.any()


def test_token_ids_match_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc_id, text in sorted(column(sample, "documents", "doc_id", "text").items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.written_token_ids(spark, sample), expected)


def test_cli_writes_histogram_covering_all_documents(spark, sample, tmp_path):
    main(["token_length_histogram", sample, str(tmp_path / "histogram")])
    doc_count = sum(
        row["documents"]
        for row in records(spark.read.parquet(str(tmp_path / "histogram")))
    )
    assert doc_count == len(column(sample, "documents", "doc_id", "text"))


def test_source_mix_meets_target_word_counts(spark, sample):
    sources = column(sample, "documents", "doc_id", "source")
    sampled_word_counts = Counter()
    actual = collect_by_id(queries.source_mix(spark, sample))
    for doc_id, source in sources.items():
        sampled_word_counts[source] += actual[doc_id]["taken"]
    for doc_id, row in actual.items():
        assert (
            abs(sampled_word_counts[sources[doc_id]] - row["target"]) <= 0.5
            and row["taken"] <= 3 * row["size"]
        )
