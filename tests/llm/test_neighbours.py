import math

import numpy as np
import pytest

from tapewick.llm.neighbours import build_index, search
from tapewick.llm.small_world import HnswGraph
from tapewick.llm.staging import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import records, table, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidates
        )[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize("count", [1, 2, 17, 600])
def test_hnsw_edges_are_valid_and_all_nodes_are_reachable(count):
    rng = np.random.default_rng(count)
    graph = HnswGraph.build(rng.normal(size=(count, 8)), 6, 24, rng)
    assert graph.layer_sizes[0] == count and graph.layer_sizes == sorted(
        graph.layer_sizes, reverse=True
    )
    assert graph.neighbours.shape == (6 * (count + sum(graph.layer_sizes)),)
    for node, neighbours in enumerate(
        graph.neighbours[: 12 * count].reshape(count, 12)
    ):
        assert (
            node not in neighbours
            and len(set(neighbours[neighbours >= 0])) == (neighbours >= 0).sum()
        )
    assert graph.search(graph.vectors, 24)[:, 0].tolist() == list(range(count))


def test_recall_over_shards_and_query_blocks(spark):
    rng = np.random.default_rng(0)
    clusters = (
        rng.normal(size=(5, 48)).repeat(200, axis=0) + rng.normal(size=(1000, 48)) / 100
    )
    vectors = dict(
        enumerate(
            rng.permutation(np.vstack([rng.normal(size=(3000, 48)), clusters])).tolist()
        )
    )
    embeddings_df = embeddings(spark, vectors.items())
    index_df = materialize(build_index(embeddings_df, shard_rows=2000))
    assert sorted(
        vec_id for shard in records(index_df) for vec_id in shard["vec_ids"]
    ) == list(vectors)
    actual = records(
        search(index_df, embeddings_df.filter("vec_id % 20 = 0"), block_rows=80)
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 4000, 20), 10)
    }
    assert len(actual) == len(expected)
    assert len(
        {(row["query_id"], row["vec_id"]) for row in actual} & expected
    ) >= 0.97 * len(expected)
    for row in actual:
        assert row["distance"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), rel=1e-12
        )


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    valid_vectors = {n: [1.0, 1.0] for n in range(100, 400)} | {
        1: [2.0, 1.0],
        2: [0.0, 1.0],
        3: [1e30, 0.0],
    }
    valid_vectors |= {4: [1.0, 2.0, 3.0], 5: [1.0, 2.0, 4.0], 6: [5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = embeddings(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
            (1, [3.0, 1.0]),
        ],
    )
    result_df = search(
        materialize(build_index(embeddings_df, shard_rows=110)), embeddings_df
    )
    assert_same_rows(result_df, brute_force_knn(valid_vectors, valid_vectors, 10))


def test_empty_index_or_query_set_returns_no_rows(spark):
    non_empty_df = embeddings(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = embeddings(spark, [])
    assert search(materialize(build_index(empty_df)), non_empty_df).isEmpty()
    assert search(materialize(build_index(non_empty_df)), empty_df).isEmpty()
