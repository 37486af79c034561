"""Approximate nearest neighbour search using one HNSW graph per shard and a global top-k merge.

Vectors are hash-partitioned by id, so clusters of identical or similar vectors do not skew the
shards. Queries are replicated to every shard in blocks; a task holds one graph and one query block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, row_number, size

from tapewick.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from tapewick.llm.frames import hash_block_id, explode_range, deduplicate_by_id
from tapewick.llm.small_world import HnswGraph, squared_distances

INDEX_SCHEMA = """dimension int, shard int, degree int, layer_sizes array<bigint>, neighbours array<int>,
    vectors array<double>, vec_ids array<bigint>, id_bounds array<bigint>"""
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, distance double"


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build an index over the valid (`vec_id`, `embedding`) rows.

    The result has one row per shard and can be stored as Parquet. Identical vectors in a shard share
    a node, and `id_bounds` holds each node's offsets into `vec_ids`. See `small_world.HnswGraph` for
    the other arrays.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain a
    null or non-finite component. Duplicate ids keep the vector that sorts first. Separate graphs are
    built for each vector dimension. Other columns are ignored.
    """
    if degree < 2:
        raise ValueError("the degree must be at least 2")
    vectors = _clean_embeddings(embeddings)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    sharded = vectors.withColumn("shard", hash_block_id(num_shards, "vec_id"))
    shard_groups = sharded.repartitionById(num_shards, "shard").groupBy(
        "dimension", "shard"
    )
    return shard_groups.applyInArrow(
        lambda table: _build_shard(table, degree, beam_width, seed), INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 200,
    block_rows: int = 4096,
) -> DataFrame:
    """Search a stored index for each query's approximate `k` nearest neighbours, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the Euclidean `distance` in double precision.
    Ties are broken by ascending id. Queries (`vec_id`, `embedding`) are cleaned as in `build_index`
    and compared only with vectors of the same dimension. A larger `beam_width` improves recall. The
    result is empty if either input is empty.
    """
    queries = _clean_embeddings(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    cogroup_keys = ("dimension", "shard", "block")
    graphs = index.withColumn("block", explode_range(num_blocks))
    query_blocks = queries.withColumn(
        "block", hash_block_id(num_blocks, "vec_id")
    ).withColumn("shard", explode_range(num_shards))
    cogrouped = graphs.groupBy(*cogroup_keys).cogroup(
        query_blocks.groupBy(*cogroup_keys)
    )
    hits = cogrouped.applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(beam_width, k + 1)),
        _SEARCH_RESULT_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "distance").filter(
        col("rank") <= k
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_vectors = vectors.filter(
        is_finite & exists("embedding", lambda component: component != 0)
    )
    return deduplicate_by_id(valid_vectors, "vec_id", "embedding").withColumn(
        "dimension", size("embedding")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return from_list_array(table["embedding"])[0].reshape(len(table), -1)


def _build_shard(table: pa.Table, degree: int, beam_width: int, seed: int) -> pa.Table:
    rng = np.random.default_rng([seed, table["shard"][0].as_py()])
    unique_vectors, inverse = np.unique(
        _to_embedding_matrix(table), axis=0, return_inverse=True
    )
    permutation = rng.permutation(len(unique_vectors))
    graph = HnswGraph.build(unique_vectors[permutation], degree, beam_width, rng)
    node_ids = np.argsort(permutation)[inverse]
    vec_ids = table["vec_id"].to_numpy()
    arrays = {
        "layer_sizes": np.array(graph.layer_sizes, np.int64),
        "neighbours": graph.neighbours,
        "vectors": graph.vectors.ravel(),
        "vec_ids": vec_ids[np.lexsort((vec_ids, node_ids))],
        "id_bounds": lengths_to_offsets(np.bincount(node_ids)),
    }
    metadata = {
        "dimension": table["dimension"][:1],
        "shard": table["shard"][:1],
        "degree": pa.array([degree], pa.int32()),
    }
    return pa.table(
        metadata
        | {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
    )
    results = (
        _find_nearest_rows(shard, queries, k, beam_width)
        if len(shard) and len(queries)
        else []
    )
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema=schema) for columns in results], schema
    ).combine_chunks()


def _find_nearest_rows(
    shard: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> Iterator[list[np.ndarray]]:
    """Yield each query's top `k` rows, as column arrays, from the nodes returned by the graph search."""
    layer_sizes, neighbours, vectors, vec_ids, id_bounds = (
        from_list_array(shard[name])[0]
        for name in ("layer_sizes", "neighbours", "vectors", "vec_ids", "id_bounds")
    )
    graph = HnswGraph(
        vectors.reshape(layer_sizes[0], -1),
        layer_sizes.tolist(),
        shard["degree"][0].as_py(),
        neighbours,
    )
    # Among identical vectors only the k smallest ids can reach the top k. Take one extra in case of a self-match.
    candidate_counts = np.minimum(np.diff(id_bounds), k + 1)
    points = _to_embedding_matrix(queries)
    for query_id, point, nodes in zip(
        queries["vec_id"].to_numpy(),
        points,
        graph.search(points, beam_width),
        strict=True,
    ):
        nodes = nodes[nodes >= 0]
        candidates = vec_ids[concat_ranges(id_bounds[nodes], candidate_counts[nodes])]
        distances = np.repeat(
            np.sqrt(squared_distances(graph.vectors[nodes], point)),
            candidate_counts[nodes],
        )
        order = np.lexsort((candidates, distances))
        top_k = order[candidates[order] != query_id][:k]
        yield [np.full(len(top_k), query_id), candidates[top_k], distances[top_k]]
