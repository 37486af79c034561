"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a path of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tapewick.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to the minimum node in its component.

    The minimum node of each component has no row of its own.
    """
    edges = materialize(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint (`node`) to the smaller (`parent`), dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    return oriented.filter(col("node") != col("parent")).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_parents(edges), "node")
    return _orient_edges(
        joined.select(explode(array("node", "parent")).alias("member"), "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "member")
    )
    is_non_leaf_child = (col("parents") > 0) & (col("links") > 1)
    degrees = endpoints.groupBy("member").agg(
        F.sum("is_child").alias("parents"), count("*").alias("links")
    )
    return degrees.filter(is_non_leaf_child).isEmpty()
