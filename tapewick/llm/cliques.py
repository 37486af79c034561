"""Find cliques of mutually similar sets without pairwise comparisons.

Jaccard distance is a metric, so by the triangle inequality all sets within (1 - t) / 2 of one centre
have pairwise similarity of at least t. Pages from one template form such a clique and can number in the billions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from tapewick.llm.staging import StagingArea

# Rows sampled per block to choose its centre by majority vote. The choice does not affect correctness.
_CENTRE_SAMPLE_SIZE = 31


def find_cliques(
    sets: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    block_size_cutoff: int,
    staging: StagingArea,
) -> DataFrame:
    """Find the sets close to the centre of a block with more than `block_size_cutoff` rows.

    `sets` has `set_id`, `copies` and `shared`; `members` has `set_id`, `n_shingles` and `block`.
    Returns `set_id`, `clique` (the clique's minimum set id) and `n_links` (the document count of its other sets).
    """
    block_sizes = members.groupBy("block").agg(count("*").alias("rows"))
    large_blocks = staging.store(block_sizes.filter(col("rows") > block_size_cutoff))
    if large_blocks.isEmpty():
        return sets.select(
            "set_id", col("set_id").alias("clique"), col("copies").alias("n_links")
        ).limit(0)
    candidates = members.join(large_blocks, "block").join(
        sets.select("set_id", "copies", "shared"), "set_id"
    )
    overlap = size(array_intersect("shared", "centre")).cast("long")
    union_size = col("n_shingles") + size("centre") - overlap
    min_similarity = (1 + threshold) / 2
    clique_members = staging.store(
        candidates.join(staging.store(_compute_block_centres(candidates)), "block")
        .filter(
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .groupBy("set_id", "copies")
        .agg(F.max(struct("rows", "block"))["block"].alias("block"))
    )
    totals = staging.store(
        clique_members.groupBy("block").agg(
            F.min("set_id").alias("clique"), F.sum("copies").alias("total")
        )
    )
    return clique_members.join(totals, "block").select(
        "set_id", "clique", (col("total") - col("copies")).alias("n_links")
    )


def _compute_block_centres(candidates: DataFrame) -> DataFrame:
    sample_rank = row_number().over(
        Window.partitionBy("block").orderBy(xxhash64("set_id"))
    )
    return (
        candidates.withColumn("turn", sample_rank)
        .filter(col("turn") <= _CENTRE_SAMPLE_SIZE)
        .select(
            "block",
            least("rows", lit(_CENTRE_SAMPLE_SIZE)).alias("voters"),
            explode("shared").alias("shingle"),
        )
        .groupBy("block", "voters", "shingle")
        .count()
        .filter(2 * col("count") > col("voters"))
        .groupBy("block")
        .agg(collect_list("shingle").alias("centre"))
    )
