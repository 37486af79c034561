"""Exact Jaccard similarity self-join on word n-gram sets, using a blocked sparse matrix product.

If A is the incidence matrix of documents by shingles, A times its transpose gives all pairwise
overlaps. For a threshold t, bounds derived from the set sizes prune all but a few of its blocks:

1. A set of n shingles must share at least t * n of them, or its row is dropped (`incidence`).
2. Prefix filtering: similar sets share one of their n - t * n + 1 rarest shingles (Bayardo, Ma and
   Srikant, WWW 2007). Each prefix column is assigned, with all its rows, to its first row's block.
3. Each block is multiplied in tiles of bounded size, and a pair is kept if its overlap is at least
   t / (1 + t) times the sum of the two set sizes (`tiles`).

No links are missed or approximated, though shingles are compared by their 64-bit hashes. Identical
sets are deduplicated, and tight clusters are linked without multiplication (`cliques`). For looser
clusters, both the work and the number of links are quadratic in the cluster size, but the work is
distributed across tasks and individual pairs are never shuffled.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tapewick.llm.cliques import find_cliques
from tapewick.llm.frames import (
    hash_block_id,
    explode_range,
    deduplicate_by_id,
    texts_by_id,
    exclude_doc_ids,
)
from tapewick.llm.incidence import find_shared_shingles
from tapewick.llm.staging import StagingArea, materialize
from tapewick.llm.tiles import LINKS, link_tile
from tapewick.operators.components import connected_components

# Approximate maximum number of shingles on each side of a tile, in addition to the row limit.
TILE_SHINGLES = 2**20


def jaccard_join(
    documents: DataFrame, threshold: float = 0.75, width: int = 5, tile_rows: int = 1024
) -> DataFrame:
    """Link documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `width` consecutive words, split on ASCII whitespace with A-Z lowercased; a shorter
    text is a single shingle. Returns one row per document: `doc_id`, `n_shingles`, `component_id`
    (the smallest id in its connected component) and `n_links` (the number of documents linked to
    it, including exact duplicates).

    Null or blank text has an empty set and no links. Rows with a null id are dropped, and duplicate
    ids keep the text that sorts first. Other columns are ignored, and empty input produces empty
    output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with StagingArea(documents.sparkSession) as staging:
        rows = staging.store(
            find_shared_shingles(texts_by_id(documents), width, exact_threshold)
        )
        sets = staging.store(_deduplicate_sets(rows))
        members = staging.store(_assign_blocks(sets, staging))
        cliques = find_cliques(sets, members, exact_threshold, tile_rows, staging)
        slices = _assign_slices(
            members.join(cliques.drop("n_links"), "set_id", "left"), tile_rows, staging
        )
        links = staging.store(
            _multiply(sets, slices, exact_threshold).unionByName(
                cliques.withColumnRenamed("clique", "joins")
            )
        )
        set_summaries = staging.store(_summarize_set_links(sets, links))
        return materialize(
            rows.join(set_summaries, "digest", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    components = jaccard_join(documents, threshold, width)
    return exclude_doc_ids(
        documents, components.filter(col("doc_id") != col("component_id"))
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by digest, using the smallest document id as `set_id` and counting `copies`."""
    candidates = rows.filter(col("prefix_length") > 0).withColumnRenamed(
        "doc_id", "set_id"
    )
    canonical_ids = candidates.groupBy("digest").agg(
        F.min("set_id").alias("set_id"), count("*").alias("copies")
    )
    return candidates.join(canonical_ids.drop("digest"), "set_id")


def _assign_blocks(sets: DataFrame, staging: StagingArea) -> DataFrame:
    """Assign sets to blocks by their prefix shingles, returning one row per set and `block`."""
    prefix = F.slice("shared", 1, col("prefix_length").cast("int"))
    entries = sets.select("set_id", "n_shingles", explode(prefix).alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("set_id").alias("block"), count("*").alias("rows")
    )
    # Materializing the aggregates lets AQE split joins that are skewed on a hot shingle or block.
    shingle_blocks = staging.store(shingle_stats.filter(col("rows") > 1).drop("rows"))
    return entries.join(shingle_blocks, "shingle").drop("shingle").distinct()


def _assign_slices(
    members: DataFrame, tile_rows: int, staging: StagingArea
) -> DataFrame:
    """Assign each set a `slice` in each of its `blocks`, to be compared against slices 0 to `faces` - 1.

    A block's largest clique occupies its last slices, which do not need to be compared with each other.
    """
    load = greatest(count("*") / tile_rows, F.sum("n_shingles") / TILE_SHINGLES).alias(
        "load"
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    layouts = (
        members.groupBy("block", "clique")
        .agg(load)
        .groupBy("block")
        .agg(
            largest_clique["clique"].alias("largest"),
            zeroifnull(ceil(largest_clique["load"])).alias("inner"),
            ceil(F.sum("load") - zeroifnull(largest_clique["load"])).alias("outer"),
        )
    )
    is_inner = col("clique") == col("largest")
    n_inner = col("inner")
    n_outer = col("outer")
    assignment = struct(
        "block",
        when(is_inner, n_outer + hash_block_id(n_inner, "set_id"))
        .otherwise(hash_block_id(n_outer, "set_id"))
        .alias("slice"),
        when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("faces"),
    )
    return (
        members.join(staging.store(layouts), "block")
        .groupBy("set_id", coalesce("clique", "set_id").alias("clique"))
        .agg(collect_list(assignment).alias("blocks"))
    )


def _multiply(sets: DataFrame, slices: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each row to every tile that includes its slice, then compute the links within each tile."""
    return (
        sets.join(slices, "set_id")
        .select(
            "set_id",
            "clique",
            "copies",
            "n_shingles",
            "shared",
            "blocks",
            inline("blocks"),
        )
        .filter(col("faces") > 0)
        .withColumn(
            "earlier_blocks",
            F.filter("blocks.block", lambda block_id: block_id < col("block")),
        )
        .withColumn("facing", explode_range(col("faces")))
        .withColumns(
            {
                "left_slice": least("slice", "facing"),
                "right_slice": greatest("slice", "facing"),
            }
        )
        .drop("blocks", "faces", "facing")
        .groupBy("block", "left_slice", "right_slice")
        .applyInArrow(lambda tile: link_tile(tile, threshold), LINKS)
    )


def _summarize_set_links(sets: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select("set_id", "joins")
    ).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("to_others"))
    return (
        sets.join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            "digest",
            coalesce("parent", "set_id").alias("component_id"),
            (col("copies") - 1 + coalesce("to_others", lit(0))).alias("n_links"),
        )
    )
