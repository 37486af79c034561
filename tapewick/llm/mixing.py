"""Mix sources according to target weights and partition the result into shuffled shards.

Each source is a stream that cycles through its documents in a seeded order until its target is met.
The stream is split into fixed-size blocks, and each document belongs to the block it starts in.
A binary tree over the shards splits the sources' block quotas by multivariate hypergeometric
sampling, which matches a global shuffle of the blocks and meets the quotas exactly. Each shard
takes a disjoint range of every source's permuted blocks and shuffles its documents locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tapewick.llm.frames import deduplicate_by_id, split_words, with_cumulative_offset
from tapewick.llm.staging import materialize
from tapewick.sources.scratch import literal_rows

Source = str | None
Weights = Mapping[Source, float]

# The plan has one row per source and is broadcast, so inputs with more distinct sources are rejected.
MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler needs a population below 10^9, so the block size grows to stay within this limit.
MAX_BLOCKS = 2**29

_PLAN_SCHEMA = StructType(
    [StructField("source", StringType()), StructField("target", DoubleType())]
    + [
        StructField(name, LongType())
        for name in ("number", "source_size", "quota", "blocks", "stride", "shift")
    ]
)


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `documents` has one row per `doc_id`, with its `size` and its source's `source_size` and `target`.

    `draws` has one row per sampled occurrence of a document: `doc_id`, the source's `epoch`, the
    amount `taken` from the document, its `shard`, and its 0-based `position` in that shard.
    """

    documents: DataFrame
    draws: DataFrame

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the full document row for each draw, partitioned by shard and sorted by position."""
        deduplicated = deduplicate_by_id(documents, "doc_id", "text", "source").select(
            "doc_id", struct("*").alias("row")
        )
        sampled = self.draws.join(deduplicated, "doc_id")
        return (
            sampled.repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select("row.*")
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    whole_documents: bool = True,
    shards: int | None = None,
    block_size: int = 2048,
    seed: int = 0,
) -> MixResult:
    """Sample `total` words (default: the corpus size) from documents (`doc_id`, `text`, `source`).

    `weights` maps each source to its weight, or is a function that builds that mapping from the
    sorted sources. Each source is capped at `max_epochs` passes, and any shortfall is redistributed
    to the others. Pass `size` to measure documents in a unit other than words. `shards` defaults to
    one per 2^27 words, with a minimum of 256.

    At most one document per source crosses the target boundary. With `whole_documents`, it is
    included if at least half of it fits; otherwise it is truncated to meet the target exactly.

    A null source is treated like any other, and sources without a weight are not sampled. Documents
    of size 0, such as null or empty texts, are never sampled. Rows with a null id are dropped, and
    duplicate ids keep the text that sorts first. Other columns are ignored, and empty input produces
    empty output. The result is deterministic for the same rows and `seed`.
    """
    spark = documents.sparkSession
    size = F.size(split_words("text")) if size is None else size
    doc_sizes = materialize(
        deduplicate_by_id(documents, "doc_id", "text", "source").select(
            "doc_id",
            col("source").cast("string"),
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )
    sizes = _source_sizes(doc_sizes)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, sum(sizes.values()) if total is None else total, max_epochs
    )
    block_size = max(block_size, math.ceil(sum(targets.values()) / MAX_BLOCKS))
    shards = shards or max(256, math.ceil(sum(targets.values()) / 2**27))

    block_counts = [-(-round(target) // block_size) for target in targets.values()]
    plan_rows = [
        (
            source,
            float(target),
            index,
            sizes[source],
            round(target),
            n_blocks,
            *_affine_permutation_params(n_blocks, [seed, index]),
        )
        for index, ((source, target), n_blocks) in enumerate(
            zip(targets.items(), block_counts, strict=True)
        )
    ]
    plan = broadcast(literal_rows(spark, plan_rows, _PLAN_SCHEMA))
    docs_with_plan = doc_sizes.join(
        plan, doc_sizes["source"].eqNullSafe(plan["source"])
    ).drop("source")
    samples = _sample_documents(docs_with_plan, block_size, whole_documents, seed)
    sharded = samples.join(
        _assign_draws_to_shards(spark, np.array(block_counts, np.int64), shards, seed),
        ["number", "draw"],
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "epoch", "doc_id"), "doc_id", "epoch"
    )
    position = row_number().over(shard_window).cast("long") - 1
    return MixResult(
        docs_with_plan.select("doc_id", "size", "source_size", "target"),
        sharded.select("doc_id", "epoch", "taken", "shard", position.alias("position")),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: int, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def compute_shard_quotas(
    block_counts: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to `shard`.

    Each node's split is seeded by its position in the tree, so shards can traverse from the root independently.
    """
    total = int(block_counts.sum())
    offsets = np.zeros_like(block_counts)
    low = 0
    high = shards
    while high - low > 1:
        mid = (low + high) // 2
        capacity = total * mid // shards - total * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(block_counts, capacity)
        if shard < mid:
            block_counts, high = left_counts, mid
        else:
            offsets = offsets + left_counts
            block_counts = block_counts - left_counts
            low = mid
    return offsets, block_counts


def _source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total size of each source, with sources sorted by code point and null last."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES:,} sources; group them first"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _affine_permutation_params(n_blocks: int, seed: list[int]) -> tuple[int, int]:
    """Return a stride and shift such that (block * stride + shift) mod `n_blocks` permutes the blocks."""
    stride, shift = (
        np.random.default_rng(seed).integers(1, n_blocks + 2, size=2).tolist()
    )
    while n_blocks and math.gcd(stride, n_blocks) > 1:
        stride += 1
    return stride, shift


def _assign_draws_to_shards(
    spark: SparkSession, block_counts: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Map each source index (`number`) and permuted block index (`draw`) to a `shard`."""

    def generate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quotas(
                    block_counts, shards, shard, seed
                )
                source_ids = np.flatnonzero(counts)
                ranges = {
                    "number": source_ids,
                    "first": offsets[source_ids],
                    "last": (offsets + counts - 1)[source_ids],
                }
                yield pa.record_batch(
                    {"shard": np.full(len(source_ids), shard, np.int32), **ranges}
                )

    quotas = spark.range(shards).mapInArrow(
        generate_ranges, "shard int, number bigint, first bigint, last bigint"
    )
    return quotas.select(
        "shard", "number", explode(sequence("first", "last")).alias("draw")
    )


def _sample_documents(
    docs_with_plan: DataFrame, block_size: int, whole_documents: bool, seed: int
) -> DataFrame:
    """Return one row per document and epoch within the source's quota, with its permuted block index as `draw`."""
    ordered = docs_with_plan.filter(col("size") > 0).withColumn(
        "order", xxhash64(lit(seed), "doc_id")
    )
    with_offsets = with_cumulative_offset(
        ordered, "offset", ["number"], ["order", "doc_id"], col("size")
    )
    epochs = sequence(lit(0), expr("(quota - 1 - offset) DIV source_size"))
    samples = (
        with_offsets.filter(col("offset") < col("quota"))
        .withColumn("epoch", explode(epochs))
        .withColumn("begin", col("epoch") * col("source_size") + col("offset"))
        .withColumn("taken", least("size", col("quota") - col("begin")))
    )
    if whole_documents:
        samples = samples.filter(2 * col("taken") >= col("size")).withColumn(
            "taken", col("size")
        )
    permuted_block = (
        expr(f"begin DIV {block_size:d}") * col("stride") + col("shift")
    ) % col("blocks")
    return samples.select(
        "doc_id", "epoch", "taken", "number", permuted_block.alias("draw")
    )
