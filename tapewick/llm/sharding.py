"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard. The
largest shard is then within 4/3 of optimal (Graham, "Bounds on Multiprocessing Timing Anomalies",
1969). Groups of equal size are interchangeable, so the heap needs only a size histogram: a total of
n bytes has fewer than sqrt(2n) distinct sizes. The resulting loads exactly match those from
scheduling each group individually.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from tapewick.llm.frames import with_cumulative_offset
from tapewick.llm.staging import StagingArea, materialize
from tapewick.sources.scratch import literal_rows

_SCHEDULE_SCHEMA = (
    StructType()
    .add("size", LongType())
    .add("shards", ArrayType(IntegerType()))
    .add("ends", ArrayType(LongType()))
)
# With at least this many equal-sized groups per shard, bulk assignment is faster than assigning them one by one.
_BULK_ASSIGN_FACTOR = 16


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column, row_id: Column
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, 0-based `slot` within that shard.

    Rows with the same `group_key` share a shard, and null keys form one group. A group's size is the
    sum of its rows' `size`, ignoring nulls, with a minimum of 1. Equal-sized groups and the slots in a
    shard are ordered by hashes of `group_key` and `row_id`, so the result is deterministic. All rows,
    including duplicates, and all columns are preserved, except that an existing `shard` or `slot` is
    replaced. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(
        xxhash64(group_key).alias("group"),
        size.cast("long").alias("size"),
        xxhash64(row_id, group_key).alias("place"),
        struct("*").alias("row"),
    )
    with StagingArea(df.sparkSession) as staging:
        groups = staging.store(
            keyed.groupBy("group").agg(greatest(F.sum("size"), lit(1)).alias("size"))
        )
        assignments = materialize(_assign_groups_to_shards(groups, num_shards, staging))
    with_slots = with_cumulative_offset(
        keyed.join(assignments, "group"), "slot", ["shard"], ["place"], lit(1)
    )
    input_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_slots.select(*input_columns, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def schedule_groups(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield (size, group count per shard) for each (size, group count) in the histogram, largest size first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in sorted(histogram, reverse=True):
        shard_counts = (
            _fill_to_level(heap, size, count)
            if count >= _BULK_ASSIGN_FACTOR * num_shards
            else Counter()
        )
        for _ in range(count - shard_counts.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            shard_counts[shard] += 1
        yield size, shard_counts


def _fill_to_level(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Bulk-assign groups to fill the shards to the highest load level reachable with `count` groups."""

    def groups_needed(load: int, level: int) -> int:
        return max(0, -((load - level) // size))

    levels = range(heap[0][0], heap[0][0] + size * count + 1)
    level = levels[
        bisect_right(
            levels,
            count,
            key=lambda level: sum(groups_needed(load, level) for load, _ in heap),
        )
        - 1
    ]
    shard_counts = Counter(
        {shard: groups_needed(load, level) for load, shard in heap if load < level}
    )
    heap[:] = sorted((load + size * shard_counts[shard], shard) for load, shard in heap)
    return shard_counts


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, staging: StagingArea
) -> DataFrame:
    """Number the groups of each size and assign each shard a contiguous range of those numbers."""
    histogram = groups.groupBy("size").count().toArrow().to_pydict()
    schedule = schedule_groups(
        zip(histogram["size"], histogram["count"], strict=True), num_shards
    )
    ranges = [
        (size, list(shard_counts), list(accumulate(shard_counts.values())))
        for size, shard_counts in schedule
    ]
    schedule_df = staging.store(
        literal_rows(groups.sparkSession, ranges, _SCHEDULE_SCHEMA)
    )
    numbered = with_cumulative_offset(groups, "number", ["size"], ["group"], lit(1))
    range_idx = F.size(F.filter("ends", lambda end: end <= col("number")))
    return numbered.join(schedule_df, "size").select(
        "group", get("shards", range_idx).alias("shard")
    )
