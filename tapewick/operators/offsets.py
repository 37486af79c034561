"""Log offset operations: consumer positions, offset range filters and micro-batch metrics.

A *positions* table has one row per topic and partition, whose `position` is the next offset to read.
"""

from collections.abc import Callable
from datetime import datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tapewick.functions import id_sets
from tapewick.functions.text import is_blank
from tapewick.functions.times import instant_literal
from tapewick.operators import ordered
from tapewick.operators.records import LOG_ADDRESS, LOG_PARTITION
from tapewick.sources.catalog import quote_literal
from tapewick.sources.scratch import with_size_stats

# Push down offset bounds for at most this many individual partitions and this many partition ranges.
# More would cost more per record than they save. Candidates are the partitions with the highest positions.
_MAX_SCAN_BOUNDS = 16
_MAX_PARTITIONS_CONSIDERED = 10_000


def committed_positions(saved_offsets: DataFrame) -> DataFrame:
    """Return the end offset of each partition's last committed batch."""
    committed = saved_offsets.filter("is_committed")
    return committed.groupBy(*LOG_PARTITION).agg(
        max_by("end_offset", "batch_id").alias("position")
    )


def positions_at(saved_offsets: DataFrame, as_of: datetime) -> DataFrame:
    """Return each partition's highest end offset among batches planned by `as_of`, committed or not."""
    return _max_end_offsets(
        saved_offsets.filter(col("planned_at") <= instant_literal(as_of))
    )


def _max_end_offsets(saved_offsets: DataFrame) -> DataFrame:
    return saved_offsets.groupBy(*LOG_PARTITION).agg(
        F.max("end_offset").alias("position")
    )


def end_positions(records: DataFrame) -> DataFrame:
    """Return each partition's log end offset, one past its last record."""
    return records.groupBy(*LOG_PARTITION).agg(
        (F.max("log_offset") + 1).alias("position")
    )


def with_position(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the `position` of each record's partition, null if it has none."""
    return records.join(with_size_stats(positions), LOG_PARTITION, "left").select(
        *records.columns, "position"
    )


def filter_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records at or after the positions. Partitions without a position are kept in full."""
    positions = with_size_stats(positions)
    is_at_or_after = coalesce(col("log_offset") >= col("position"), lit(True))
    return (
        with_position(
            records.filter(_build_pushdown_filter(positions, ">=", min)), positions
        )
        .filter(is_at_or_after)
        .drop("position")
    )


def filter_before_positions(
    records: DataFrame, positions: DataFrame, keep_others: bool = False
) -> DataFrame:
    """Return records before the positions. Partitions without a position are kept only with `keep_others`."""
    positions = with_size_stats(positions)
    is_before = coalesce(col("log_offset") < col("position"), lit(keep_others))
    return (
        with_position(
            records.filter(_build_pushdown_filter(positions, "<", max)), positions
        )
        .filter(is_before)
        .drop("position")
    )


def _build_pushdown_filter(
    positions: DataFrame, comparison: str, bound_fn: Callable
) -> Column:
    """Build a predicate on literals that lets the scan skip row groups. It never excludes a matching record."""
    top_positions = (
        positions.select(*LOG_PARTITION, "position")
        .orderBy(desc("position"))
        .take(_MAX_PARTITIONS_CONSIDERED)
    )
    consecutive_groups = groupby(
        enumerate(sorted(top_positions)),
        lambda item: (item[1].topic, item[1].log_partition - item[0]),
    )
    partition_ranges = sorted(
        ([row for _, row in group] for _, group in consecutive_groups),
        key=len,
        reverse=True,
    )
    predicates = [
        f"(log_offset {comparison} {bound_fn(row.position for row in group)} OR log_partition < {group[0].log_partition}"
        f" OR log_partition > {group[-1].log_partition} OR topic != {quote_literal(group[0].topic)})"
        for group in (
            *partition_ranges[:_MAX_SCAN_BOUNDS],
            *([row] for row in top_positions[:_MAX_SCAN_BOUNDS]),
        )
    ]
    return expr(" AND ".join(predicates) or "true")


def consumed_between(
    records: DataFrame, saved_offsets: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return records consumed by batches planned between `start` (exclusive) and `end` (inclusive)."""
    records_from_start = filter_from_positions(
        records, positions_at(saved_offsets, start)
    )
    return filter_before_positions(records_from_start, positions_at(saved_offsets, end))


def with_batch(df: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Add `batch`: the `batch_id` and `planned_at` of the first batch that read past each row's offset, or null.

    Rows are unioned with batch end markers and scanned in descending offset order within each partition.
    """
    first_batch = F.min(struct("batch_id", "planned_at")).alias("ending")
    batch_ends = saved_offsets.groupBy(
        *LOG_PARTITION, (col("end_offset") - 1).alias("log_offset")
    ).agg(first_batch)
    combined = df.unionByName(batch_ends, allowMissingColumns=True).withColumn(
        "falling", bitwise_not("log_offset")
    )
    aggregates = {"batch": ordered.RunningAggregate(col("ending"), F.min)}
    scanned = ordered.with_running_aggregates(
        combined,
        LOG_PARTITION,
        ["falling"],
        ordered.number_chunks(col("falling")),
        aggregates,
    )
    return scanned.filter(col("ending").isNull()).drop("ending", "falling")


def batch_metrics(saved_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records, rows and partitions read by each micro-batch, including empty batches.

    A range join would compare each record with every batch in its partition. Instead, batch end
    offsets split each partition into numbered segments, and a batch covers a range of segments:
    exactly one, unless the batch was empty or the consumer was rewound.
    """
    segments = with_size_stats(_aggregate_segments(saved_offsets, records))
    batch_ends = saved_offsets.join(
        segments.select(
            *LOG_PARTITION,
            col("start_offset").alias("end_offset"),
            col("segment").alias("stop"),
        ),
        [*LOG_PARTITION, "end_offset"],
    )
    start_segment = zeroifnull("previous.stop")
    stop_segment = col("stop")
    batch_segments = (
        ordered.with_previous(
            batch_ends,
            LOG_PARTITION,
            "batch_id",
            ordered.number_chunks(col("batch_id")),
            ["stop"],
        )
        .withColumn(
            "segment",
            explode_outer(
                when(
                    start_segment < stop_segment,
                    sequence(start_segment, stop_segment - 1),
                )
            ),
        )
        .join(segments, [*LOG_PARTITION, "segment"], "left")
    )
    return batch_segments.groupBy("topic", "batch_id").agg(
        F.min("planned_at").alias("planned_at"),
        bool_and("is_committed").alias("is_committed"),
        zeroifnull(F.sum("records")).alias("records"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        count_distinct(when(col("records") > 0, col("log_partition"))).alias(
            "partitions_read"
        ),
        F.max("newest_record_at").alias("newest_record_at"),
    )


def _aggregate_segments(saved_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate records between consecutive batch end offsets. Segment n starts at the nth end offset."""
    boundaries = saved_offsets.select(
        *LOG_PARTITION, col("end_offset").alias("log_offset")
    ).distinct()
    partials = with_size_stats(
        _preaggregate_records(
            filter_before_positions(records, _max_end_offsets(saved_offsets)),
            boundaries,
        )
    )
    is_boundary = col("records").isNull()
    segmented = ordered.with_running_aggregates(
        partials.unionByName(boundaries, allowMissingColumns=True),
        LOG_PARTITION,
        ["log_offset"],
        ordered.number_chunks(col("log_offset")),
        {"segment": ordered.total(is_boundary.cast("bigint"))},
    )
    return segmented.groupBy(*LOG_PARTITION, "segment").agg(
        F.max(when(is_boundary, col("log_offset"))).alias("start_offset"),
        F.sum("records").alias("records"),
        F.sum("row_count").alias("row_count"),
        F.max("newest_record_at").alias("newest_record_at"),
    )


def _preaggregate_records(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Pre-aggregate groups of up to 64 adjacent records within a segment, keyed by their first `log_offset`."""
    word_keys = [*LOG_PARTITION, "word"]
    word_index = id_sets.word("log_offset")
    boundary_bitmaps = (
        boundaries.withColumn("word", word_index)
        .groupBy(*word_keys)
        .agg(id_sets.bitmap_agg("log_offset").alias("cuts"))
    )
    return (
        records.select(
            *LOG_ADDRESS, "log_timestamp", is_blank(col("log_value")).alias("is_blank")
        )
        .withColumn("word", word_index)
        .join(with_size_stats(boundary_bitmaps), word_keys, "left")
        .groupBy(
            *word_keys, id_sets.bitmap_rank("cuts", "log_offset").alias("cuts_passed")
        )
        .agg(
            F.min("log_offset").alias("log_offset"),
            count("*").alias("records"),
            count_if(~col("is_blank")).alias("row_count"),
            F.max("log_timestamp").alias("newest_record_at"),
        )
        .drop("word", "cuts_passed")
    )
