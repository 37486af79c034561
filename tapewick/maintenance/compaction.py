"""Compact the small files produced by streaming writes into fewer files of a target size."""

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tapewick import schemas
from tapewick.maintenance.inspection import files_per_partition
from tapewick.operators.inventory import MIB, TARGET_FILE_BYTES
from tapewick.session import overridden
from tapewick.sources.folders import Partition
from tapewick.sources.scratch import literal_rows, with_size_stats
from tapewick.sources.table import ParquetTable

# A file is split once it exceeds the target size by this factor.
OVERSIZE = 1.8
# Sort order within rewritten files, which enables data skipping for single-symbol queries.
CLUSTERING = ("symbol", "exchange_time_ts")
# Output files per step. This bounds temporary storage, the work lost on failure,
# and how long a concurrent writer is blocked.
FILES_PER_STEP = 2048
# Maximum input bytes per task, unless a single row group is larger. A task that fans rows out
# to many output files buffers them all uncompressed, at about ten times this size.
SPLIT_BYTES = 16 * MIB
# Maximum small files per task, matching Spark's defaults.
FILES_PER_SPLIT = 32

# Target file count for each partition that needs a rewrite.
CompactionPlan = Mapping[Partition, int]


def compact(
    table: ParquetTable,
    before_hour: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = 2,
    rewrite_all: bool = False,
    among: Collection[str] | None = None,
    **options,
) -> list[str]:
    """Run `compact_partitions` on hours before `before_hour`. If `among` is given, no other partitions are listed."""
    hours = table.partitions() if among is None else among
    closed_hours = [hour for hour in hours if hour is not None and hour < before_hour]
    return compact_partitions(
        table, closed_hours, target_file_bytes, min_input_files, rewrite_all, **options
    )


def compact_partitions(
    table: ParquetTable,
    partitions: Collection[Partition],
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = 2,
    rewrite_all: bool = False,
    files_per_step: int = FILES_PER_STEP,
    write_lock: AbstractContextManager | None = None,
    on_prepared: Callable[[CompactionPlan], None] = lambda step: None,
) -> list[Partition]:
    """Compact the given partitions that have at least `min_input_files` files, and return those rewritten.

    Unless `rewrite_all` is set, partitions that already meet the target size are skipped, so a second
    run is a no-op. Rows and their lineage columns are preserved. An interrupted run loses no data:
    the table's next writer completes it. Raises `ValueError` if the target size cannot be met.

    Another thread may keep appending under `write_lock`. Each step stages its files without the lock,
    then calls `on_prepared` before acquiring the lock to commit them. Concurrently appended rows are
    preserved in separate files.
    """
    if target_file_bytes < 1:
        raise ValueError(f"target_file_bytes must be positive, got {target_file_bytes}")
    write_lock = write_lock or nullcontext()
    with write_lock:
        table.finish_interrupted_rewrites()
    plan = _plan_compaction(
        table, partitions, target_file_bytes, min_input_files, rewrite_all
    )
    selected_partitions = sorted(plan)
    attempted_plans = []
    # File counts are estimated from input size, which small files inflate; later passes correct the estimate.
    while plan:
        if attempted_plans.count(plan) == 2:
            raise ValueError(
                f"{sorted(plan)} of {table.location} cannot be cut into {target_file_bytes}-byte files"
            )
        # Range partitioning by symbol can skew file sizes, so a failed plan is retried with a uniform distribution.
        by_symbol, appended_partitions = (
            "symbol" in table.schema.names and plan not in attempted_plans,
            set(),
        )
        attempted_plans.append(plan)
        for step in _split_plan(plan, files_per_step):
            appended_partitions |= _rewrite_partitions(
                table, step, by_symbol, write_lock, on_prepared
            )
        partitions_to_recheck = [
            partition
            for partition, file_count in plan.items()
            if file_count > 1 and partition not in appended_partitions
        ]
        plan = _plan_compaction(table, partitions_to_recheck, target_file_bytes)
    return selected_partitions


def _plan_compaction(
    table: ParquetTable,
    partitions: Collection[Partition],
    target: int,
    min_input_files: int = 1,
    rewrite_all: bool = False,
) -> CompactionPlan:
    plan = {}
    for partition, file_count, total_bytes, largest_file_bytes in (
        files_per_partition(table, partitions).collect() if partitions else []
    ):
        target_file_count = max(1, math.ceil(total_bytes / target))
        if file_count >= min_input_files and (
            rewrite_all
            or file_count >= 2 * target_file_count
            or largest_file_bytes > OVERSIZE * target
        ):
            plan[partition] = target_file_count
    return plan


def _split_plan(plan: CompactionPlan, files_per_step: int) -> Iterator[CompactionPlan]:
    """Split the plan into steps of whole partitions, oldest first."""
    step, files_in_step = {}, 0
    for partition, file_count in sorted(plan.items()):
        if step and files_in_step + file_count > files_per_step:
            yield step
            step, files_in_step = {}, 0
        step[partition] = file_count
        files_in_step += file_count
    if step:
        yield step


def _rewrite_partitions(
    table: ParquetTable,
    step: CompactionPlan,
    by_symbol: bool,
    write_lock: AbstractContextManager,
    on_prepared: Callable[[CompactionPlan], None],
) -> set[Partition]:
    """Rewrite the files of one step, and return the partitions that received concurrent appends."""
    with write_lock:
        snapshot_df = table.read_with_lineage(step)
    with table.begin_rewrite(step) as rewrite:
        repartitioned_df = _one_task_per_file(
            snapshot_df, table.partition_column, step, by_symbol
        )
        with _limit_split_size(table.spark):
            rewrite.save(repartitioned_df)
        on_prepared(step)
        with write_lock:
            current_df, appended_partitions = table.read_with_lineage(step), []
            snapshot_files = set(snapshot_df.inputFiles())
            current_files = set(current_df.inputFiles())
            if snapshot_files - current_files:
                raise RuntimeError(
                    f"another writer replaced files of {table.location} during its compaction"
                )
            # File names include the write ID, so the name alone identifies new files.
            if new_file_names := {
                path.rpartition("/")[2] for path in current_files - snapshot_files
            }:
                appended_df = current_df.filter(
                    col("_metadata.file_name").isin(new_file_names)
                )
                appended_partitions = table.partitions_of(appended_df)
                table.require_known_columns(appended_partitions)
                rewrite.save(appended_df)
            rewrite.seal(step)
            table.finish_rewrite(rewrite)
    return set(appended_partitions)


def _limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps input splits at `SPLIT_BYTES`, or the session's limit if lower."""
    split_bytes = min(
        SPLIT_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // FILES_PER_SPLIT),
    }
    return overridden(spark, settings)


def _one_task_per_file(
    rows: DataFrame, column: str, step: CompactionPlan, by_symbol: bool
) -> DataFrame:
    """Repartition to one task per output file, so large table partitions are written in parallel."""
    *first_slots, slot_count = accumulate(step.values(), initial=0)
    slot_schema = schemas.build_schema(
        schemas.select_fields(rows.schema, column),
        first_slot=schemas.INT,
        slots=schemas.INT,
    )
    slots_df = literal_rows(
        rows.sparkSession,
        list(zip(step, first_slots, step.values(), strict=True)),
        slot_schema,
    )
    # Hashing the file name and row index spreads even duplicate rows, and is deterministic across task retries.
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    salted_df = rows.withColumn(
        "_place", shiftrightunsigned(row_hash, 32) / 2**32
    ).join(slots_df, column)
    if by_symbol and slot_count > len(step):
        salted_df = _scale_to_symbol_ranges(salted_df, column)
    partition_id = (
        col("first_slot") + least(floor(col("_place") * col("slots")), col("slots") - 1)
    ).cast("int")
    sort_columns = [name for name in CLUSTERING if name in rows.columns] or [column]
    return (
        salted_df.repartitionById(slot_count, partition_id)
        .sortWithinPartitions(*sort_columns)
        .select(*rows.columns)
    )


def _scale_to_symbol_ranges(salted_df: DataFrame, column: str) -> DataFrame:
    """Rescale each row's `_place` to its symbol's subrange of [0, 1), so readers can skip whole files."""
    keyed_df = salted_df.withColumn("_symbol", struct("symbol"))
    partition_window = Window.partitionBy(column)
    count = col("count")
    preceding_count = F.sum(count).over(partition_window.orderBy("_symbol")) - count
    total_count = F.sum(count).over(partition_window)
    symbol_counts = keyed_df.groupBy(column, "_symbol").count()
    symbol_ranges = symbol_counts.select(
        column,
        "_symbol",
        (preceding_count / total_count).alias("_before"),
        (count / total_count).alias("_share"),
    )
    scaled_position = col("_before") + col("_place") * col("_share")
    return keyed_df.join(
        with_size_stats(symbol_ranges), [column, "_symbol"]
    ).withColumn("_place", scaled_position)
