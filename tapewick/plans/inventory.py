"""Warehouse-wide table maintenance based on commit and data file metadata."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapewick.maintenance import retention
from tapewick.operators import inventory
from tapewick.plans.defaults import CLOCK, CLOCK_INSTANT, work_folder
from tapewick.sources.dataset import read_input


def file_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size statistics for each table's active files to detect small-file problems."""
    active_files = inventory.live(read_input(spark, data_dir, "table_files"))
    return inventory.file_size_stats(active_files, "table_name").drop("size_in_bytes")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's commit history with counts of the files and rows added and removed."""
    return inventory.history(
        read_input(spark, data_dir, "table_commits"),
        read_input(spark, data_dir, "table_files"),
    )


def compaction_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime = CLOCK,
    target_file_bytes: int = inventory.TARGET_FILE_BYTES,
) -> DataFrame:
    """Find closed hourly partitions with small files to compact, across all tables."""
    return inventory.compaction_candidates(
        read_input(spark, data_dir, "table_files"), clock, target_file_bytes
    )


def expire_old_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: datetime = CLOCK_INSTANT,
    retention_minutes: float = 90.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the retention period, write the retained history and the list of unreferenced files, and count both."""
    commits = read_input(spark, data_dir, "table_commits")
    files = read_input(spark, data_dir, "table_files")
    retention_period = timedelta(minutes=retention_minutes)
    return retention.expire_inventory(
        commits, files, work_folder(spark, output_dir), clock, retention_period
    )
