"""Archive old hourly partitions to keep the live trade table small."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from tapewick import schemas
from tapewick.functions.times import local_literal, utc_now
from tapewick.operators.candles import MAX_LOOKBACK_HOURS
from tapewick.operators.filters import first_hour_of_lookback
from tapewick.sources.commits import Commit
from tapewick.sources.table import ParquetTable


def open_archive_table(live_table: ParquetTable, location: str) -> ParquetTable:
    """Open a table's archive, whose schema adds `archived_at` and `origin` (the row's source commit)."""
    archive_schema = schemas.build_schema(
        live_table.schema, archived_at=schemas.LOCAL_TIME, origin=schemas.STRING
    )
    archive_table = ParquetTable(live_table.spark, location, archive_schema)
    if archive_table.folder.uri() == live_table.folder.uri():
        raise ValueError(f"{location} cannot be its own archive")
    return archive_table


def archive_old_hours(
    live_table: ParquetTable,
    archive_table: ParquetTable,
    as_of: datetime,
    retention_hours: int = MAX_LOOKBACK_HOURS,
) -> int:
    """Archive hours that ended at least `retention_hours` before the local time `as_of`.

    Returns the number of newly archived rows. Late-arriving rows are appended to their archived
    partition, and rows with a null hour stay in the live table. Live partitions are truncated last,
    after the archived row counts are verified. An interrupted run is safe to retry: `origin`
    distinguishes rows already copied from identical rows that arrived later.
    """
    live_table.finish_interrupted_rewrites()
    cutoff_hour = first_hour_of_lookback(retention_hours, as_of)
    old_hours = [
        hour
        for hour in live_table.partitions()
        if hour is not None and hour < cutoff_hour
    ]
    if not (hours := live_table.partitions_of(live_table.read(old_hours))):
        return 0
    live_table.create().require_known_columns(hours)
    # Rows from external writers have no commit ID, so fall back to the file name.
    origin = coalesce("commit_id", "_metadata.file_name").alias("origin")
    source_df = live_table.read_with_lineage(hours).select(
        *live_table.schema.names, origin
    )

    unarchived_df = _find_unarchived_rows(source_df, archive_table, hours).withColumn(
        "archived_at", local_literal(as_of)
    )
    write_result = archive_table.append(
        unarchived_df, Commit(f"hours before {cutoff_hour} of {live_table.location}")
    )
    if not _find_incomplete_origins(source_df, archive_table.read(hours)).isEmpty():
        raise RuntimeError(
            f"{archive_table.location} lacks rows that were written to it; {live_table.location} keeps them"
        )
    live_table.expire_versions(utc_now())
    live_table.empty_partitions(hours)
    return write_result.row_count


def _count_by_origin(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("hour_id", "origin").agg(count("*").alias(count_column))


def _find_unarchived_rows(
    source_df: DataFrame, archive_table: ParquetTable, hours: list[str]
) -> DataFrame:
    """Return rows missing from the archive. Only hours started by an interrupted run need a row-level diff."""
    archived_df = archive_table.read(hours).select(*source_df.columns)
    started_hours = archive_table.partitions_of(
        _count_by_origin(archived_df, "held").join(
            _count_by_origin(source_df, "live"), ["hour_id", "origin"]
        )
    )
    is_started = archive_table.is_in(started_hours)
    return source_df.filter(~is_started).unionByName(
        source_df.filter(is_started).exceptAll(archived_df.filter(is_started))
    )


def _find_incomplete_origins(source_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    counts = _count_by_origin(source_df, "live").join(
        _count_by_origin(archived_df, "held"), ["hour_id", "origin"], "left"
    )
    return counts.filter(zeroifnull("held") < col("live"))
