"""Batch jobs that create, backfill and repair trade tables.

Jobs that modify an input table operate on a working copy in `output_dir`, created on first use.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapewick import schemas
from tapewick.maintenance import backfill, inspection
from tapewick.operators import records
from tapewick.plans.defaults import NARROW_TABLE, WIDE_TABLE, work_folder
from tapewick.sources.commits import Commit
from tapewick.sources.dataset import read_input
from tapewick.sources.log import replay_input
from tapewick.sources.table import ParquetTable
from tapewick.sources.warehouse import Warehouse


def _create_working_copy(
    spark: SparkSession, data_dir: str, name: str, output_dir: str | None
) -> ParquetTable:
    source_df = read_input(spark, data_dir, name.rpartition(".")[2])
    table = (
        Warehouse(spark, work_folder(spark, output_dir))
        .table(name, source_df.schema)
        .create()
    )
    table.finish_interrupted_rewrites()
    if table.is_empty():
        table.append(source_df)
    return table


def create_trade_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create the trade table if it does not exist, as on every startup, and describe its columns."""
    table = _create_working_copy(spark, data_dir, NARROW_TABLE, output_dir)
    return inspection.describe_columns(spark, table.create().name)


def replay_replace_wide(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the wide trade table by overwriting it with a full log replay."""
    table = _create_working_copy(spark, data_dir, WIDE_TABLE, output_dir)
    table.replace(records.to_wide(replay_input(spark, data_dir)))
    return table.read()


def replay_append_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    note: str = "log replay",
    output_dir: str | None = None,
) -> DataFrame:
    """Append a full log replay to the wide trade table and summarize its rows by hour and commit note."""
    table = _create_working_copy(spark, data_dir, WIDE_TABLE, output_dir)
    table.append(records.to_wide(replay_input(spark, data_dir)), Commit(note))
    return inspection.rows_per_commit_note(table)


def catch_up_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recover from a lost checkpoint by appending only the log records missing from the trade table."""
    table = _create_working_copy(spark, data_dir, NARROW_TABLE, output_dir)
    backfill.catch_up(table, replay_input(spark, data_dir))
    return table.read()


def upsert_backfill_trades(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the wide table's trades into the narrow trade table and return each row with its merge action."""
    table = _create_working_copy(spark, data_dir, NARROW_TABLE, output_dir)
    source_trades = backfill.migrate_to_exchange_hour(
        read_input(spark, data_dir, "batch_trades")
    )
    merge_actions = backfill.merge_trades(table, source_trades)
    return backfill.with_merge_action(table, merge_actions)


def migrate_wide_to_narrow(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Migrate the wide trade table to the narrow schema and flag rows whose hourly partition changes."""
    table = ParquetTable(
        spark,
        f"{work_folder(spark, output_dir)}/migrated_trades",
        backfill.MIGRATED_TRADE_SCHEMA,
    )
    table.replace(
        backfill.migrate_to_exchange_hour(read_input(spark, data_dir, "batch_trades"))
    )
    return table.read().withColumn(
        "moved", ~col("hour_id").eqNullSafe(col("old_hour_id"))
    )


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest complete trades, quarantine invalid records, and return each record's validation result."""
    work_dir = work_folder(spark, output_dir)
    accepted_table = ParquetTable(
        spark, f"{work_dir}/accepted_trades", schemas.ADDRESSED_TRADE
    )
    quarantine_table = ParquetTable(
        spark, f"{work_dir}/quarantine", schemas.QUARANTINED_RECORD, "verdict"
    )
    backfill.validate_and_append(
        replay_input(spark, data_dir), accepted_table, quarantine_table
    )
    columns = [*records.LOG_ADDRESS, "symbol", "trade_id", "verdict"]
    accepted_trades = accepted_table.read().withColumn("verdict", lit(records.ACCEPTED))
    return accepted_trades.select(*columns).unionByName(
        quarantine_table.read().select(*columns)
    )
