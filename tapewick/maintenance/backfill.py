"""Backfill and repair trade tables in batch, from the log or from an earlier replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tapewick import schemas
from tapewick.functions.text import as_text
from tapewick.functions.times import LOCAL_ZONE, utc_now
from tapewick.functions.trades import TRADE_IDENTITY
from tapewick.operators import quality, reconcile
from tapewick.operators.matching import prefilter_by_key_range, semi_join
from tapewick.operators.records import (
    ACCEPTED,
    LOG_ADDRESS,
    conform_to_schema,
    with_hour_id,
    with_verdict,
)
from tapewick.sources.commits import Commit
from tapewick.sources.scratch import cached, materialize
from tapewick.sources.table import ParquetTable

MIGRATED_TRADE_SCHEMA = schemas.build_schema(
    schemas.NARROW_TRADE, old_hour_id=schemas.STRING
)


def catch_up(table: ParquetTable, records: DataFrame, zone: str = LOCAL_ZONE) -> int:
    """Append log records not yet stored in any partition, and return the number appended.

    This is idempotent and needs no checkpoint.
    """
    table.finish_interrupted_rewrites()
    return table.append(
        reconcile.find_unstored_records(records, table.read(), zone), Commit("catch-up")
    ).row_count


def validate_and_append(
    records: DataFrame,
    accepted_table: ParquetTable,
    quarantine_table: ParquetTable,
    zone: str = LOCAL_ZONE,
) -> None:
    """Append valid trades to `accepted_table`, and quarantine other records with their raw payload and verdict.

    Offsets already stored are skipped, so the log can be reprocessed even after it has grown or rolled over.
    """
    is_accepted = col("verdict") == ACCEPTED
    validated_df = with_verdict(records, zone).withColumn(
        "log_value", when(~is_accepted, col("log_value"))
    )
    with cached(validated_df.drop("exchange")) as parsed_df:
        trades = with_hour_id(parsed_df.filter(is_accepted)).withColumn(
            "log_key", as_text(col("log_key"))
        )
        for table, df in (
            (accepted_table, trades),
            (quarantine_table, parsed_df.filter(~is_accepted)),
        ):
            table.finish_interrupted_rewrites()
            table.append(
                df if table.is_empty() else _exclude_stored_offsets(df, table),
                Commit("validation"),
            )


def _exclude_stored_offsets(df: DataFrame, table: ParquetTable) -> DataFrame:
    stored_offsets = table.read(table.partitions_of(df)).select(*LOG_ADDRESS)
    return df.join(
        prefilter_by_key_range(stored_offsets, df, "log_partition", "log_offset"),
        LOG_ADDRESS,
        "left_anti",
    )


def migrate_to_exchange_hour(wide_trades: DataFrame) -> DataFrame:
    """Convert 18-column trades to the 11-column schema, keeping the previous partition as `old_hour_id`."""
    return conform_to_schema(
        with_hour_id(wide_trades.withColumnRenamed("hour_id", "old_hour_id")),
        MIGRATED_TRADE_SCHEMA,
    )


def merge_trades(table: ParquetTable, replayed_trades: DataFrame) -> DataFrame:
    """Upsert the latest replayed version of each trade, replacing all existing rows for that trade.

    Returns each merged trade's ID, symbol, hour and `action`: "updated" if it existed, otherwise "inserted".
    Only partitions that gain or lose a row are rewritten, so repeating a merge writes nothing.
    """
    table.finish_interrupted_rewrites()
    source_df = materialize(
        quality.latest_versions(replayed_trades.select(*table.schema.names)).drop(
            "copies"
        )
    )
    trade_partitions = materialize(_find_trade_partitions(table, source_df))
    unchanged_keys = materialize(
        _find_unchanged_trades(table, source_df, trade_partitions)
    )
    changes_df = source_df.join(unchanged_keys, TRADE_IDENTITY, "left_anti")
    stale_hours = trade_partitions.join(
        unchanged_keys, TRADE_IDENTITY, "left_anti"
    ).select("hour_id")

    if hours := table.partitions_of(stale_hours.union(changes_df.select("hour_id"))):
        retained_df = table.read_with_lineage(hours).join(
            changes_df, TRADE_IDENTITY, "left_anti"
        )
        changes_with_lineage = Commit().stamp(changes_df, "merge")
        table.expire_versions(utc_now())
        table.rewrite_partitions(retained_df.unionByName(changes_with_lineage), hours)
    matched_df = trade_partitions.select(
        *TRADE_IDENTITY, lit("updated").alias("action")
    ).distinct()
    actions = source_df.select(*TRADE_IDENTITY, "hour_id").join(
        matched_df, TRADE_IDENTITY, "left"
    )
    return actions.fillna({"action": "inserted"})


def _find_trade_partitions(table: ParquetTable, trades: DataFrame) -> DataFrame:
    """Return the partitions containing each trade, with row counts in `rows`. Scans only two columns."""
    counts = (
        prefilter_by_key_range(table.read(), trades, "symbol", "trade_id")
        .groupBy(*TRADE_IDENTITY, "hour_id")
        .count()
    )
    return counts.join(trades, TRADE_IDENTITY, "left_semi").withColumnRenamed(
        "count", "rows"
    )


def _find_unchanged_trades(
    table: ParquetTable, trades: DataFrame, trade_partitions: DataFrame
) -> DataFrame:
    """Return the keys of trades that are stored exactly once and with identical values."""
    unique_keys = (
        trade_partitions.groupBy(*TRADE_IDENTITY)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") == 1)
    )
    identical_trades = semi_join(
        trades, table.read(table.partitions_of(trades)), trades.columns
    )
    return identical_trades.select(*TRADE_IDENTITY).join(
        unique_keys, TRADE_IDENTITY, "left_semi"
    )


def with_merge_action(table: ParquetTable, actions: DataFrame) -> DataFrame:
    """Return the table's rows with the `action` from `merge_trades`, defaulting to "kept".

    Only partitions containing a merged trade are joined; the rest of the table is not shuffled.
    """
    trades = table.read()
    is_merged_hour = table.is_in(table.partitions_of(actions)).eqNullSafe(True)
    labeled_df = trades.filter(is_merged_hour).join(
        actions.drop("hour_id"), TRADE_IDENTITY, "left"
    )
    return (
        trades.filter(~is_merged_hour)
        .unionByName(labeled_df, allowMissingColumns=True)
        .fillna({"action": "kept"})
    )
