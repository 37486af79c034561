"""Maintain a materialized candle table so readers do not re-aggregate trades on every refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tapewick import schemas
from tapewick.functions.times import (
    HOUR,
    LOCAL_ZONE,
    SECONDS_PER_MINUTE,
    local_literal,
    seconds,
    slot_number,
)
from tapewick.maintenance.upsert import upsert
from tapewick.operators import candles, filters, reconcile
from tapewick.operators.candles import CANDLE_KEY
from tapewick.operators.matching import anti_join, semi_join
from tapewick.operators.records import parse_trades, with_hour_id
from tapewick.sources.scratch import materialize
from tapewick.sources.table import ParquetTable

SIZED_CANDLE = schemas.build_schema(
    schemas.build_schema(bucket_seconds=schemas.INT), candles.CANDLE_SCHEMA
)
REFRESHED_CANDLE = schemas.build_schema(
    candles.CANDLE_SCHEMA, action=schemas.STRING, hour_id=schemas.STRING
)


def update_candle_table(
    table: ParquetTable,
    trades: DataFrame,
    records: DataFrame,
    width_seconds: int = SECONDS_PER_MINUTE,
    zone: str = LOCAL_ZONE,
) -> None:
    """Incrementally refresh candles from `trades` (must be a file scan) and log records not yet stored.

    The first run is a full load. Later runs recompute only candles affected by the retained log or by
    trade files modified after the high-water mark. A trade is therefore included even if it was stored
    and expired from the log between two runs.
    """
    watermark_path = table.folder / "_newest_trade_file"
    modified_at = col("_metadata.file_modification_time")
    table.finish_interrupted_rewrites()
    new_watermark = trades.agg(unix_micros(F.max(modified_at))).first()[0] or 0
    trigger_trades = parse_trades(records, "symbol", zone=zone).select(
        "symbol", "exchange_time_ts"
    )
    if previous_watermark := watermark_path.exists() and watermark_path.read_text():
        newly_stored_trades = trades.filter(
            modified_at > timestamp_micros(lit(int(previous_watermark)))
        )
        trigger_trades = trigger_trades.union(
            newly_stored_trades.select(*trigger_trades.columns)
        )
    else:
        store(table, trades, width_seconds)
    recompute_affected_candles(
        table,
        trades,
        reconcile.find_unstored_records(records, trades, zone),
        width_seconds,
        trigger_trades,
    )
    watermark_path.write_text(str(new_watermark))


def store(
    table: ParquetTable, trades: DataFrame, width_seconds: int = SECONDS_PER_MINUTE
) -> None:
    """Overwrite a `REFRESHED_CANDLE` table with candles aggregated from stored trades."""
    candles_df = candles.candles(trades, width_seconds).withColumn(
        "action", lit("kept")
    )
    table.replace(with_hour_id(candles_df, "bucket_start"))


def recompute_affected_candles(
    table: ParquetTable,
    old_trades: DataFrame,
    new_trades: DataFrame,
    width_seconds: int = SECONDS_PER_MINUTE,
    trigger_trades: DataFrame | None = None,
) -> None:
    """Recompute the candles affected by `trigger_trades` (default: `new_trades`), regardless of age.

    Changed candles are upserted as "inserted" if they contain only new trades, "kept" if only old ones,
    and "updated" otherwise. Each is rebuilt from scratch, so repeating a refresh never double-counts.
    """
    bucketed_df = candles.with_time_bucket(
        new_trades if trigger_trades is None else trigger_trades, width_seconds
    )
    affected_keys = materialize(bucketed_df.select(*CANDLE_KEY).distinct())
    bucket_start = col("bucket_start")
    hourly_ranges = affected_keys.groupBy(slot_number(bucket_start, HOUR)).agg(
        F.min(bucket_start), F.max(bucket_start) + seconds(width_seconds)
    )
    is_in_range = filters.covering_range_predicate(
        "exchange_time_ts", [row[1:] for row in hourly_ranges.collect()], local_literal
    )
    old_df = semi_join(
        candles.with_time_bucket(old_trades.filter(is_in_range), width_seconds),
        affected_keys,
        CANDLE_KEY,
    )
    new_df = candles.with_time_bucket(new_trades, width_seconds).withColumn(
        "is_new", lit(True)
    )

    action = when(count("is_new") == 0, "kept").when(
        count("is_new") == count("*"), "inserted"
    )
    recomputed_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*CANDLE_KEY)
        .agg(*candles.trade_aggregates(), action.otherwise("updated").alias("action"))
        .transform(candles.with_prices)
    )
    stored = table.read(
        table.partitions_of(with_hour_id(affected_keys, "bucket_start"))
    )
    upsert(
        table,
        _find_changed_candles(with_hour_id(recomputed_df, "bucket_start"), stored),
        CANDLE_KEY,
    )


def _find_changed_candles(recomputed_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new or changed candles, comparing volume to 12 significant digits as float sums vary between runs."""
    rounded_columns = {"rounded_volume": format_string("%.11e", "volume")}
    join_keys = [*stored.drop("volume").columns, *rounded_columns]
    return anti_join(
        recomputed_df.withColumns(rounded_columns),
        stored.withColumns(rounded_columns),
        join_keys,
    ).drop(*rounded_columns)
