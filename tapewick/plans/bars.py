"""Candles and bars over the full trade history, computed on demand or materialized in a table."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.maintenance import candle_store
from tapewick.operators import candles, ticks
from tapewick.plans.defaults import work_folder
from tapewick.sources.dataset import read_input
from tapewick.sources.table import ParquetTable


def distinct_trade_candles(
    spark: SparkSession, data_dir: str, *, bucket_seconds: int = 300
) -> DataFrame:
    """Return candles with distinct trade id counts, sorted newest first for browsing."""
    return candles.distinct_trade_candles(
        read_input(spark, data_dir, "trades"), bucket_seconds
    )


def candle_quality_view(
    spark: SparkSession, data_dir: str, *, bucket_seconds: int = 300
) -> DataFrame:
    """Return `distinct_trade_candles` sorted by symbol, so gaps in a series are easy to spot."""
    return candles.distinct_trade_candles(
        read_input(spark, data_dir, "trades"), bucket_seconds, by_symbol=True
    )


def side_volume_bars(
    spark: SparkSession, data_dir: str, *, bucket_seconds: int = 300
) -> DataFrame:
    """Return bars with separate buy and sell volume for each symbol."""
    return candles.side_volume_bars(
        read_input(spark, data_dir, "trades"), bucket_seconds
    )


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLCV, VWAP, buy volume share and market share for each symbol."""
    return candles.daily_summary(read_input(spark, data_dir, "trades"))


def tick_bars(
    spark: SparkSession, data_dir: str, *, trades_per_bar: int = 100
) -> DataFrame:
    """Return bars with a fixed trade count, which preserve detail during bursts of activity."""
    return ticks.tick_bars(read_input(spark, data_dir, "trades"), trades_per_bar)


def largest_trades(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top `count` trades by size for each symbol and day."""
    return ticks.largest_trades(read_input(spark, data_dir, "trades"), count)


def store_candles_all_sizes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the precomputed candle table, which has one partition per dashboard resolution."""
    location = f"{work_folder(spark, output_dir)}/candles_by_size"
    table = ParquetTable(spark, location, candle_store.SIZED_CANDLE, "bucket_seconds")
    table.replace(
        candles.multi_resolution_candles(read_input(spark, data_dir, "trades"))
    )
    return table.read()


def refresh_stored_candles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored one-minute candles from the trade table and any log records missing from it."""
    table = ParquetTable(
        spark,
        f"{work_folder(spark, output_dir)}/minute_candles",
        candle_store.REFRESHED_CANDLE,
    )
    trades = read_input(spark, data_dir, "trades")
    trade_log = read_input(spark, data_dir, "trade_log")
    candle_store.update_candle_table(table, trades, trade_log)
    return table.read().drop("hour_id")
