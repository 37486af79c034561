"""Queries that a trading dashboard runs against stored trades on every refresh."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import candles, filters
from tapewick.plans.defaults import CLOCK, LEAD_SYMBOL, SECOND_SYMBOL
from tapewick.sources.dataset import read_input


def dashboard_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str = LEAD_SYMBOL,
    bucket_seconds: int = 60,
    lookback_hours: int = 6,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return one symbol's candles within the lookback window, newest first."""
    return candles.recent_candles(
        read_input(spark, data_dir, "trades"),
        symbol,
        bucket_seconds,
        lookback_hours,
        clock,
    )


def all_symbol_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket_seconds: int = 30,
    lookback_hours: int = 6,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return candles for all symbols within the lookback window, newest first."""
    return candles.recent_candles(
        read_input(spark, data_dir, "trades"),
        None,
        bucket_seconds,
        lookback_hours,
        clock,
    )


def latest_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str = SECOND_SYMBOL,
    count: int = 100,
    bucket_seconds: int = 300,
    lookback_hours: int = 48,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return one symbol's latest `count` candles for the table below the chart."""
    trades = read_input(spark, data_dir, "trades")
    return candles.get_latest_candles(
        candles.recent_candles(trades, symbol, bucket_seconds, lookback_hours, clock),
        count,
    )


def chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str = LEAD_SYMBOL,
    bucket_seconds: int = 1800,
    lookback_hours: int = 48,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return one symbol's OHLC series for the chart, oldest first."""
    trades = read_input(spark, data_dir, "trades")
    return candles.chart_series(
        candles.recent_candles(trades, symbol, bucket_seconds, lookback_hours, clock)
    )


def active_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 6,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return the symbols traded within the lookback window, to populate the symbol selector."""
    return candles.traded_symbols(
        filters.filter_by_lookback(
            read_input(spark, data_dir, "trades"), lookback_hours, clock
        )
    )


def gap_filled_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 6,
    clock: datetime = CLOCK,
) -> DataFrame:
    """Return a candle per subscribed product and completed minute in the lookback window, forward-filling gaps."""
    end = clock.replace(second=0, microsecond=0)
    trades = read_input(spark, data_dir, "trades")
    products = read_input(spark, data_dir, "products")
    return candles.gap_filled(
        trades, products, end - timedelta(hours=lookback_hours), end
    )


def ticker_24h(
    spark: SparkSession, data_dir: str, *, clock: datetime = CLOCK
) -> DataFrame:
    """Return the last price and trailing 24-hour statistics for each subscribed product."""
    return candles.ticker(
        read_input(spark, data_dir, "trades"),
        read_input(spark, data_dir, "products"),
        clock,
    )
