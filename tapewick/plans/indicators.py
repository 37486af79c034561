"""Queries for technical indicators and return statistics."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import backtest, correlation, indicators, returns
from tapewick.plans.defaults import LEAD_SYMBOL
from tapewick.sources.dataset import read_input


def candle_ema(
    spark: SparkSession, data_dir: str, *, fast: int = 12, slow: int = 26
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMA) of each symbol's five-minute closes."""
    return indicators.exponential_averages(
        read_input(spark, data_dir, "trades"), (fast, slow)
    )


def candle_rsi(spark: SparkSession, data_dir: str, *, period: int = 14) -> DataFrame:
    """Compute the relative strength index (RSI) of each symbol's five-minute closes."""
    return indicators.relative_strength_index(
        read_input(spark, data_dir, "trades"), period
    )


def moving_price_bands(
    spark: SparkSession, data_dir: str, *, span: int = 20
) -> DataFrame:
    """Compute a simple moving average and a Donchian channel over each symbol's five-minute candles."""
    return indicators.price_bands(read_input(spark, data_dir, "trades"), span)


def crossover_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    fast: int = 12,
    slow: int = 26,
    fee: float = 0.001
) -> DataFrame:
    """Backtest an EMA crossover strategy per symbol, net of fees, against buy-and-hold."""
    return backtest.backtest_crossover(
        read_input(spark, data_dir, "trades"), fast, slow, fee
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative intraday VWAP at every trade timestamp."""
    return indicators.running_vwap(read_input(spark, data_dir, "trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility per symbol from one-minute returns."""
    return returns.realized_volatility(read_input(spark, data_dir, "trades"))


def symbol_betas(
    spark: SparkSession, data_dir: str, *, lead: str = LEAD_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta to the benchmark symbol `lead` from hourly returns."""
    return returns.betas(read_input(spark, data_dir, "trades"), lead)


def return_correlations(
    spark: SparkSession, data_dir: str, *, min_shared_hours: int = 3
) -> DataFrame:
    """Compute the correlation matrix of hourly returns, with one row per symbol pair."""
    return correlation.return_correlations(
        read_input(spark, data_dir, "trades"), min_shared_hours
    )


def correlated_symbol_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_correlation: float = 0.7,
    min_shared_hours: int = 10
) -> DataFrame:
    """Group symbols into the connected components of the return correlation graph."""
    return correlation.correlated_groups(
        read_input(spark, data_dir, "trades"), min_correlation, min_shared_hours
    )
