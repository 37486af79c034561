"""Log returns between consecutive time buckets, and per-symbol realized volatility and beta."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from tapewick.functions.times import HOUR, SECONDS_PER_MINUTE, bucket_start, seconds
from tapewick.operators import candles, filters
from tapewick.operators.candles import CANDLE_KEY


def log_returns(trades: DataFrame, bucket_seconds: int) -> DataFrame:
    """Compute the close-to-close `log_return` for each symbol and bucket with valid trades.

    The return is null if the previous bucket is empty. Each close is exploded into its own bucket and
    the next, so an aggregation can pair consecutive closes without sorting the history.
    """
    close = col("close")
    offset_seconds = col("ahead")
    return (
        candles.candles(filters.filter_valid_trades(trades), bucket_seconds)
        .withColumn("ahead", explode(lit([0, bucket_seconds])))
        .groupBy(
            "symbol",
            (col("bucket_start") + seconds(offset_seconds)).alias("bucket_start"),
        )
        .agg(
            F.max(when(offset_seconds == 0, close)).alias("close"),
            F.max(when(offset_seconds > 0, close)).alias("before"),
        )
        .filter(close.isNotNull())
        .select(*CANDLE_KEY, log(close / col("before")).alias("log_return"))
    )


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute hourly realized volatility per symbol: the square root of the sum of squared one-minute returns."""
    log_return = col("log_return")
    return (
        log_returns(trades, SECONDS_PER_MINUTE)
        .filter(log_return.isNotNull())
        .withColumn("hour_start", bucket_start("bucket_start", HOUR))
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )


def betas(trades: DataFrame, lead_symbol: str, min_shared_hours: int = 3) -> DataFrame:
    """Estimate alpha and beta by OLS regression of each other symbol's hourly returns on the lead symbol's."""
    symbol_return = col("log_return")
    lead_return = col("lead_return")
    lead_returns = log_returns(
        filters.filter_by_symbol(trades, lead_symbol), HOUR
    ).select("bucket_start", symbol_return.alias("lead_return"))
    paired_lead_return = when(symbol_return.isNotNull(), lead_return)
    can_fit = (count(paired_lead_return) >= min_shared_hours) & (
        F.min(paired_lead_return) < F.max(paired_lead_return)
    )
    return (
        log_returns(trades.filter(col("symbol") != lead_symbol), HOUR)
        .join(lead_returns, "bucket_start", "left")
        .groupBy("symbol")
        .agg(
            count(paired_lead_return).alias("shared_hours"),
            when(can_fit, regr_intercept(symbol_return, paired_lead_return)).alias(
                "alpha"
            ),
            when(can_fit, regr_slope(symbol_return, paired_lead_return)).alias("beta"),
        )
    )
