"""Vectorized backtesting of a trading strategy.

Positions depend only on prices, so each candle's return can be computed without simulating
the history sequentially. Log equity is the cumulative sum of the log returns.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    exp,
    lit,
    log,
    max_by,
    min_by,
    shiftright,
    struct,
    try_element_at,
    when,
)

from tapewick.operators import indicators, ordered
from tapewick.sources.scratch import materialize


def backtest_crossover(
    trades: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    fee: float = 0.001,
    threshold: float = 1.000001,
    width_seconds: int = 300,
) -> DataFrame:
    """Backtest a strategy that is long each symbol only while its fast EMA exceeds `threshold` times its slow EMA.

    The strategy starts with 1 in cash, trades at the next candle's open, and pays `fee` as a fraction
    of equity on each position change. `final_equity` is its equity at the last close, and `hold_ratio`
    is that of buy-and-hold from the first open. `worst_ratio` is the lowest ratio of equity to its
    running peak (1 minus the maximum drawdown).
    """
    if not 0 <= fee < 1:
        raise ValueError(f"the fee is a share below 1, got {fee}")
    candles = indicators.numbered_candles(trades, width_seconds, "open", "close")
    with_emas = indicators.with_exponential_averages(candles, (fast_span, slow_span))
    signal = struct(
        "close",
        (col(f"ema_{fast_span}") > threshold * col(f"ema_{slow_span}")).alias(
            "is_rising"
        ),
    )
    with_signals = indicators.with_rolling_aggregates(
        with_emas, 3, {"last_three": collect_list(signal)}
    )

    lag_1, lag_2 = (try_element_at("last_three", lit(index)) for index in (-2, -3))
    is_long, was_long = (
        candle["is_rising"].eqNullSafe(True) for candle in (lag_1, lag_2)
    )
    log_return = (
        when(was_long, log("open") - log(lag_1["close"])).otherwise(0.0)
        + when(is_long != was_long, math.log1p(-fee)).otherwise(0.0)
        + when(is_long, log("close") - log("open")).otherwise(0.0)
    )
    strategy_columns = (is_long != was_long).alias("switch"), log_return.alias("step")
    returns = with_signals.select(
        "symbol", "number", "open", "close", *strategy_columns
    )
    equity = _with_running_fold(returns, "log_equity", ordered.total(col("step")))
    return (
        _with_running_fold(equity, "log_peak", ordered.running_max(col("log_equity")))
        .groupBy("symbol")
        .agg(
            count("*").alias("candles"),
            count_if("switch").alias("switches"),
            exp(max_by("log_equity", "number")).alias("final_equity"),
            (max_by("close", "number") / min_by("open", "number")).alias("hold_ratio"),
            exp(F.min(col("log_equity") - col("log_peak"))).alias("worst_ratio"),
        )
    )


def _with_running_fold(
    candles: DataFrame, name: str, aggregate: ordered.RunningAggregate
) -> DataFrame:
    """Add a running aggregate per symbol. The input is materialized first because it is read twice."""
    return ordered.with_running_aggregates(
        materialize(candles),
        ["symbol"],
        ["number"],
        [shiftright("number", 16)],
        {name: aggregate},
    )
