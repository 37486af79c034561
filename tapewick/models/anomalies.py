"""Score candles against a per-symbol baseline to detect feed errors and unusual trading.

The baseline is a median and an interdecile spread, both robust to bad ticks in the training
period. A candle's anomaly score is its largest absolute robust z-score across all signals.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tapewick.functions.times import local_literal
from tapewick.models.regimes import build_candle_features
from tapewick.sources.scratch import materialize

# Symbols with fewer training candles fall back to the market-wide baseline.
MIN_CANDLES = 30
# Interdecile range (p10 to p90) of a normal distribution, in standard deviations.
_SPREAD_IN_STDDEVS = 2.563
# Lower bound on the spread, so a zero-variance symbol is not flagged on its first tick.
_MIN_SPREAD = 0.25
# Price moves scale linearly up to about this size, and logarithmically beyond.
_SMALL_MOVE = 0.002


def _signals() -> dict[str, Column]:
    return {
        "return": log1p(F.abs("log_return") / _SMALL_MOVE),
        "range": log1p(col("log_range") / _SMALL_MOVE),
        "trades": log("trades"),
        "trade_value": log(col("volume") / col("trades")) + log("close"),
    }


def score_candles(
    trades: DataFrame,
    training_cutoff: datetime,
    threshold: float = 5.0,
    width_seconds: int = 300,
) -> DataFrame:
    """Fit baselines on candles before `training_cutoff` (local time), and score the remaining candles.

    `reason` is the signal with the largest deviation. `baseline` is "symbol" or "market", or null if
    there is no training data, in which case the score is 0.
    """
    features = materialize(build_candle_features(trades, width_seconds))
    is_training = col("bucket_start") < local_literal(training_cutoff)
    signals = _signals()
    percentiles = struct(
        *[
            percentile_approx(signal, [0.1, 0.5, 0.9]).alias(name)
            for name, signal in signals.items()
        ]
    )
    training_df = features.filter(is_training)
    symbol_baselines = training_df.groupBy("symbol").agg(
        when(count("*") >= MIN_CANDLES, percentiles).alias("own")
    )
    market_baseline = training_df.agg(when(count("*") > 0, percentiles)).scalar()

    def score_signal(name: str) -> Column:
        p10, median, p90 = (col("normal")[name][index] for index in range(3))
        spread = greatest((p90 - p10) / _SPREAD_IN_STDDEVS, lit(_MIN_SPREAD))
        return struct(
            (F.abs(signals[name] - median) / spread).alias("score"),
            lit(name).alias("reason"),
        )

    has_baseline = col("normal").isNotNull()
    score = zeroifnull("worst.score")
    return (
        features.filter(~is_training)
        .join(symbol_baselines, "symbol", "left")
        .withColumn("normal", coalesce("own", market_baseline))
        .withColumn("worst", when(has_baseline, greatest(*map(score_signal, signals))))
        .select(
            *features.columns,
            when(col("own").isNotNull(), "symbol")
            .when(has_baseline, "market")
            .alias("baseline"),
            score.alias("anomaly_score"),
            "worst.reason",
            (score >= threshold).alias("is_anomaly"),
        )
    )
