"""Trade side classification: infer buy or sell from price movement for trades with no side.

Trades with the same symbol and timestamp are treated as the fills of one order, a *sweep*. Fill prices
rise in a buy sweep and fall in a sell sweep, and a buy tends to execute above the previous trade.
A logistic regression combines these signals. It is fitted on sweeps, weighted by labelled trade count.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    lit,
    posexplode,
    signum,
    when,
)

from tapewick.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    local_literal,
    micros_between,
)
from tapewick.functions.trades import BUY, SELL, tick_struct
from tapewick.operators import filters, ordered
from tapewick.sources.scratch import cached, materialize

SWEEP_KEY = ["exchange_time_ts", "symbol"]
# Each feature is the sign (-1, 0 or 1) of a price change: within the sweep, or since the previous
# sweep, bucketed by the time gap.
FEATURES = ["sweep_direction", "quick_step", "recent_step", "stale_step"]


def build_sweep_features(trades: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Compute features per sweep. Buy and sell counts only include trades before `train_cutoff` (local time)."""
    event_time = col("exchange_time_ts")
    training_label = when(event_time < local_literal(train_cutoff), col("side"))
    sweeps = materialize(
        filters.filter_valid_trades(trades)
        .groupBy(*SWEEP_KEY)
        .agg(
            F.min(tick_struct()).price.alias("first_price"),
            F.max(tick_struct()).price.alias("last_price"),
            count_if(training_label == BUY).alias("buys"),
            count_if(training_label == SELL).alias("sells"),
        )
    )
    chunks = ordered.time_chunks(event_time)
    tick_sign = signum(col("first_price") - col("previous.last_price"))
    gap_seconds = (
        micros_between(col("previous.exchange_time_ts"), event_time) / MICROS_PER_SECOND
    )
    return ordered.with_previous(
        sweeps, ["symbol"], "exchange_time_ts", chunks, ["last_price"]
    ).select(
        *SWEEP_KEY,
        "buys",
        "sells",
        signum(col("last_price") - col("first_price")).alias("sweep_direction"),
        when(gap_seconds < 1, tick_sign).otherwise(0.0).alias("quick_step"),
        when((gap_seconds >= 1) & (gap_seconds < SECONDS_PER_MINUTE), tick_sign)
        .otherwise(0.0)
        .alias("recent_step"),
        when(gap_seconds >= SECONDS_PER_MINUTE, tick_sign)
        .otherwise(0.0)
        .alias("stale_step"),
    )


def fit_buy_probability(sweeps: DataFrame) -> Column:
    """Fit a logistic regression and return the buy probability as an expression over `FEATURES`.

    Sweeps with the same features and side are aggregated into one weighted example, so the training
    set has a few dozen rows regardless of input size.
    """
    examples = (
        sweeps.groupBy(*FEATURES)
        .agg(array(F.sum("sells"), F.sum("buys")).alias("counts"))
        .select(
            array_to_vector(array(*FEATURES)).alias("features"),
            posexplode("counts").alias("label", "weight"),
        )
        .filter(col("weight") > 0)
        .coalesce(1)
    )
    with cached(examples):
        if examples.select("label").distinct().count() < 2:
            return lit(0.5)
        model = LogisticRegression(
            weightCol="weight", regParam=0.001, tol=1e-4, maxIter=30
        ).fit(examples)
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (col(name) * weight for name, weight in weights), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))


def classify_sides(trades: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on trades before `train_cutoff` (local time) and predict the side of valid trades at or after it."""
    in_scoring_period = col("exchange_time_ts") >= local_literal(train_cutoff)
    # Only sweeps to be scored need their join key; training sweeps are aggregated by feature values.
    sweeps = materialize(
        build_sweep_features(trades, train_cutoff)
        .groupBy(
            *[when(in_scoring_period, col(name)).alias(name) for name in SWEEP_KEY],
            *FEATURES,
        )
        .agg(F.sum("buys").alias("buys"), F.sum("sells").alias("sells"))
    )
    probability = fit_buy_probability(sweeps.filter(col("symbol").isNull()))
    scored = sweeps.filter(in_scoring_period).select(
        *SWEEP_KEY, probability.alias("buy_probability")
    )
    return (
        filters.filter_valid_trades(trades)
        .filter(in_scoring_period)
        .join(scored, SWEEP_KEY)
        .select(
            "symbol", "trade_id", "exchange_time_ts", "price", "side", "buy_probability"
        )
        .withColumn(
            "predicted_side", when(col("buy_probability") >= 0.5, BUY).otherwise(SELL)
        )
    )
