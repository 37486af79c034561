"""Forecast each product's trade count one bucket ahead, for ingestion capacity planning.

Counts are modelled on a log scale. A ridge regression combines the product's baseline load with its
recent buckets and with recent market-wide activity, since bursts affect all products at once.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    reverse,
    sequence,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapewick.functions.times import SECONDS_PER_DAY, local_literal, slot_number
from tapewick.operators import indicators, ordered
from tapewick.operators.candles import CANDLE_KEY, bucket_grid, with_time_bucket
from tapewick.sources.scratch import materialize

FEATURES = ["usual", "recent", "last", "market_usual", "market_last"]
_RECENT_BUCKETS = 4
# Floating-point sums vary slightly between runs; rounding the weights makes them reproducible.
_WEIGHT_DECIMALS = 6


def build_load_features(
    trades: DataFrame,
    products: DataFrame,
    start: datetime,
    end: datetime,
    width_seconds: int,
) -> DataFrame:
    """Return each product's trade count per bucket before `end`, with lag and trailing-mean features.

    Buckets before `start` are included only if some product traded in them. This keeps outages from
    biasing the baseline, and an outlier timestamp adds one bucket rather than years of empty ones.
    """
    bucketed_df = with_time_bucket(
        trades.filter(col("exchange_time_ts") < local_literal(end)), width_seconds
    )
    symbols = products.select(col("product_id").alias("symbol"))
    counts = materialize(
        bucketed_df.groupBy(*CANDLE_KEY).count().join(symbols, "symbol", "left_semi")
    )
    padded_counts = counts.unionByName(
        bucket_grid(products, start, end, width_seconds), allowMissingColumns=True
    )
    market_loads = padded_counts.groupBy("bucket_start").agg(
        log1p(F.sum("count")).alias("market_load")
    )
    day = slot_number(col("bucket_start"), SECONDS_PER_DAY)
    index_aggregate = {"number": ordered.total(lit(1))}
    indexed_buckets = materialize(
        ordered.with_running_aggregates(
            market_loads, [], ["bucket_start"], [day], index_aggregate, inclusive=False
        )
    )
    symbol_loads = (
        symbols.withColumn(
            "number", explode(sequence(lit(0), lit(indexed_buckets.count())))
        )
        .join(indexed_buckets, "number")
        .join(counts, CANDLE_KEY, "left")
        .withColumn("actual_trades", zeroifnull("count"))
        .withColumn(
            "load", when(col("market_load").isNotNull(), log1p("actual_trades"))
        )
    )
    buckets_per_day = SECONDS_PER_DAY // width_seconds
    history_df = indicators.with_rolling_aggregates(
        symbol_loads,
        buckets_per_day + 1,
        {"past": collect_list(struct("load", "market_load"))},
    )

    def trailing_mean(column: str, bucket_count: int) -> Column:
        values = array_compact(F.slice(reverse(f"past.{column}"), 2, bucket_count))
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
        )

    symbol_baseline, market_baseline = (
        trailing_mean(column, buckets_per_day) for column in ("load", "market_load")
    )
    return history_df.select(
        *CANDLE_KEY,
        "actual_trades",
        "load",
        symbol_baseline.alias("usual"),
        coalesce(trailing_mean("load", _RECENT_BUCKETS), symbol_baseline).alias(
            "recent"
        ),
        coalesce(trailing_mean("load", 1), symbol_baseline).alias("last"),
        market_baseline.alias("market_usual"),
        coalesce(trailing_mean("market_load", 1), market_baseline).alias("market_last"),
    )


def fit_load_model(training_df: DataFrame) -> Column:
    """Fit log load and return it as an expression over `FEATURES`, or `usual` if the label has no variance."""
    non_null_df = training_df.dropna(subset=["load", *FEATURES])
    if not non_null_df.agg(stddev_pop("load")).first()[0]:
        return col("usual")
    assembled_df = non_null_df.withColumn("features", array_to_vector(array(*FEATURES)))
    model = LinearRegression(labelCol="load", regParam=0.01, solver="normal").fit(
        assembled_df
    )
    weights = zip(
        FEATURES,
        model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist(),
        strict=True,
    )
    return sum(
        (col(name) * weight for name, weight in weights),
        lit(round(model.intercept, _WEIGHT_DECIMALS)),
    )


def forecast_load(
    trades: DataFrame,
    products: DataFrame,
    start: datetime,
    end: datetime,
    width_seconds: int = 1800,
) -> DataFrame:
    """Return one-step-ahead forecasts and actual trade counts for each bucket from `start` up to `end`.

    The model is fitted once, on all trades before `start`.
    """
    features = materialize(
        build_load_features(trades, products, start, end, width_seconds)
    )
    is_forecast = col("bucket_start") >= local_literal(start)
    prediction = greatest(
        expm1(fit_load_model(features.filter(~is_forecast))), lit(0.0)
    )
    return features.filter(is_forecast).select(
        *CANDLE_KEY, "actual_trades", prediction.alias("predicted_trades")
    )
