"""Approximate aggregates from bounded-size sketches, which merge across hours without rescanning trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
)

from tapewick.functions.times import SECONDS_PER_DAY, HOUR, LOCAL_ZONE, bucket_start
from tapewick.functions.trades import is_finite_positive
from tapewick.operators.candles import with_time_bucket
from tapewick.operators.freshness import with_delay

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
HLL_LOG2_REGISTERS = 14
# A KLL sketch with k = 800 has a normalized rank error below 0.5%.
KLL_K = 800


def hourly_id_sketches(trades: DataFrame) -> DataFrame:
    """Count rows with a trade id and build an HLL sketch of the ids, per symbol and hour."""
    return (
        with_time_bucket(
            trades.dropna(subset=["symbol", "trade_id"]), HOUR, "hour_start"
        )
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("trade_id", HLL_LOG2_REGISTERS).alias("ids"),
        )
    )


def daily_distinct_trades(id_sketches: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct trade count per symbol and day."""
    return (
        id_sketches.withColumn("day_start", bucket_start("hour_start", SECONDS_PER_DAY))
        .groupBy("symbol", "day_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_trades"),
        )
    )


def hourly_delay_sketches(trades: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the count, maximum and KLL sketch of ingest delays per symbol and hour."""
    return (
        with_time_bucket(with_delay(trades, zone), HOUR, "hour_start")
        .groupBy("symbol", "hour_start")
        .agg(
            count("*").alias("trades"),
            F.max("delay_micros").alias("max_micros"),
            kll_sketch_agg_bigint("delay_micros", KLL_K).alias("delays"),
        )
    )


def delay_quantiles(delay_sketches: DataFrame) -> DataFrame:
    """Return the exact count and maximum of delays per symbol, with approximate p50 and p95."""
    merged = delay_sketches.groupBy("symbol").agg(
        F.sum("trades").alias("trades"),
        F.max("max_micros").alias("max_micros"),
        kll_sketch_get_quantile_bigint(
            kll_merge_agg_bigint("delays", KLL_K), lit([0.5, 0.95])
        ).alias("found"),
    )
    return merged.withColumns(
        {"p50_micros": col("found")[0], "p95_micros": col("found")[1]}
    ).drop("found")


def size_quantiles(trades: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the exact count and maximum of finite, positive sizes per symbol, with approximate p50, p90 and p99."""
    probabilities = {"size_p50": 0.5, "size_p90": 0.9, "size_p99": 0.99}
    quantiles = percentile_approx(
        "size", list(probabilities.values()), int(1 / rank_error)
    )
    return (
        trades.filter(col("symbol").isNotNull() & is_finite_positive("size"))
        .groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            F.max("size").alias("max_size"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
