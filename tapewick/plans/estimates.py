"""Approximate aggregations and ML queries, whose results are accurate within a tolerance rather than exact."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewick.models import anomalies, load, regimes, sides
from tapewick.operators import sketches
from tapewick.plans.defaults import FORECAST_END, TRAINING_END, work_folder
from tapewick.sources.dataset import export_parquet, read_input


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct trade count per symbol and day from persisted hourly sketches."""
    hourly_sketches = sketches.hourly_id_sketches(read_input(spark, data_dir, "trades"))
    return sketches.daily_distinct_trades(
        export_parquet(hourly_sketches, f"{work_folder(spark, output_dir)}/id_sketches")
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate arrival latency quantiles per symbol from persisted hourly sketches."""
    hourly_sketches = sketches.hourly_delay_sketches(
        read_input(spark, data_dir, "trades")
    )
    return sketches.delay_quantiles(
        export_parquet(
            hourly_sketches, f"{work_folder(spark, output_dir)}/delay_sketches"
        )
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per symbol."""
    return sketches.size_quantiles(read_input(spark, data_dir, "trades"))


def candle_regime_clusters(
    spark: SparkSession, data_dir: str, *, regime_count: int = 4
) -> DataFrame:
    """Cluster five-minute candles into market regimes."""
    return regimes.cluster_regimes(read_input(spark, data_dir, "trades"), regime_count)


def candle_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_before: datetime = TRAINING_END,
    threshold: float = 5.0,
) -> DataFrame:
    """Score each new five-minute candle against its symbol's baseline and report the type of anomaly."""
    return anomalies.score_candles(
        read_input(spark, data_dir, "trades"), trained_before, threshold
    )


def trade_side_classifier(
    spark: SparkSession, data_dir: str, *, trained_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict the side of each new trade with a classifier trained on earlier trades' price movements."""
    return sides.classify_sides(read_input(spark, data_dir, "trades"), trained_before)


def trade_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = TRAINING_END,
    end: datetime = FORECAST_END,
) -> DataFrame:
    """Return forecast and actual trade counts per product and 30-minute window."""
    trades = read_input(spark, data_dir, "trades")
    products = read_input(spark, data_dir, "products")
    return load.forecast_load(trades, products, start, end)
