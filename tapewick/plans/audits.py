"""Data quality checks on stored trades: completeness, uniqueness, freshness and validity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapewick.operators import freshness, quality, ticks
from tapewick.sources.dataset import read_input


def preview_trades(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return a preview of the trade table with its total row count."""
    return quality.preview(read_input(spark, data_dir, "trades"), count)


def scan_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per scan partition for the log and the trade table."""
    log_profile, table_profile = (
        quality.scan_profile(read_input(spark, data_dir, name)).select(
            lit(name).alias("source"), "*"
        )
        for name in ("trade_log", "trades")
    )
    return log_profile.unionByName(table_profile)


def trades_per_minute(
    spark: SparkSession, data_dir: str, *, day: int = 29
) -> DataFrame:
    """Count distinct trades per minute to check that a replayed day is complete."""
    return quality.trades_per_minute(read_input(spark, data_dir, "batch_trades"), day)


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, invalid values, rows in the wrong partition and duplicates per symbol."""
    return quality.quality_report(
        read_input(spark, data_dir, "trades"), read_input(spark, data_dir, "products")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trade ids that need backfilling."""
    return quality.id_gaps(read_input(spark, data_dir, "trades"))


def deduplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trade table, keeping the latest row for each trade."""
    return quality.deduplicate(read_input(spark, data_dir, "trades"))


def price_spikes(
    spark: SparkSession, data_dir: str, *, lowest: float = 0.9, highest: float = 1.1
) -> DataFrame:
    """Find price outliers relative to the 30-minute bucket median, which would distort a high or low."""
    return ticks.price_spikes(read_input(spark, data_dir, "trades"), lowest, highest)


def market_silences(
    spark: SparkSession, data_dir: str, *, longer_than_seconds: int = 60
) -> DataFrame:
    """Find outages: intervals with no stored trades for any symbol."""
    return freshness.find_trading_gaps(
        read_input(spark, data_dir, "trades"), longer_than_seconds
    )


def ingest_delay_report(
    spark: SparkSession, data_dir: str, *, goal_seconds: float = 15.0
) -> DataFrame:
    """Report hourly ingest delays against the freshness target."""
    return freshness.delay_report(read_input(spark, data_dir, "trades"), goal_seconds)
