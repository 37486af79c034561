"""Queries that inspect the feed and the log, and reconcile them with each other and the trade table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import feed, freshness, offsets, reconcile, records
from tapewick.plans.defaults import REPAIR_END, REPAIR_START, VENUE
from tapewick.sources.dataset import read_input


def decode_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log record's key and payload to strings."""
    return records.decode(read_input(spark, data_dir, "trade_log"))


def latest_ingested_trades(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the trades most recently ingested by the publisher, to check log freshness."""
    return records.latest_ingested(read_input(spark, data_dir, "trade_log"), count)


def replay_offset_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPAIR_START,
    end: datetime = REPAIR_END
) -> DataFrame:
    """Replay the trades in the offset ranges consumed between `start` and `end`."""
    log = read_input(spark, data_dir, "trade_log")
    saved_offsets = read_input(spark, data_dir, "saved_offsets")
    fields = ["symbol", "trade_id", "side", "price", "size"]
    trades = records.parse_trades(
        offsets.consumed_between(log, saved_offsets, start, end), *fields
    )
    return trades.select(*records.LOG_ADDRESS, *fields, "exchange_time_ts")


def micro_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and rows processed in each of a consumer's micro-batches."""
    return offsets.batch_metrics(
        read_input(spark, data_dir, "saved_offsets"),
        read_input(spark, data_dir, "trade_log"),
    )


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, offset gaps, misrouted records and consumer lag per log partition."""
    return reconcile.partition_health(
        *[
            read_input(spark, data_dir, name)
            for name in ("trade_log", "products", "saved_offsets")
        ]
    )


def late_arrivals(
    spark: SparkSession, data_dir: str, *, tolerance_seconds: float = 30.0
) -> DataFrame:
    """Find out-of-order records that arrived late enough to change candles already displayed."""
    return freshness.find_late_arrivals(
        read_input(spark, data_dir, "trade_log"), tolerance_seconds
    )


def hop_delay_report(
    spark: SparkSession, data_dir: str, *, goal_seconds: float = 15.0
) -> DataFrame:
    """Report venue-to-log latency, attributing each late trade to the feed or the publisher."""
    return freshness.hop_delays(read_input(spark, data_dir, "trade_log"), goal_seconds)


def end_to_end_delay_report(
    spark: SparkSession, data_dir: str, *, goal_seconds: float = 15.0
) -> DataFrame:
    """Report latency from the venue to the ingesting micro-batch, attributing each late trade to its slowest hop."""
    log = read_input(spark, data_dir, "trade_log")
    saved_offsets = read_input(spark, data_dir, "saved_offsets")
    return freshness.end_to_end_delays(log, saved_offsets, goal_seconds)


def subscribed_feed_trades(
    spark: SparkSession, data_dir: str, *, exchange: str = VENUE
) -> DataFrame:
    """Read subscribed products' trades directly from the captured feed, to recover those missing from the log."""
    trades = feed.normalize(read_input(spark, data_dir, "feed_messages"), exchange)
    return feed.filter_subscribed_trades(
        trades, read_input(spark, data_dir, "products")
    )


def feed_message_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed messages by hour and type, including those the publisher drops or cannot convert."""
    return feed.summarize_messages(read_input(spark, data_dir, "feed_messages"))


def reconcile_feed_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that the publisher received but that are missing from the log."""
    messages = read_input(spark, data_dir, "feed_messages")
    log = read_input(spark, data_dir, "trade_log")
    return reconcile.feed_missing_from_log(messages, log)


def reconcile_log_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the trade table, counting stored, lost, duplicated and pending records."""
    return reconcile.reconcile_log_records(
        *[
            read_input(spark, data_dir, name)
            for name in ("trade_log", "trades", "saved_offsets")
        ]
    )
