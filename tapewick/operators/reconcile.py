"""Reconciliation checks for missing and duplicate trades, from feed to log and from log to table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tapewick import schemas
from tapewick.functions.text import as_text
from tapewick.functions.times import LOCAL_ZONE
from tapewick.functions.trades import TRADE_IDENTITY
from tapewick.operators import feed, offsets
from tapewick.operators.matching import anti_join, prefilter_by_key_range
from tapewick.operators.records import (
    LOG_PARTITION,
    decode,
    drop_blank,
    parse_payloads,
    to_narrow,
)

# Join key between table rows and log records. The table has no log partition number, and null-key or
# misrouted records can share a key and offset, so the trade id must match as well.
RECORD_IDENTITY = ["log_key", "log_offset", "trade_id"]


def find_unstored_records(
    records: DataFrame, stored_trades: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the non-blank log records missing from the table, in the 11-column narrow schema."""
    stored_keys = prefilter_by_key_range(
        stored_trades.select(*RECORD_IDENTITY), decode(records), "log_key", "log_offset"
    )
    return anti_join(to_narrow(records, zone), stored_keys, RECORD_IDENTITY)


def _is_consumed() -> Column:
    return coalesce(col("log_offset") < col("position"), lit(False))


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def reconcile_log_records(
    records: DataFrame, stored_trades: DataFrame, saved_offsets: DataFrame
) -> DataFrame:
    """Count stored, lost and pending records, plus unmatched and duplicate table rows, per log key.

    Uses a union and aggregation instead of a join to avoid fan-out when both sides have duplicates.
    """
    records_with_position = offsets.with_position(
        drop_blank(records), offsets.committed_positions(saved_offsets)
    )
    logged_trades = parse_payloads(records_with_position, ["trade_id"]).select(
        as_text(col("log_key")).alias("log_key"),
        "log_offset",
        "trade_id",
        _is_consumed().alias("is_consumed"),
    )
    is_consumed = col("is_consumed")
    record_counts = (
        logged_trades.unionByName(
            stored_trades.select(*RECORD_IDENTITY), allowMissingColumns=True
        )
        .groupBy(*RECORD_IDENTITY)
        .agg(
            count_if(is_consumed).alias("consumed"),
            count_if(~is_consumed).alias("waiting"),
            count_if(is_consumed.isNull()).alias("rows"),
        )
    )
    consumed_count = col("consumed")
    unconsumed_count = col("waiting")
    table_count = col("rows")
    return record_counts.groupBy("log_key").agg(
        _sum_where(table_count > 0, consumed_count + unconsumed_count).alias("stored"),
        _sum_where(table_count == 0, consumed_count).alias("lost"),
        _sum_where(table_count == 0, unconsumed_count).alias("pending"),
        _sum_where(consumed_count + unconsumed_count == 0, table_count).alias(
            "table_only"
        ),
        _sum_where(table_count > 0, table_count - 1).alias("extra_rows"),
    )


def feed_missing_from_log(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Return the feed trades received within the retained log's time range but missing from the log."""
    log_start, log_end = (
        records.agg(agg_func("log_timestamp")).scalar() for agg_func in (F.min, F.max)
    )
    fields = schemas.select_fields(schemas.FEED_BODY, "type", "product_id", "trade_id")
    parsed = feed.parse_messages(
        messages.filter(col("received_at").between(log_start, log_end)), fields
    )
    received_trades = (
        feed.filter_trade_messages(parsed)
        .withColumnRenamed("product_id", "symbol")
        .dropna(subset=TRADE_IDENTITY)
        .groupBy(*TRADE_IDENTITY)
        .agg(
            F.min("received_at").alias("first_received_at"),
            count("*").alias("messages"),
        )
    )
    logged_trades = (
        parse_payloads(records, TRADE_IDENTITY).select(*TRADE_IDENTITY).distinct()
    )
    missing_trades = received_trades.join(logged_trades, TRADE_IDENTITY, "left_anti")
    return missing_trades.select("symbol", "trade_id", "first_received_at", "messages")


def partition_health(
    records: DataFrame, products: DataFrame, saved_offsets: DataFrame
) -> DataFrame:
    """Report record count, skipped offsets, null and misrouted keys, and consumer lag per log partition."""
    has_key = col("log_key").isNotNull()
    routed = feed.with_home_partition(
        records.withColumn("log_key", as_text(col("log_key"))), products, "log_key"
    )
    return (
        offsets.with_position(routed, offsets.committed_positions(saved_offsets))
        .groupBy(*LOG_PARTITION)
        .agg(
            count("*").alias("records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            (F.max("log_offset") - F.min("log_offset") - count("*") + 1).alias(
                "skipped_offsets"
            ),
            count_if(~has_key).alias("null_keys"),
            count_if(has_key & (col("home_partition") != col("log_partition"))).alias(
                "misrouted"
            ),
            F.max("position").alias("committed_offset"),
            count_if(~_is_consumed()).alias("backlog"),
        )
    )
