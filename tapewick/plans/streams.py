"""Streaming jobs that process all available input in the data directory and then stop.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewick import schemas
from tapewick.operators import candles, filters, records
from tapewick.operators.pairs import Pair
from tapewick.plans.defaults import (
    FEED_CLOCK,
    LEAD_SYMBOL,
    NARROW_TABLE,
    SECOND_SYMBOL,
    VENUE,
    work_folder,
)
from tapewick.sources.dataset import read_input, stream_input
from tapewick.sources.log import FolderLog
from tapewick.sources.table import ParquetTable
from tapewick.sources.warehouse import Warehouse
from tapewick.streaming import (
    arrivals,
    final_candles,
    ingest,
    live_tables,
    preview,
    takeover,
)
from tapewick.streaming.publisher import start_publisher
from tapewick.streaming.runner import UNTIL_CAUGHT_UP, await_queries


def _publish(
    spark: SparkSession, data_dir: str, folder: str, exchange: str
) -> FolderLog:
    log = FolderLog(f"{folder}/log")
    messages = stream_input(spark, data_dir, "feed_messages")
    products = read_input(spark, data_dir, "products")
    await_queries(
        start_publisher(
            messages,
            products,
            log,
            exchange,
            f"{folder}/checkpoints/publisher",
            UNTIL_CAUGHT_UP,
        )
    )
    return log


def _run_live_aggregate(
    aggregate: live_tables.LiveAggregate,
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    await_queries(
        aggregate.start(
            log, f"{work_dir}/{name}", f"{work_dir}/checkpoints/{name}", UNTIL_CAUGHT_UP
        )
    )
    return aggregate.read(spark, f"{work_dir}/{name}")


def publish_feed_to_log(
    spark: SparkSession,
    data_dir: str,
    *,
    exchange: str = VENUE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish feed trades to a file-based log and return the written records with their parsed payload fields."""
    published_records = _publish(
        spark, data_dir, work_folder(spark, output_dir), exchange
    ).read(spark)
    parsed_records = records.decode(records.parse_payloads(published_records))
    return parsed_records.select(
        "log_key", "log_partition", "log_value", *schemas.PAYLOAD.names
    )


def feed_to_candles(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 6,
    clock: datetime = FEED_CLOCK,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the feed through the log into a table, then build one-minute candles for the lookback window."""
    work_dir = work_folder(spark, output_dir)
    log = _publish(spark, data_dir, work_dir, VENUE)
    table = ParquetTable(spark, f"{work_dir}/feed_trades", schemas.NARROW_TRADE)
    checkpoint_dir = f"{work_dir}/checkpoints/feed_trades"
    await_queries(
        ingest.start_ingest(
            log.read_stream(spark, checkpoint_dir),
            table,
            checkpoint_dir,
            UNTIL_CAUGHT_UP,
        )
    )
    recent_trades = table.read_from(
        filters.first_hour_of_lookback(lookback_hours, clock)
    )
    return candles.recent_candles(
        recent_trades, None, 60, lookback_hours, clock, prune_hours=True
    )


def stream_ingest_trades(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into the narrow trade table."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    table = Warehouse(spark, f"{work_dir}/ingested").table(
        NARROW_TABLE, schemas.NARROW_TRADE
    )
    await_queries(
        ingest.start_ingest(
            log, table, f"{work_dir}/checkpoints/ingested", UNTIL_CAUGHT_UP
        )
    )
    return table.read()


def stream_ingest_wide(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into a wide trade table."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    output_path = f"{work_dir}/wide_trades"
    await_queries(
        ingest.start_wide_ingest(
            log, output_path, f"{work_dir}/checkpoints/wide_trades", UNTIL_CAUGHT_UP
        )
    )
    return spark.read.schema(schemas.WIDE_TRADE).parquet(output_path)


def resume_from_saved_offsets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Resume from a stopped consumer's saved offsets, ingesting only the records it had not committed."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    table = ParquetTable(spark, f"{work_dir}/resumed_trades", schemas.ADDRESSED_TRADE)
    offsets_table = ParquetTable(
        spark, f"{work_dir}/resumed_offsets", schemas.SAVED_OFFSET, None
    )
    saved_offsets = read_input(spark, data_dir, "saved_offsets")
    await_queries(
        takeover.start_resumed_ingest(
            log,
            saved_offsets,
            table,
            offsets_table,
            f"{work_dir}/checkpoints/resumed",
            UNTIL_CAUGHT_UP,
        )
    )
    return table.read()


def stream_console_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_shown: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Print the first parsed rows of each micro-batch and return the printed rows."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    preview_table = ParquetTable(
        spark, f"{work_dir}/previewed", preview.PREVIEWED_TRADE, None
    )
    await_queries(
        preview.start_preview(
            log,
            f"{work_dir}/checkpoints/previewed",
            UNTIL_CAUGHT_UP,
            rows_shown,
            preview_table,
        )
    )
    return preview_table.read()


def stream_candles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain one-minute candles per symbol, accepting arbitrarily late trades."""
    return _run_live_aggregate(
        live_tables.live_candles(), "live_candles", spark, data_dir, output_dir
    )


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain VWAP over a five-minute window that slides every minute."""
    return _run_live_aggregate(
        live_tables.live_sliding_vwap(), "live_vwap", spark, data_dir, output_dir
    )


def stream_pair_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = SECOND_SYMBOL,
    right: str = LEAD_SYMBOL,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain two symbols' maximum prices, aligned by second, as their trades arrive."""
    return _run_live_aggregate(
        live_tables.live_pair_prices(Pair(left, right)),
        "live_pair",
        spark,
        data_dir,
        output_dir,
    )


def stream_latest_price(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest trade by event time, so late arrivals never overwrite a newer trade."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    table = live_tables.latest_trade_table(spark, f"{work_dir}/latest_trades")
    await_queries(
        live_tables.start_latest_trades(
            log, table, f"{work_dir}/checkpoints/latest_trades", UNTIL_CAUGHT_UP
        )
    )
    return table.read().select(*live_tables.LATEST_TRADE.names)


def stream_closed_candles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit each one-minute candle once it is final, and quarantine late or future-dated trades."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    output_path = f"{work_dir}/final_candles"
    checkpoint_dir = f"{work_dir}/checkpoints/final_candles"
    await_queries(
        *final_candles.start_final_candles(
            log,
            output_path,
            f"{work_dir}/untimely_trades",
            checkpoint_dir,
            UNTIL_CAUGHT_UP,
        )
    )
    return spark.read.schema(final_candles.FINAL_CANDLE).parquet(output_path)


def stream_deduplicate_trades(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the trade stream, keeping the first delivery of each trade."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    table = arrivals.first_delivery_table(spark, f"{work_dir}/first_deliveries")
    await_queries(
        arrivals.start_deduplication(
            log, table, f"{work_dir}/checkpoints/first_deliveries", UNTIL_CAUGHT_UP
        )
    )
    return table.read().select(*arrivals.FIRST_DELIVERY.names)


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a symbol's price changes by more than 1% between consecutive trades in arrival order."""
    work_dir = work_folder(spark, output_dir)
    log = stream_input(spark, data_dir, "trade_log")
    alerts_table = arrivals.price_jump_table(spark, f"{work_dir}/price_jumps")
    await_queries(
        arrivals.start_price_jump_alerts(
            log, alerts_table, f"{work_dir}/checkpoints/price_jumps", UNTIL_CAUGHT_UP
        )
    )
    return alerts_table.read()
