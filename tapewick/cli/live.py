"""Streaming commands that consume the log and incrementally update derived tables."""

from argparse import Namespace

from pyspark.sql import DataFrame

from tapewick.cli.arguments import (
    CHECKPOINT,
    LOG_ARG,
    PARQUET_TABLE_ARG,
    TIME_ZONE_ARG,
    argument,
    command,
    offsets,
    trigger,
)
from tapewick.operators.pairs import Pair
from tapewick.session import build_session
from tapewick.sources.log import EARLIEST, open_log
from tapewick.streaming import arrivals, final_candles, live_tables
from tapewick.streaming.runner import LIVE_TRIGGER_SECONDS, await_queries

_STREAM_ARGS = (
    LOG_ARG,
    PARQUET_TABLE_ARG,
    CHECKPOINT,
    offsets("--start", EARLIEST),
    trigger(LIVE_TRIGGER_SECONDS),
    argument(
        "--batch-limit",
        type=int,
        help="the most files (folder) or records (Kafka) in a micro-batch",
    ),
    TIME_ZONE_ARG,
)


def _read_log_stream(options: Namespace, in_order: bool = False) -> DataFrame:
    log = open_log(options.log, options.batch_limit, in_order)
    return log.read_stream(
        build_session("tapewick live"), options.checkpoint, options.start
    )


def _run_streaming_aggregate(
    aggregate: live_tables.LiveAggregate, options: Namespace
) -> None:
    await_queries(
        aggregate.start(
            _read_log_stream(options),
            options.table,
            options.checkpoint,
            options.trigger,
        )
    )


def _stream_settings(options: Namespace) -> dict:
    return {
        "checkpoint": options.checkpoint,
        "trigger_seconds": options.trigger,
        "zone": options.time_zone,
    }


@command(
    "live-candles", *_STREAM_ARGS, argument("--bucket-seconds", type=int, default=60)
)
def candles(options: Namespace) -> None:
    """Maintain candles for every symbol, including trades that arrive arbitrarily late."""
    _run_streaming_aggregate(
        live_tables.live_candles(options.bucket_seconds, options.time_zone), options
    )


@command(
    "live-vwap", *_STREAM_ARGS, argument("--window-seconds", type=int, default=300)
)
def vwap(options: Namespace) -> None:
    """Maintain the volume-weighted average price (VWAP) over a window that slides every minute."""
    _run_streaming_aggregate(
        live_tables.live_sliding_vwap(options.window_seconds, zone=options.time_zone),
        options,
    )


@command(
    "live-pair",
    *_STREAM_ARGS,
    argument("--symbols", nargs=2, required=True, metavar="SYMBOL")
)
def pair(options: Namespace) -> None:
    """Maintain the maximum prices of two symbols, aligned by second."""
    _run_streaming_aggregate(
        live_tables.live_pair_prices(Pair(*options.symbols), options.time_zone), options
    )


@command("live-prices", *_STREAM_ARGS)
def prices(options: Namespace) -> None:
    """Maintain the latest trade for each symbol."""
    records = _read_log_stream(options)
    table = live_tables.latest_trade_table(records.sparkSession, options.table)
    await_queries(
        live_tables.start_latest_trades(records, table, **_stream_settings(options))
    )


@command(
    "final-candles",
    *_STREAM_ARGS,
    argument("--untimely", required=True, help="the folder for trades out of time")
)
def finals(options: Namespace) -> None:
    """Append each one-minute candle once, when it is finalized."""
    records = _read_log_stream(options, in_order=True)
    output_dirs = (options.table, options.untimely)
    await_queries(
        *final_candles.start_final_candles(
            records, *output_dirs, **_stream_settings(options)
        )
    )


@command("deduplicate", *_STREAM_ARGS)
def deduplicate(options: Namespace) -> None:
    """Deduplicate trades, appending only the first delivery of each."""
    records = _read_log_stream(options, in_order=True)
    table = arrivals.first_delivery_table(records.sparkSession, options.table)
    await_queries(
        arrivals.start_deduplication(records, table, **_stream_settings(options))
    )


@command(
    "jump-alerts",
    *_STREAM_ARGS,
    argument(
        "--percent", type=float, default=1, help="the largest move that is no jump"
    )
)
def jumps(options: Namespace) -> None:
    """Append an alert when a symbol's price change between consecutively received trades exceeds the threshold."""
    records = _read_log_stream(options, in_order=True)
    threshold = options.percent / 100
    table = arrivals.price_jump_table(records.sparkSession, options.table)
    settings = {
        "lowest": 1 - threshold,
        "highest": 1 + threshold,
        **_stream_settings(options),
    }
    await_queries(arrivals.start_price_jump_alerts(records, table, **settings))


COMMANDS = (candles, vwap, pair, prices, finals, deduplicate, jumps)
