"""Ingestion commands: publish trades from the feed to the log, and load them from the log into tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tapewick import schemas
from tapewick.cli.arguments import (
    ANY_TABLE_ARG,
    CATALOG_ARG,
    CHECKPOINT,
    FORMAT_ARG,
    LOG_ARG,
    MAINTENANCE_FORMAT_ARG,
    PARQUET_TABLE_ARG,
    TIME_ZONE_ARG,
    argument,
    command,
    offsets,
    build_table_session,
    trigger,
)
from tapewick.maintenance import backfill
from tapewick.operators.records import to_wide
from tapewick.session import build_session
from tapewick.sources.commits import Commit
from tapewick.sources.dataset import stream_parquet
from tapewick.sources.lakehouse import IcebergTable
from tapewick.sources.log import EARLIEST, LATEST, open_log
from tapewick.sources.table import ParquetTable
from tapewick.streaming.ingest import WIDE_TRIGGER_SECONDS, start_wide_ingest
from tapewick.streaming.publisher import PUBLISH_TRIGGER_SECONDS, start_publisher
from tapewick.streaming.runner import await_queries
from tapewick.streaming.service import Settings, run_service

TABLE_TYPES = {"parquet": ParquetTable, "iceberg": IcebergTable}


@command(
    "publish",
    argument("feed", help="a Parquet folder of captured messages"),
    argument("products", help="the Parquet table of subscribed products"),
    LOG_ARG,
    CHECKPOINT,
    argument("--exchange", required=True, help="the venue's name"),
    trigger(PUBLISH_TRIGGER_SECONDS),
)
def publish(options: Namespace) -> None:
    """Publish captured feed messages to the trade log."""
    spark = build_session("tapewick publish")
    messages = stream_parquet(spark, options.feed, schemas.FEED_MESSAGE)
    products = spark.read.schema(schemas.PRODUCT).parquet(options.products)
    log = open_log(options.log)
    await_queries(
        start_publisher(
            messages,
            products,
            log,
            options.exchange,
            options.checkpoint,
            options.trigger,
        )
    )


@command("ingest")
def ingest(options: Namespace) -> None:
    """Run the ingest service, configured by the TAPEWICK_* environment variables."""
    settings = Settings.from_environment()
    run_service(
        build_session("tapewick ingest", settings=settings.session_settings()), settings
    )


@command(
    "ingest-wide",
    LOG_ARG,
    ANY_TABLE_ARG,
    FORMAT_ARG,
    CATALOG_ARG,
    CHECKPOINT,
    offsets("--start", EARLIEST),
    trigger(WIDE_TRIGGER_SECONDS),
    TIME_ZONE_ARG,
)
def ingest_wide(options: Namespace) -> None:
    """Stream the log into an 18-column table."""
    spark = _build_write_session("ingest-wide", options)
    records = open_log(options.log).read_stream(
        spark, options.checkpoint, options.start
    )
    stream_args = (
        options.checkpoint,
        options.trigger,
        options.format,
        options.time_zone,
    )
    await_queries(start_wide_ingest(records, options.table, *stream_args))


@command(
    "replay",
    LOG_ARG,
    ANY_TABLE_ARG,
    MAINTENANCE_FORMAT_ARG,
    CATALOG_ARG,
    offsets("--start", EARLIEST),
    offsets("--end", LATEST),
    argument(
        "--replace",
        action="store_true",
        help="replace the table instead of appending to it",
    ),
    argument("--note", help="a note to keep with the commit"),
    TIME_ZONE_ARG,
)
def replay(options: Namespace) -> None:
    """Batch-load a range of log offsets into an 18-column table."""
    spark = _build_write_session("replay", options)
    table = TABLE_TYPES[options.format](
        spark, options.table, schemas.WIDE_TRADE
    ).create()
    write = table.replace if options.replace else table.append
    records = open_log(options.log).read(spark, options.start, options.end)
    write(to_wide(records, options.time_zone), Commit(options.note))


@command("catch-up", LOG_ARG, PARQUET_TABLE_ARG, TIME_ZONE_ARG)
def catch_up(options: Namespace) -> None:
    """Backfill missing log records into an 11-column table after a checkpoint is lost."""
    table = ParquetTable.open(build_session("tapewick catch-up"), options.table)
    print(
        f"added {backfill.catch_up(table, open_log(options.log).read(table.spark), options.time_zone)} rows"
    )


def _build_write_session(command_name: str, options: Namespace) -> SparkSession:
    if options.catalog and options.format != "iceberg":
        raise ValueError(
            f"{command_name} takes --catalog only with --format iceberg; give other tables by their folder"
        )
    return build_table_session(command_name, options)


COMMANDS = (publish, ingest, ingest_wide, replay, catch_up)
