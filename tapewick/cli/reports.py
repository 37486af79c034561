"""Read-only query and reporting commands."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tapewick.cli.arguments import (
    CATALOG_ARG,
    FORMAT_ARG,
    LOCAL_CLOCK_ARG,
    LOG_ARG,
    ROWS_ARG,
    SAVE_ARG,
    STORED_TABLE_ARG,
    TIME_ZONE_ARG,
    argument,
    key_value_option,
    command,
    offsets,
    stored_table,
    build_table_session,
    trigger,
)
from tapewick.functions.times import wall_clock
from tapewick.maintenance import inspection
from tapewick.operators.candles import DASHBOARD_SIZES, recent_candles
from tapewick.operators.filters import first_hour_of_lookback
from tapewick.plans.registry import named_queries
from tapewick.session import build_session
from tapewick.sources.catalog import run_sql
from tapewick.sources.lakehouse import read_path
from tapewick.sources.log import LATEST, open_log
from tapewick.sources.named_catalogs import open_table, session_settings
from tapewick.sources.scratch import new_folder
from tapewick.sources.table import ParquetTable
from tapewick.streaming.preview import start_preview, start_raw_preview
from tapewick.streaming.runner import LIVE_TRIGGER_SECONDS, await_queries


@command(
    "watch",
    LOG_ARG,
    offsets("--start", LATEST),
    trigger(LIVE_TRIGGER_SECONDS),
    argument(
        "--raw",
        action="store_true",
        help="print the records as text instead of parsing them",
    ),
    ROWS_ARG,
    TIME_ZONE_ARG,
)
def watch(options: Namespace) -> None:
    """Print trades as they arrive in the log."""
    spark = build_session("tapewick watch")
    checkpoint = new_folder(spark, "watch")
    records = open_log(options.log).read_stream(spark, checkpoint, options.start)
    if options.raw:
        await_queries(
            start_raw_preview(records, checkpoint, options.trigger, options.rows)
        )
    else:
        await_queries(
            start_preview(
                records,
                checkpoint,
                options.trigger,
                options.rows,
                zone=options.time_zone,
            )
        )


@command(
    "candles",
    STORED_TABLE_ARG,
    FORMAT_ARG,
    CATALOG_ARG,
    argument("--symbol", help="by default, all symbols"),
    argument("--bucket-seconds", type=int, default=60, choices=DASHBOARD_SIZES),
    argument("--lookback-hours", type=int, default=6),
    LOCAL_CLOCK_ARG,
    TIME_ZONE_ARG,
    ROWS_ARG,
    SAVE_ARG,
)
def candles(options: Namespace) -> None:
    """Show recent candles for a table written by the ingest service."""
    local_now = options.clock or wall_clock(zone=options.time_zone)
    if options.format != "parquet" and not options.catalog:
        trades = read_path(
            build_table_session("candles", options), options.table, options.format
        )
    elif (
        isinstance(table := stored_table("candles", options), ParquetTable)
        and table.partition_column
    ):
        trades = table.read_from(
            first_hour_of_lookback(options.lookback_hours, local_now)
        )
    else:
        trades = table.read()
    candle_args = (
        options.symbol,
        options.bucket_seconds,
        options.lookback_hours,
        local_now,
    )
    _save_or_show(recent_candles(trades, *candle_args, prune_hours=True), options)


@command(
    "describe",
    STORED_TABLE_ARG,
    FORMAT_ARG,
    CATALOG_ARG,
    argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="also compare with the table at this time; give its zone",
    ),
    ROWS_ARG,
)
def describe(options: Namespace) -> None:
    """Show a table's schema, size and commit history."""
    table = stored_table("describe", options, every_file=True)
    if isinstance(table, ParquetTable):
        detail = inspection.detail(table)
        history = inspection.history(table).orderBy("table_version", ascending=False)
    else:
        detail, history = table.detail(), table.history()
    table.read().printSchema()
    detail.show(truncate=False, vertical=True)
    history.show(options.rows, truncate=False)
    if options.as_of:
        inspection.growth_since(table, options.as_of).orderBy("symbol").show(
            options.rows, truncate=False
        )


@command("tables", CATALOG_ARG, ROWS_ARG, SAVE_ARG)
def tables(options: Namespace) -> None:
    """List the tables in the given catalogs, summarizing the columns, rows and files of each."""
    if not options.catalog:
        raise ValueError("name at least one --catalog")
    spark = build_session("tapewick tables", settings=session_settings(options.catalog))
    _save_or_show(inspection.describe_catalogs(spark, options.catalog), options)


@command(
    "sql",
    argument("text"),
    key_value_option(
        "--view",
        "NAME=TABLE",
        "make a folder, or with --catalog a table of one, available by name",
    ),
    key_value_option("--set", "NAME=VALUE", "bind the parameter :NAME"),
    FORMAT_ARG,
    CATALOG_ARG,
    ROWS_ARG,
    SAVE_ARG,
)
def sql(options: Namespace) -> None:
    """Run a SQL query against stored tables."""
    spark = build_table_session("sql", options)
    catalogs = options.catalog
    views = {
        name: (
            open_table(spark, catalogs, table).read()
            if catalogs
            else read_path(spark, table, options.format)
        )
        for name, table in options.view
    }
    _save_or_show(run_sql(spark, options.text, views, dict(options.set)), options)


@command(
    "query",
    argument("name"),
    argument("data_dir"),
    key_value_option("--set", "NAME=VALUE", "set one of the query's parameters"),
    ROWS_ARG,
    SAVE_ARG,
)
def query(options: Namespace) -> None:
    """Run a built-in query on a data directory."""
    query_fn = named_queries().get(options.name)
    if query_fn is None:
        raise ValueError(f'there is no query called {options.name!r}; see "list"')
    kwargs = _parse_kwargs(query_fn, dict(options.set))
    _save_or_show(
        query_fn(build_session(f"tapewick {options.name}"), options.data_dir, **kwargs),
        options,
    )


@command("list")
def list_queries(options: Namespace) -> None:
    """List the built-in queries and their parameters."""
    for name, query_fn in named_queries().items():
        print(
            f"{name}({', '.join(query_fn.__kwdefaults__ or {})})\n    {inspect.getdoc(query_fn)}"
        )


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _parse_kwargs(query_fn: Callable, raw_kwargs: dict[str, str]) -> dict[str, Any]:
    """Parse each string value using the type of the corresponding parameter's default."""
    defaults = query_fn.__kwdefaults__ or {}
    if unknown := sorted(raw_kwargs.keys() - defaults.keys()):
        raise ValueError(f"{query_fn.__name__} takes {sorted(defaults)}, not {unknown}")
    parsers = {int: int, float: float, datetime: datetime.fromisoformat}
    return {
        name: parsers.get(type(defaults[name]), str)(value)
        for name, value in raw_kwargs.items()
    }


COMMANDS = (watch, candles, describe, tables, sql, query, list_queries)
