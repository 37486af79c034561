"""Helpers for declaring CLI commands and their shared arguments."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tapewick.functions.times import LOCAL_ZONE
from tapewick.session import build_session
from tapewick.sources.lakehouse import DeltaFolder, IcebergTable
from tapewick.sources.named_catalogs import (
    FORMATS,
    NamedCatalog,
    StoredTable,
    open_table,
    session_settings,
)
from tapewick.sources.table import ParquetTable
from tapewick.streaming.runner import parse_trigger

Argument = tuple[str, dict[str, Any]]
Action = Callable[[Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand's name, arguments and handler."""

    name: str
    arguments: tuple[Argument, ...]
    action: Action


def command(name: str, *arguments: Argument) -> Callable[[Action], Command]:
    """Decorate a function as a subcommand. Its docstring becomes the help text."""
    return lambda action: Command(name, arguments, action)


def argument(name: str, **kwargs: Any) -> Argument:
    """Declare an argument. `kwargs` are passed to argparse's `add_argument`."""
    return name, kwargs


def key_value_option(name: str, metavar: str, help_text: str) -> Argument:
    """Declare a repeatable option that collects key-value pairs."""
    return argument(
        name,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def trigger(default_seconds: float) -> Argument:
    """Declare the option that sets the streaming trigger interval."""
    help_text = (
        'seconds between micro-batches, or "once" to take what has arrived and stop'
    )
    return argument(
        "--trigger", type=parse_trigger, default=default_seconds, help=help_text
    )


def offsets(name: str, default: str) -> Argument:
    """Declare an option that specifies log offsets."""
    return argument(
        name,
        default=default,
        help=f'"earliest", "latest" or offsets as JSON; by default "{default}"',
    )


def build_table_session(command_name: str, options: Namespace) -> SparkSession:
    """Build a session configured for the command's catalogs and table format."""
    return build_session(
        f"tapewick {command_name}",
        settings=session_settings(options.catalog, [options.format]),
    )


def stored_table(
    command_name: str, options: Namespace, every_file: bool = False
) -> StoredTable:
    """Open an existing table from the command's catalogs, or by `--format` if no catalog is given."""
    spark = build_table_session(command_name, options)
    if options.catalog:
        return open_table(spark, options.catalog, options.table)
    if options.format == "parquet":
        return ParquetTable.open(spark, options.table, every_file=every_file)
    return (
        IcebergTable.open(spark, options.table)
        if options.format == "iceberg"
        else DeltaFolder(spark, options.table)
    )


def _parse_catalog(text: str) -> NamedCatalog:
    try:
        return NamedCatalog.parse(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


LOG_ARG = argument("log", help="a log folder, or kafka://servers/topic")
CHECKPOINT = argument(
    "--checkpoint", required=True, help="the stream's checkpoint folder"
)
PARQUET_TABLE_ARG = argument("table", help="the table's folder")
ANY_TABLE_ARG = argument("table", help="the table's folder, or its name for Iceberg")
STORED_TABLE_ARG = argument(
    "table",
    help="the table's folder, or catalog.namespace.table with --catalog or for Iceberg",
)
CATALOG_ARG = argument(
    "--catalog",
    type=_parse_catalog,
    action="append",
    default=[],
    metavar="NAME=FORMAT:LOCATION",
    help="a catalog, with its table format and its warehouse folder; can be repeated",
)
LOCAL_CLOCK_ARG = argument(
    "--clock", type=datetime.fromisoformat, help="a local time; by default, now"
)
FORMAT_ARG = argument("--format", default="parquet", choices=FORMATS)
MAINTENANCE_FORMAT_ARG = argument(
    "--format", default="parquet", choices=("parquet", "iceberg")
)
TIME_ZONE_ARG = argument(
    "--time-zone",
    default=LOCAL_ZONE,
    help=f"the zone of local times; by default {LOCAL_ZONE}",
)
ROWS_ARG = argument("--rows", type=int, default=20, help="how many rows to print")
SAVE_ARG = argument(
    "--save", metavar="FOLDER", help="write the whole result to a new Parquet folder"
)
