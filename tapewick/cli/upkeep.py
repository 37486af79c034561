"""Table maintenance commands. Stop a Parquet table's other writers before modifying it."""

from argparse import Namespace
from datetime import datetime, timedelta

from tapewick.cli.arguments import (
    CATALOG_ARG,
    LOCAL_CLOCK_ARG,
    MAINTENANCE_FORMAT_ARG,
    PARQUET_TABLE_ARG,
    STORED_TABLE_ARG,
    TIME_ZONE_ARG,
    argument,
    command,
    stored_table,
)
from tapewick.functions.times import hour_id_at, utc_now, wall_clock
from tapewick.maintenance import compaction, replication
from tapewick.maintenance.archive import open_archive_table, archive_old_hours
from tapewick.maintenance.retention import DEFAULT_RETENTION, expire_table_versions
from tapewick.maintenance.undo import find_commit_by_note, undo_append
from tapewick.operators.candles import MAX_LOOKBACK_HOURS
from tapewick.operators.inventory import MIB, TARGET_FILE_BYTES
from tapewick.session import build_session
from tapewick.sources.lakehouse import DeltaFolder, IcebergTable, iceberg_settings
from tapewick.sources.table import ParquetTable
from tapewick.sources.warehouse import Warehouse

_MAINTENANCE_TABLE_ARGS = (STORED_TABLE_ARG, MAINTENANCE_FORMAT_ARG, CATALOG_ARG)


@command(
    "compact",
    *_MAINTENANCE_TABLE_ARGS,
    argument(
        "--before-hour", metavar="YYYYMMDDHH", help="by default, the current local hour"
    ),
    argument("--target-mib", type=float, default=TARGET_FILE_BYTES / MIB),
    argument("--min-input-files", type=int, default=2),
    argument(
        "--rewrite-all",
        action="store_true",
        help="also rewrite hours that fit the target",
    ),
    TIME_ZONE_ARG,
)
def compact(options: Namespace) -> None:
    """Compact older hourly partitions to a target file size. Stop a Parquet table's other writers first."""
    table = _open_maintenance_table("compact", options, every_file=True)
    before_hour = options.before_hour or hour_id_at(wall_clock(zone=options.time_zone))
    compaction_args = (
        before_hour,
        int(options.target_mib * MIB),
        options.min_input_files,
        options.rewrite_all,
    )
    if isinstance(table, IcebergTable):
        table.compact(*compaction_args)
    else:
        print(f"rewrote {len(compaction.compact(table, *compaction_args))} hours")


@command(
    "expire",
    *_MAINTENANCE_TABLE_ARGS,
    argument(
        "--retention-minutes",
        type=float,
        default=DEFAULT_RETENTION / timedelta(minutes=1),
    ),
    argument(
        "--clock",
        type=datetime.fromisoformat,
        help="a time with its zone; by default, now",
    ),
)
def expire(options: Namespace) -> None:
    """Expire table versions older than the retention period. Current rows are unaffected."""
    retention = timedelta(minutes=options.retention_minutes)
    expire_table_versions(
        _open_maintenance_table("expire", options),
        options.clock or utc_now(),
        retention,
    )


@command(
    "archive",
    PARQUET_TABLE_ARG,
    argument("archive", help="the archive's folder, on any file system"),
    argument("--keep-hours", type=int, default=MAX_LOOKBACK_HOURS),
    LOCAL_CLOCK_ARG,
    TIME_ZONE_ARG,
)
def archive(options: Namespace) -> None:
    """Move a table's old hourly partitions, including late rows, to an archive. Stop its other writers first."""
    table = _open_parquet_table("archive", options)
    local_now = options.clock or wall_clock(zone=options.time_zone)
    print(
        f"moved {archive_old_hours(table, open_archive_table(table, options.archive), local_now, options.keep_hours)} rows"
    )


@command(
    "undo",
    PARQUET_TABLE_ARG,
    argument("commit", help='the id of the append, as "describe" shows it'),
    argument(
        "--by-note", action="store_true", help="name the append by its note instead"
    ),
)
def undo(options: Namespace) -> None:
    """Revert an append by deleting its rows. Stop the table's other writers first."""
    table = _open_parquet_table("undo", options)
    commit_id = (
        find_commit_by_note(table, options.commit)
        if options.by_note
        else options.commit
    )
    print(f"removed its rows from {len(undo_append(table, commit_id))} hours")


@command(
    "copy",
    argument("name", metavar="NAMESPACE.TABLE"),
    argument("source", help="the folder of the warehouse that has the table"),
    argument("target", help="the folder of the second warehouse, on any file system"),
    argument(
        "--partition-by",
        metavar="COLUMN",
        help="by default, the copy is not partitioned",
    ),
    MAINTENANCE_FORMAT_ARG,
)
def copy(options: Namespace) -> None:
    """Overwrite a table in the target warehouse with a full copy of the source table."""
    if options.format == "iceberg":
        catalog_settings = iceberg_settings(
            {"source": options.source, "target": options.target}
        )
        spark = build_session("tapewick copy", settings=catalog_settings)
        replication.copy_between_catalogs(
            spark, "source", "target", options.name, options.partition_by
        )
    else:
        spark = build_session("tapewick copy")
        source = Warehouse(spark, options.source)
        target = Warehouse(spark, options.target)
        replication.copy_table(source, target, options.name, options.partition_by)


@command(
    "sync",
    PARQUET_TABLE_ARG,
    argument("copy", help="the copy's folder, on any file system"),
)
def sync(options: Namespace) -> None:
    """Sync a replica with its source table by hourly partition."""
    source = _open_parquet_table("sync", options)
    target = ParquetTable(source.spark, options.copy, source.schema)
    replication.sync_hours(source.read(), target).groupBy("action").count().show()


def _open_parquet_table(command_name: str, options: Namespace) -> ParquetTable:
    return ParquetTable.open(
        build_session(f"tapewick {command_name}"), options.table, every_file=True
    )


def _open_maintenance_table(
    command_name: str, options: Namespace, every_file: bool = False
) -> ParquetTable | IcebergTable:
    table = stored_table(command_name, options, every_file)
    if isinstance(table, DeltaFolder):
        raise ValueError(
            f"{command_name} works on Parquet and Iceberg tables; Delta Lake has its own commands for it"
        )
    return table


COMMANDS = (compact, expire, archive, undo, copy, sync)
