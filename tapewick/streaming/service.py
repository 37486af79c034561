"""Long-running ingest service that streams trades into a table and runs table maintenance.

Run it with `python -m tapewick ingest`. It is configured through environment variables; see `Settings`.
"""

from __future__ import annotations

import logging
import os
import threading
import time
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import MISSING, dataclass, field, fields
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tapewick import schemas
from tapewick.functions.times import LOCAL_ZONE, hour_id_at, utc_now, wall_clock
from tapewick.maintenance.compaction import compact
from tapewick.sources.lakehouse import IcebergTable, iceberg_settings
from tapewick.sources.log import EARLIEST, open_log
from tapewick.sources.table import ParquetTable
from tapewick.streaming import runner
from tapewick.streaming.ingest import NARROW_TRIGGER_SECONDS, start_ingest

logger = logging.getLogger(__name__)

ENVIRONMENT_PREFIX = "TAPEWICK_"
UPKEEP_CHECK_SECONDS = 5


@dataclass(frozen=True)
class Settings:
    """Service configuration. Each field is read from the environment variable TAPEWICK_<FIELD_NAME>.

    source: a log directory, or kafka://servers/topic.
    table: namespace.table, or catalog.namespace.table for Iceberg.
    checkpoint: the streaming checkpoint directory.
    table_format: "parquet" or "iceberg".
    table_location: the Parquet table directory; defaults to a path under the session's warehouse.
    iceberg_warehouse: the Iceberg catalog's warehouse directory; omit if the session already configures it.
    starting_offsets: where the first run starts: "earliest", "latest" or offsets as JSON.
    trigger_seconds: the micro-batch trigger interval; "once" processes the available data and stops.
    batch_limit: the maximum files (directory) or records (Kafka) per micro-batch; the rest go in later batches.
    compaction_seconds: the minimum interval between maintenance runs.
    retention_minutes: how long old table versions stay readable.
    time_zone: the time zone for local timestamps and hourly partitions.
    """

    source: str
    table: str
    checkpoint: str
    table_format: str = "parquet"
    table_location: str | None = None
    iceberg_warehouse: str | None = None
    starting_offsets: str = EARLIEST
    trigger_seconds: float | None = NARROW_TRIGGER_SECONDS
    batch_limit: int | None = None
    compaction_seconds: float = 600
    retention_minutes: float = 90
    time_zone: str = LOCAL_ZONE

    def __post_init__(self) -> None:
        if self.table_format not in ("parquet", "iceberg"):
            raise ValueError(
                f'the table format is "parquet" or "iceberg", got {self.table_format!r}'
            )

    @classmethod
    def from_environment(cls, environ: Mapping[str, str] = os.environ) -> Settings:
        """Load settings from the environment, raising a ValueError that names a missing or invalid variable."""
        parsers = {
            "trigger_seconds": runner.parse_trigger,
            "batch_limit": int,
            "compaction_seconds": float,
            "retention_minutes": float,
        }
        values = {}
        for setting in fields(cls):
            env_var = ENVIRONMENT_PREFIX + setting.name.upper()
            if raw_value := environ.get(env_var):
                try:
                    values[setting.name] = parsers.get(setting.name, str)(raw_value)
                except ValueError as error:
                    raise ValueError(
                        f"{env_var} must be a number, got {raw_value!r}"
                    ) from error
            elif setting.default is MISSING:
                raise ValueError(f"{env_var} must be set")
        return cls(**values)

    def session_settings(self) -> dict[str, str]:
        """Return the Spark session config required to access the table."""
        catalog = self.table.partition(".")[0]
        return (
            iceberg_settings({catalog: self.iceberg_warehouse})
            if self.iceberg_warehouse
            else {}
        )

    def open_table(self, spark: SparkSession) -> ParquetTable | IcebergTable:
        """Return a handle to the target table, which may not exist yet."""
        if self.table_format == "iceberg":
            return IcebergTable(spark, self.table, schemas.NARROW_TRADE)
        location = (
            self.table_location
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.table.replace('.', '/')}"
        )
        return ParquetTable(spark, location, schemas.NARROW_TRADE, name=self.table)


@dataclass
class TableMaintenance:
    """Compacts closed hourly partitions and expires old versions. Failures are logged and retried later.

    Maintenance runs concurrently with the stream. For Parquet they share `write_lock`, which compaction
    holds only to swap in staged files; Iceberg needs no lock. The first run scans the whole table. Later
    runs list only the partitions written since, so their cost does not grow with table size.
    """

    table: ParquetTable | IcebergTable
    settings: Settings
    clock: Callable[[], datetime] = utc_now
    last_run: float = field(default_factory=time.monotonic)
    is_owed: bool = True
    has_seen_whole_table: bool = False
    written_hours: set[str] = field(default_factory=set)
    write_lock: AbstractContextManager = field(default_factory=threading.RLock)

    def after_batch(self, report: runner.BatchReport) -> None:
        """Log a committed micro-batch and track the hourly partitions it wrote to."""
        runner.log_batch(report)
        with self.write_lock:
            self.written_hours |= report.hours - {None}
            self.is_owed = True

    def run_if_due(self) -> None:
        """Run maintenance if the compaction interval has elapsed."""
        if time.monotonic() - self.last_run >= self.settings.compaction_seconds:
            self.run()

    def run(self) -> None:
        """Compact partitions, then expire old versions. If one task fails, the other still runs."""
        now = self.clock()
        self.is_owed = False
        for task in (self._compact, self._expire):
            try:
                task(now)
            except Exception:
                self.is_owed = True
                logger.exception(
                    "upkeep of %s failed; the ingest goes on", self.settings.table
                )
        self.last_run = time.monotonic()

    def _compact(self, now: datetime) -> None:
        open_hour = hour_id_at(wall_clock(now, self.settings.time_zone))
        if isinstance(self.table, IcebergTable):
            self.table.compact(open_hour)
            return
        with self.write_lock:
            if not self.has_seen_whole_table:
                self.written_hours |= set(self.table.partitions()) - {None}
            closed_hours = {hour for hour in self.written_hours if hour < open_hour}
            self.written_hours -= closed_hours
        # If compaction fails, the next run must list all partitions to rediscover these hours.
        self.has_seen_whole_table = False
        compacted = compact(
            self.table, open_hour, among=closed_hours, write_lock=self.write_lock
        )
        self.has_seen_whole_table = True
        logger.info("compacted %d hours before %s", len(compacted), open_hour)

    def _expire(self, now: datetime) -> None:
        self.table.expire_versions(
            now - timedelta(minutes=self.settings.retention_minutes)
        )


def run_service(
    spark: SparkSession, settings: Settings, clock: Callable[[], datetime] = utc_now
) -> ParquetTable | IcebergTable:
    """Ingest until the stream terminates and return the table. Maintenance runs periodically and at the end."""
    table = settings.open_table(spark)
    maintenance = TableMaintenance(table, settings, clock)
    log_source = open_log(settings.source, settings.batch_limit)
    records_df = log_source.read_stream(
        spark, settings.checkpoint, settings.starting_offsets
    )
    query = start_ingest(
        records_df,
        table,
        settings.checkpoint,
        settings.trigger_seconds,
        maintenance.after_batch,
        settings.time_zone,
        maintenance.write_lock,
    )
    try:
        while not query.awaitTermination(UPKEEP_CHECK_SECONDS):
            maintenance.run_if_due()
    finally:
        query.stop()
    if maintenance.is_owed:
        maintenance.run()
    return table
