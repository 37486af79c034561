"""A table stored as a plain partitioned Parquet directory, readable by any engine.

Every row carries the id, timestamp, operation and note of the commit that wrote it. History, time
travel and idempotent retries are implemented as plain queries over these lineage columns.

Parquet has no transactions: a table supports one writer at a time, and a read can fail while its
partitions are being overwritten. Where that matters, use `sources.lakehouse.IcebergTable`.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.functions.times import instant_literal, utc_now
from tapewick.sources import catalog, folders
from tapewick.sources.commits import Commit, WriteResult
from tapewick.sources.folders import Partition
from tapewick.sources.rewrites import Rewrite
from tapewick.sources.scratch import literal_rows
from tapewick.sources.storage import Location

# Schema of Spark's binaryFile source, which reads a file only if `content` is selected.
_LISTING = schemas.build_schema(
    path=schemas.STRING,
    modificationTime=schemas.INSTANT,
    length=schemas.BIGINT,
    content=schemas.BINARY,
)
# Stores a named table's schema and partitioning, so other sessions can open it while it is empty.
_LAYOUT_FILE = "_layout.json"


class VersionExpired(LookupError):
    """Raised when the table version at the requested timestamp has expired."""


class _WriteMetrics:
    """Collects the row count and partition values of `rows` during a write, without an extra pass."""

    def __init__(self, rows: DataFrame, partition_column: str | None):
        self._seen = Observation()
        # collect_set drops nulls, so wrap the value in a struct to keep the null partition.
        partitions = collect_set(struct(partition_column or lit(None).cast("string")))
        self.rows = rows.observe(
            self._seen, F.count("*").alias("rows"), partitions.alias("partitions")
        )

    def result(self) -> WriteResult:
        """Return the observed metrics. Call only after the write has completed."""
        metrics = self._seen.get
        return WriteResult(
            metrics["rows"], frozenset(value for (value,) in metrics["partitions"])
        )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at `location`, also registered in the catalog if `name` (namespace.table) is set."""

    spark: SparkSession
    location: str
    schema: StructType
    partition_column: str | None = "hour_id"
    name: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        every_file: bool = False,
    ) -> ParquetTable:
        """Open an existing table, inferring its partitioning from the directory layout.

        The schema is inferred from one file. `every_file` merges all file schemas, which reads every footer.
        """
        folder = Location(spark, location)
        entry = next(folders.list_data_entries(folder), None)
        if entry is None:
            if not (folder / _LAYOUT_FILE).exists():
                raise ValueError(f"there is no table at {location}")
            layout = json.loads((folder / _LAYOUT_FILE).read_text())
            return cls(
                spark,
                location,
                StructType.fromJson(layout["schema"]),
                layout["partition_column"],
                name,
            )
        reader = spark.read.option("recursiveFileLookup", True).option(
            "mergeSchema", every_file
        )
        schema = (
            reader.parquet((folder if every_file else folder / entry).path)
            .drop(*schemas.LINEAGE.names)
            .schema
        )
        if "=" not in entry:
            return cls(spark, location, schema, None, name)
        partition_column = entry.partition("=")[0]
        data_schema = StructType(
            [field for field in schema if field.name != partition_column]
        )
        return cls(
            spark,
            location,
            data_schema.add(partition_column, schemas.STRING),
            partition_column,
            name,
        )

    @staticmethod
    def exists_at(folder: Location) -> bool:
        """Return whether a directory contains Parquet files, partitions, or an empty table's layout file."""
        has_data = any(
            "=" in name or name.endswith(".parquet")
            for name in folders.list_data_entries(folder)
        )
        return not folder.is_file() and (has_data or (folder / _LAYOUT_FILE).exists())

    @cached_property
    def folder(self) -> Location:
        return Location(self.spark, self.location)

    @cached_property
    def stored_schema(self) -> StructType:
        """The data and lineage columns, with the partition column last to match the catalog."""
        fields = schemas.build_schema(self.schema, schemas.LINEAGE).toNullable()
        return StructType(
            sorted(fields, key=lambda field: field.name == self.partition_column)
        )

    def create(self) -> ParquetTable:
        """Create the directory and catalog entry if missing. Existing rows are kept, even with a new catalog.

        Raises ValueError if writes would be lost: the directory belongs to a streaming file sink, whose
        readers see only files in its metadata log, or the name is registered at another location.
        """
        if (self.folder / "_spark_metadata").exists():
            raise ValueError(
                f"{self.location} belongs to a stream's file sink; copy it to change it"
            )
        self.folder.make_folder()
        if not self.name:
            return self
        if not self.spark.catalog.tableExists(self.name):
            catalog.create_table(
                self.spark,
                self.name,
                self.stored_schema,
                self.partition_column,
                self.folder.uri(),
            )
            if self.is_empty():
                self._note_layout()
            else:
                catalog.refresh_table(
                    self.spark, self.name, is_partitioned=bool(self.partition_column)
                )
        elif (
            catalog_location := catalog.table_folder(self.spark, self.name)
        ).uri() != self.folder.uri():
            raise ValueError(
                f"{self.name} lies at {catalog_location}, not at {self.location}"
            )
        return self

    def is_empty(self) -> bool:
        """Return True if no rows were ever written. Lists one directory and reads no data."""
        return not any(folders.list_data_entries(self.folder))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, only those directories are listed and scanned."""
        return self.read_with_lineage(partitions).select(*self.schema.names)

    def read_from(self, first_partition: str) -> DataFrame:
        """Read `first_partition` and all later partitions, without scanning earlier ones."""
        return self.read(
            [value for value in self.partitions() if value and value >= first_partition]
        )

    def read_with_lineage(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like `read`, but include the lineage columns."""
        if partitions is None and self.name:
            return folders.decode_partition_column(
                self.spark.table(self.name), self.folder, self.partition_column
            )
        return self._scan("parquet", self.stored_schema, partitions)

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read rows from writes started by `timestamp`, plus externally written rows with no commit time."""
        committed_at = col("committed_at")
        df = self.read_with_lineage().filter(
            committed_at.isNull() | (committed_at <= instant_literal(timestamp))
        )
        horizon = self.horizon()
        if horizon and timestamp < horizon:
            raise VersionExpired(
                f"{self.location} keeps no version from before {horizon}"
            )
        return df.select(*self.schema.names)

    def files(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """List the path, size and partition of each data file, without opening any files."""
        partition_by = self._partition_columns()
        schema = schemas.build_schema(
            _LISTING, schemas.select_fields(self.schema, *partition_by)
        )
        # With no partition directories, binaryFile would treat the partition column as a data column.
        df = self._scan("binaryFile", schema, [] if self.is_empty() else partitions)
        return df.select(
            col("path").alias("file_path"),
            col("length").alias("file_size_in_bytes"),
            *partition_by,
        )

    def storage(self) -> DataFrame:
        """Return one row with the table's `location`, `partition_columns`, `file_count` and `size_in_bytes`."""
        return folders.summarize_storage(
            self.files(), self.folder, self._partition_columns()
        )

    def require_known_columns(self, partitions: Collection[Partition]) -> None:
        """Raise if any file in `partitions` has a column missing from `schema`, which a rewrite would drop."""
        paths = self._paths(partitions)
        file_columns = (
            self.spark.read.option("mergeSchema", True).parquet(*paths).columns
            if paths
            else []
        )
        if unknown_columns := [
            name for name in file_columns if name not in self.stored_schema.names
        ]:
            raise ValueError(
                f"{self.location} has columns that its schema lacks: {unknown_columns}"
            )

    def partitions(self) -> list[str | None]:
        """Return the partition values as strings. Lists one directory and reads no data."""
        return folders.partition_values(self.folder)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `rows`. Collects only one value per partition."""
        return [
            row[0] for row in rows.select(self.partition_column).distinct().collect()
        ]

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching rows in `partitions`, which may include the null partition."""
        column = col(self.partition_column)
        predicate = column.isin([value for value in partitions if value is not None])
        return predicate | column.isNull() if None in partitions else predicate

    def append(self, rows: DataFrame, commit: Commit | None = None) -> WriteResult:
        """Append rows. Empty input records no commit, and a retry writes only the rows still missing."""
        commit = commit or Commit()
        self.finish_interrupted_rewrites()
        self._require_own_partitioning()
        self.create()
        rows = rows.select(*self.schema.names)
        if commit.is_retry and not self.is_empty():
            rows = self._left_out(rows, commit)
        metrics = _WriteMetrics(
            commit.stamp(self._spread(rows), "append"), self.partition_column
        )
        self._writer(metrics.rows).save(mode="append")
        write_result = metrics.result()
        self._register(write_result.partitions)
        return write_result

    def replace(self, rows: DataFrame, commit: Commit | None = None) -> None:
        """Overwrite the whole table, regardless of its layout, with rows from another source. Rerun on failure."""
        self.create()
        lineage_df = (commit or Commit()).stamp(
            self._spread(rows.select(*self.schema.names)), "replace"
        )
        writer = (
            self._writer(lineage_df)
            .option("partitionOverwriteMode", "static")
            .mode("overwrite")
        )
        if self.name:
            writer.saveAsTable(self.name)
            self._note_layout()
        else:
            writer.save()
        self.expire_versions(utc_now())

    def overwrite_partitions(
        self, df: DataFrame, partitions: Collection[Partition], rebalance: bool = True
    ) -> None:
        """Overwrite `partitions` with rows from another source, leaving other partitions untouched.

        `df` must include the lineage columns. If `rebalance` is False, it is written without a shuffle.
        """
        metrics = _WriteMetrics(
            self._spread(df) if rebalance else df, self.partition_column
        )
        self._writer(metrics.rows).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )
        written_partitions = metrics.result().partitions
        self._register(written_partitions)
        # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
        if stale_partitions := set(partitions) - written_partitions:
            self.empty_partitions(stale_partitions)

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate partitions one at a time by overwriting them with an empty DataFrame."""
        empty_df = literal_rows(self.spark, [], self.stored_schema).drop(
            self.partition_column
        )
        for path in self._paths(partitions):
            empty_df.write.mode("overwrite").parquet(path)
        self._register([])

    def rewrite_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Safely overwrite partitions with rows derived from them, via staging. `df` must include lineage columns."""
        with self.begin_rewrite(partitions) as rewrite:
            rewrite.save(self._spread(df.select(*self.stored_schema.names)))
            rewrite.seal(partitions)
            self.finish_rewrite(rewrite)

    def begin_rewrite(self, partitions: Collection[Partition]) -> Rewrite:
        """Start a staged rewrite of `partitions`, after checking that no columns would be dropped."""
        self.create().require_known_columns(partitions)
        return Rewrite.begin(self.folder)

    def finish_rewrite(self, rewrite: Rewrite) -> None:
        """Copy the staged rows of a sealed rewrite into the table, file by file."""
        with rewrite.reading(self.stored_schema) as staged_df:
            self.overwrite_partitions(staged_df, rewrite.partitions(), False)
        rewrite.close()

    def finish_interrupted_rewrites(self) -> None:
        """Complete a previous writer's interrupted rewrites. Every writer calls this before reading or writing."""
        for rewrite in Rewrite.interrupted(self.folder):
            # Use the staged schema, which may have more columns than this writer's.
            replace(
                self, schema=rewrite.saved().drop(*schemas.LINEAGE.names).schema
            ).finish_rewrite(rewrite)

    def horizon(self) -> datetime | None:
        """Return the earliest timestamp available for time travel, or None if there is no limit."""
        marker = self.folder / "_horizon"
        text = marker.read_text() if marker.exists() else ""
        return datetime.fromisoformat(text) if text else None

    def expire_versions(self, older_than: datetime) -> None:
        """Expire versions before `older_than`, so they can no longer be read or listed.

        Past versions are subsets of the current rows and have no files of their own, so nothing is deleted.
        """
        horizon = self.horizon()
        if horizon is None or horizon < older_than:
            (self.folder / "_horizon").write_text(older_than.isoformat())

    def _require_own_partitioning(self) -> None:
        entry = next(folders.list_data_entries(self.folder), None)
        if (
            entry
            and (entry.partition("=")[0] if "=" in entry else None)
            != self.partition_column
        ):
            raise ValueError(
                f"{self.location} holds {entry}, so it is not partitioned by {self.partition_column}"
            )

    def _note_layout(self) -> None:
        layout = {
            "schema": self.schema.jsonValue(),
            "partition_column": self.partition_column,
        }
        (self.folder / _LAYOUT_FILE).write_text(json.dumps(layout))

    def _left_out(self, rows: DataFrame, commit: Commit) -> DataFrame:
        """Return the rows that a previous attempt at `commit` did not write, preserving duplicates.

        Row counts identify fully written and unwritten partitions, so only the rare partial ones need a diff.
        """

        def read_committed_rows(partitions: Collection[Partition] | None) -> DataFrame:
            return (
                self.read_with_lineage(partitions)
                .filter(col("commit_id") == commit.id)
                .select(*rows.columns)
            )

        def count_by_partition(df: DataFrame) -> dict[Partition, int]:
            return dict(df.groupBy(self.partition_column).count().collect())

        if not self.partition_column:
            return rows.exceptAll(read_committed_rows(None))
        expected_counts = count_by_partition(rows)
        written_counts = count_by_partition(read_committed_rows(expected_counts))
        self._register(written_counts)
        incomplete_partitions = [
            value
            for value, count in written_counts.items()
            if count < expected_counts[value]
        ]
        missing_df = rows.filter(self.is_in(incomplete_partitions)).exceptAll(
            read_committed_rows(incomplete_partitions)
        )
        return rows.filter(
            self.is_in(expected_counts.keys() - written_counts.keys())
        ).unionByName(missing_df)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; AQE splits large partitions."""
        if not self.partition_column:
            return rows
        return rows.hint("rebalance", self.partition_column)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        encoded_df = folders.encode_partition_column(
            rows.select(*self.stored_schema.names), self.partition_column
        )
        writer = encoded_df.write.format("parquet")
        return writer.partitionBy(self._partition_columns()).options(
            path=self.folder.uri(), **folders.write_options()
        )

    def _scan(
        self,
        file_format: str,
        schema: StructType,
        partitions: Collection[Partition] | None,
    ) -> DataFrame:
        if not (paths := self._paths(partitions)):
            return literal_rows(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .load(paths, file_format)
        )
        return folders.decode_partition_column(df, self.folder, self.partition_column)

    def _paths(self, partitions: Collection[Partition] | None) -> list[str]:
        candidate_folders = (
            [self.folder]
            if partitions is None
            else map(self._partition_folder, partitions)
        )
        return sorted({folder.path for folder in candidate_folders if folder.exists()})

    def _partition_columns(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    def _partition_folder(self, value: Partition) -> Location:
        return folders.partition_folder(self.folder, self.partition_column, value)

    def _register(self, partitions: Collection[Partition]) -> None:
        if self.name:
            catalog.add_partitions(
                self.spark, self.name, self.partition_column, partitions
            )
