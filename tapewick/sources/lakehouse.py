"""Transactional table formats with built-in snapshots, compaction and snapshot expiration.

The session must be configured with the Iceberg or Delta Lake connector and its catalog.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, nullif
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.operators.inventory import TARGET_FILE_BYTES, file_size_stats
from tapewick.sources.catalog import (
    create_table,
    quote_name,
    quote_literal,
    table_folder,
)
from tapewick.sources.commits import Commit, WriteResult
from tapewick.sources.folders import (
    list_data_entries,
    summarize_storage,
    decode_partition_column,
)
from tapewick.sources.scratch import cached
from tapewick.sources.storage import Location

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP {quote_literal(timestamp.isoformat())}"


def _snapshot_properties(commit: Commit) -> dict[str, str]:
    properties = {"commit-id": commit.id, "commit-note": commit.note}
    return {
        f"snapshot-property.{name}": value
        for name, value in properties.items()
        if value is not None
    }


def iceberg_settings(warehouses: dict[str, str]) -> dict[str, str]:
    """Build Iceberg session settings from a mapping of catalog names to warehouse paths."""
    settings = {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"
    }
    for name, warehouse_path in warehouses.items():
        settings[f"spark.sql.catalog.{name}"] = "org.apache.iceberg.spark.SparkCatalog"
        settings[f"spark.sql.catalog.{name}.type"] = "hadoop"
        settings[f"spark.sql.catalog.{name}.warehouse"] = warehouse_path
    return settings


def read_path(spark: SparkSession, path: str, table_format: str) -> DataFrame:
    """Read an "iceberg", "delta" or "parquet" table by path, without a catalog."""
    df = spark.read.format(table_format).load(path)
    table_dir = Location(spark, path)
    if table_format != "parquet" or not next(
        list_data_entries(table_dir), ""
    ).startswith("hour_id="):
        return df
    # Spark infers all-digit partition values as numeric, so read `hour_id` explicitly as a string.
    read_schema = schemas.build_schema(
        df.drop("hour_id").schema, hour_id=schemas.STRING
    )
    return decode_partition_column(
        spark.read.schema(read_schema).parquet(path), table_dir, "hour_id"
    )


@dataclass(frozen=True)
class IcebergTable:
    """An Iceberg table named `catalog.namespace.table`. Ingest jobs accept it in place of a Parquet table."""

    spark: SparkSession
    name: str
    schema: StructType
    partition_column: str | None = "hour_id"

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> IcebergTable:
        """Open an existing table partitioned by `hour_id`, using the schema from its catalog."""
        return cls(spark, name, spark.table(name).schema)

    def create(self) -> IcebergTable:
        """Create the namespace and the table if they do not exist."""
        create_table(
            self.spark,
            self.name,
            self.schema,
            self.partition_column,
            provider="iceberg",
        )
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.sql(f"SELECT * FROM {quote_name(self.name)}")

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the snapshot that was current at `timestamp` (time travel)."""
        return self.spark.sql(
            f"SELECT * FROM {quote_name(self.name)} TIMESTAMP AS OF {_timestamp_literal(timestamp)}"
        )

    def files(self) -> DataFrame:
        """Return the path, size and record count of each current data file."""
        return self.spark.sql(
            f"SELECT file_path, file_size_in_bytes, record_count FROM {quote_name(self.name)}.files"
        )

    def storage(self) -> DataFrame:
        """Return one row with the table's `location`, `partition_columns`, `file_count` and `size_in_bytes`."""
        partition_columns = [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        return summarize_storage(
            self.files(), table_folder(self.spark, self.name), partition_columns
        )

    def detail(self) -> DataFrame:
        """Return one row with count and size statistics for the current data files."""
        return file_size_stats(self.files())

    def history(self) -> DataFrame:
        """Return one row per unexpired snapshot."""
        return self.spark.sql(
            "SELECT snapshot_id, committed_at, operation, CAST(summary['added-records'] AS BIGINT) AS row_count,"
            " summary['commit-note'] AS commit_note, summary['commit-id'] AS commit_id"
            f" FROM {quote_name(self.name)}.snapshots"
        )

    def append(self, df: DataFrame, commit: Commit | None = None) -> WriteResult:
        """Append rows in a single snapshot. A retry is a no-op if its snapshot already exists."""
        commit = commit or Commit()
        if (
            commit.is_retry
            and not self.history().filter(col("commit_id") == commit.id).isEmpty()
        ):
            return WriteResult()
        with cached(df.select(*self.schema.names)) as batch_df:
            partition_counts = dict(
                batch_df.groupBy(self.partition_column or lit(None)).count().collect()
            )
            if partition_counts:
                batch_df.writeTo(self.name).options(
                    **_snapshot_properties(commit)
                ).append()
        return WriteResult(sum(partition_counts.values()), frozenset(partition_counts))

    def replace(self, df: DataFrame, commit: Commit | None = None) -> None:
        """Atomically replace the table's contents. Pass a DataFrame from another catalog to copy a table."""
        self.create()
        writer = df.select(*self.schema.names).writeTo(self.name).using("iceberg")
        if self.partition_column:
            writer = writer.partitionedBy(col(self.partition_column))
        writer.options(**_snapshot_properties(commit or Commit())).createOrReplace()

    def compact(
        self,
        before_hour: str,
        target_file_bytes: int = TARGET_FILE_BYTES,
        min_input_files: int = 2,
        rewrite_all: bool = False,
    ) -> None:
        """Compact partitions older than `before_hour` into files of roughly the target size."""
        rewrite_options = {
            "target-file-size-bytes": target_file_bytes,
            "min-input-files": min_input_files,
            "rewrite-all": rewrite_all,
        }
        options_sql = ", ".join(
            quote_literal(str(part).lower())
            for entry in rewrite_options.items()
            for part in entry
        )
        predicate = f"{self.partition_column} < {quote_literal(before_hour)}"
        self._call(
            "rewrite_data_files",
            where=quote_literal(predicate),
            options=f"map({options_sql})",
        )

    def expire_versions(self, older_than: datetime) -> None:
        """Expire snapshots committed before `older_than`, always retaining the current one."""
        self._call(
            "expire_snapshots",
            older_than=_timestamp_literal(older_than),
            retain_last="1",
        )

    def _call(self, procedure: str, **arguments: str) -> None:
        catalog = self.name.partition(".")[0]
        named_args = {"table": quote_literal(self.name), **arguments}
        args_sql = ", ".join(f"{name} => {value}" for name, value in named_args.items())
        self.spark.sql(f"CALL {quote_name(catalog)}.system.{procedure}({args_sql})")


@dataclass(frozen=True)
class DeltaFolder:
    """Read-only access to a path-based Delta Lake table."""

    spark: SparkSession
    location: str

    @property
    def name(self) -> str:
        """The table's SQL identifier."""
        return "delta.`" + self.location.replace("`", "``") + "`"

    def read(self) -> DataFrame:
        """Read the current version."""
        return read_path(self.spark, self.location, "delta")

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the version that was current at `timestamp` (time travel)."""
        return self.spark.sql(
            f"SELECT * FROM {self.name} TIMESTAMP AS OF {_timestamp_literal(timestamp)}"
        )

    def history(self) -> DataFrame:
        """Return one row per commit, with its version, timestamp, operation and metrics."""
        return self.spark.sql(f"DESCRIBE HISTORY {self.name}")

    def detail(self) -> DataFrame:
        """Return one row with the table's location, partitioning and size."""
        return self.spark.sql(f"DESCRIBE DETAIL {self.name}")

    def storage(self) -> DataFrame:
        """Return one row with the table's `location`, `partition_columns`, `file_count` and `size_in_bytes`."""
        partition_columns = nullif(array_join("partitionColumns", ","), lit(""))
        detail_df = self.detail().select(
            "location", partition_columns, "numFiles", "sizeInBytes"
        )
        return detail_df.toDF(
            "location", "partition_columns", "file_count", "size_in_bytes"
        )
