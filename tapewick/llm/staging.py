"""Staging tables for jobs with corpus-sized shuffles.

Tables are stored under `spark.checkpoint.dir`, so losing an executor only requires recomputing the current step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tapewick.session import overridden
from tapewick.sources.folders import write_options
from tapewick.sources.scratch import new_folder
from tapewick.sources.storage import Location

# Without this setting, Spark keeps shuffle files until garbage collection finds them unused.
_FREEING_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# A row can be several megabytes, so use small row groups and check their size from the first row.
_LARGE_ROWS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_table(rows: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write a new Parquet table, clean up the upstream shuffle files, and return a DataFrame that reads it."""
    spark = rows.sparkSession
    with overridden(spark, _FREEING_SHUFFLES):
        rows.write.options(**write_options(), **_LARGE_ROWS).parquet(
            path, compression=compression
        )
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a staging table that is deleted when the application exits."""
    return StagingArea(rows.sparkSession).store(rows)


class StagingArea:
    """Temporary directory for one job's tables, deleted when its `with` block ends or else on application exit."""

    def __init__(self, spark: SparkSession):
        self.folder = Location(spark, new_folder(spark, "staging"))
        self.folder.make_folder()
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` to truncate lineage and give the planner accurate size statistics."""
        return write_table(rows, f"{self.folder}/{uuid.uuid4().hex[:12]}")

    def discard(self) -> None:
        """Delete the staging directory and all tables in it."""
        self.folder.file_system.delete(self.folder.hadoop_path, True)
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)
