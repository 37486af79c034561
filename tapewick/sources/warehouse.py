"""A warehouse directory, on any file system, whose Parquet tables are registered in the catalog."""

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.sources import catalog
from tapewick.sources.folders import decode_partition_column
from tapewick.sources.storage import Location
from tapewick.sources.table import ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at `<location>/<namespace>/<table>` and registered as `<alias>_<namespace>.<table>`.

    Spark's built-in catalog has a single namespace level, so the alias prevents name collisions between
    warehouses. By default it is derived from the location and is stable across sessions.
    """

    spark: SparkSession
    location: str
    alias: str | None = None

    @property
    def prefix(self) -> str:
        """The prefix of this warehouse's namespaces in the catalog."""
        return (
            self.alias or "w" + hashlib.sha256(self.location.encode()).hexdigest()[:10]
        ).lower() + "_"

    def table(
        self, name: str, schema: StructType, partition_column: str | None = "hour_id"
    ) -> ParquetTable:
        """Return a handle to `namespace.table` in this warehouse, whether or not it exists yet."""
        return ParquetTable(
            self.spark,
            self._folder_of(name),
            schema,
            partition_column,
            self.prefix + name,
        )

    def open(self, name: str) -> ParquetTable:
        """Open the existing `namespace.table`, merging all file schemas. Does not modify the catalog."""
        return ParquetTable.open(self.spark, self._folder_of(name), every_file=True)

    def read(self, name: str) -> DataFrame:
        """Read `namespace.table`, first registering it from its files if it is not in the catalog."""
        if not self.spark.catalog.tableExists(self.prefix + name):
            replace(self.open(name), name=self.prefix + name).create()
        df = self.spark.table(self.prefix + name).drop(*schemas.LINEAGE.names)
        return decode_partition_column(
            df, Location(self.spark, self._folder_of(name)), df.columns[-1]
        )

    def namespaces(self) -> list[str]:
        """List this warehouse's namespaces that are registered in the catalog."""
        catalog_namespaces = catalog.list_namespaces(self.spark)
        return [
            name.removeprefix(self.prefix)
            for name in catalog_namespaces
            if name.startswith(self.prefix)
        ]

    def _folder_of(self, name: str) -> str:
        namespace, _, table = name.partition(".")
        if not (namespace.isidentifier() and table.isidentifier()):
            raise ValueError(f"expected namespace.table, got {name!r}")
        return f"{self.location.rstrip('/')}/{namespace}/{table}"
