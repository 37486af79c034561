"""Table discovery for catalogs defined by a name, warehouse location and table format."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapewick.sources.catalog import list_namespaces, quote_name
from tapewick.sources.folders import list_data_entries
from tapewick.sources.lakehouse import (
    DELTA_SETTINGS,
    DeltaFolder,
    IcebergTable,
    iceberg_settings,
)
from tapewick.sources.storage import Location
from tapewick.sources.table import ParquetTable

FORMATS = ("parquet", "iceberg", "delta")

StoredTable = ParquetTable | IcebergTable | DeltaFolder


@dataclass(frozen=True)
class NamedCatalog:
    """A catalog of the tables at `<location>/<namespace>/<table>`, regardless of which session wrote them."""

    name: str
    location: str
    table_format: str = "parquet"

    @classmethod
    def parse(cls, spec: str) -> NamedCatalog:
        """Parse a catalog spec of the form NAME=FORMAT:LOCATION."""
        match = re.fullmatch(rf"(\w+)=({'|'.join(FORMATS)}):(.+)", spec)
        if not match:
            raise ValueError(
                f"expected NAME=FORMAT:LOCATION with one of the formats {FORMATS}, got {spec!r}"
            )
        return cls(match[1], match[3], match[2])

    def table_names(self, spark: SparkSession) -> list[tuple[str, str]]:
        """Return sorted (namespace, table name) pairs for all tables."""
        warehouse = Location(spark, self.location)
        if not warehouse.exists():
            raise ValueError(
                f"the catalog {self.name} has no warehouse at {self.location}"
            )
        if self.table_format == "iceberg":
            namespaces = list_namespaces(spark, self.name)
            listings = [
                spark.sql(f"SHOW TABLES IN {quote_name(f'{self.name}.{ns}')}").collect()
                for ns in namespaces
            ]
            return sorted(
                (row.namespace, row.tableName) for rows in listings for row in rows
            )
        candidates = [
            (ns, table)
            for ns in list_data_entries(warehouse)
            for table in list_data_entries(warehouse / ns)
        ]
        return sorted(parts for parts in candidates if self._has(spark, *parts))

    def open(self, spark: SparkSession, namespace: str, table: str) -> StoredTable:
        """Open an existing table without modifying it."""
        full_name = f"{self.name}.{namespace}.{table}"
        location = self._folder(spark, namespace, table).path
        if not self._has(spark, namespace, table):
            raise ValueError(f"there is no table {full_name} at {location}")
        if self.table_format == "parquet":
            return ParquetTable.open(spark, location, every_file=True)
        return (
            IcebergTable.open(spark, full_name)
            if self.table_format == "iceberg"
            else DeltaFolder(spark, location)
        )

    def _folder(self, spark: SparkSession, namespace: str, table: str) -> Location:
        return Location(spark, self.location) / namespace / table

    def _has(self, spark: SparkSession, namespace: str, table: str) -> bool:
        if self.table_format == "iceberg":
            return spark.catalog.tableExists(
                quote_name(f"{self.name}.{namespace}.{table}")
            )
        table_dir = self._folder(spark, namespace, table)
        return (
            (table_dir / "_delta_log").exists()
            if self.table_format == "delta"
            else ParquetTable.exists_at(table_dir)
        )


def open_table(
    spark: SparkSession, catalogs: Sequence[NamedCatalog], full_name: str
) -> StoredTable:
    """Open an existing table by its fully qualified name, `catalog.namespace.table`."""
    catalog_name, *parts = full_name.split(".")
    if len(parts) != 2:
        raise ValueError(f"expected catalog.namespace.table, got {full_name!r}")
    catalogs_by_name = {catalog.name: catalog for catalog in catalogs}
    if catalog_name not in catalogs_by_name:
        raise ValueError(
            f"there is no catalog called {catalog_name!r} among {sorted(catalogs_by_name)}"
        )
    return catalogs_by_name[catalog_name].open(spark, *parts)


def session_settings(
    catalogs: Sequence[NamedCatalog], extra_formats: Iterable[str] = ()
) -> dict[str, str]:
    """Return the session settings needed to access `catalogs` and path-based tables in `extra_formats`."""
    if len({catalog.name for catalog in catalogs}) < len(catalogs):
        raise ValueError("two catalogs have the same name")
    formats = {*extra_formats, *(catalog.table_format for catalog in catalogs)}
    warehouses = {
        catalog.name: catalog.location
        for catalog in catalogs
        if catalog.table_format == "iceberg"
    }
    settings_by_format = {
        "iceberg": iceberg_settings(warehouses),
        "delta": DELTA_SETTINGS,
    }
    required_settings = [
        settings
        for table_format, settings in settings_by_format.items()
        if table_format in formats
    ]
    merged = {
        key: value for settings in required_settings for key, value in settings.items()
    }
    if required_settings:
        merged["spark.sql.extensions"] = ",".join(
            settings["spark.sql.extensions"] for settings in required_settings
        )
    return merged
