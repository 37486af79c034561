"""Spark catalog helpers for creating, listing and querying tables by name."""

import posixpath
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewick.sources.folders import encode_partition_value
from tapewick.sources.storage import Location


def quote_name(name: str) -> str:
    """Quote each part of a dotted name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, for clauses that do not support bound parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_column: str | None,
    location: str | None = None,
    provider: str = "parquet",
) -> None:
    """Create a table and its namespace if they do not exist.

    Dropping a namespace deletes its directory. When `location` is given, a new namespace therefore
    uses an empty sibling directory of the table, never the table's parent directory.
    """
    namespace = name.rpartition(".")[0]
    if namespace:
        namespace_location = location and posixpath.join(
            posixpath.dirname(location), f"_{namespace}.db"
        )
        location_clause = (
            f" LOCATION {quote_literal(namespace_location)}"
            if namespace_location
            else ""
        )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}{location_clause}"
        )
    columns_ddl = ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    statement = f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns_ddl}) USING {provider}"
    if partition_column:
        statement += f" PARTITIONED BY ({quote_name(partition_column)})"
    if location:
        statement += f" LOCATION {quote_literal(location)}"
    spark.sql(statement)


def table_folder(spark: SparkSession, name: str) -> Location:
    """Look up a table's storage location in the catalog."""
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    return Location(
        spark, {row.col_name: row.data_type for row in metadata_rows}["Location"]
    )


def add_partitions(
    spark: SparkSession, name: str, column: str | None, values: Collection[Any]
) -> None:
    """Register partitions written directly to storage and refresh the table, without listing other partitions."""
    if column and values:
        literals = [
            (
                "NULL"
                if value is None
                else quote_literal(str(encode_partition_value(value)))
            )
            for value in values
        ]
        partition_specs = " ".join(
            f"PARTITION ({quote_name(column)} = {literal})" for literal in literals
        )
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {partition_specs}")
    spark.catalog.refreshTable(name)


def refresh_table(spark: SparkSession, name: str, is_partitioned: bool) -> None:
    """Sync a table's catalog metadata with storage. This lists every partition."""
    if is_partitioned:
        spark.sql(f"REPAIR TABLE {quote_name(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def list_namespaces(spark: SparkSession, catalog: str = "spark_catalog") -> list[str]:
    """Return the sorted namespace names in a catalog."""
    return sorted(
        row[0]
        for row in spark.sql(f"SHOW NAMESPACES IN {quote_name(catalog)}").collect()
    )


def run_sql(
    spark: SparkSession,
    text: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `views` as temporary views and run a SQL query, binding any `:name` parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(parameters or {}))
