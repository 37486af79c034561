"""Replicate a table to a second warehouse, either in full or incrementally by hourly partition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64, zeroifnull

from tapewick.functions.times import utc_now
from tapewick.sources.catalog import list_namespaces
from tapewick.sources.commits import Commit
from tapewick.sources.lakehouse import IcebergTable
from tapewick.sources.scratch import materialize
from tapewick.sources.table import ParquetTable
from tapewick.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def copy_table(
    source: Warehouse,
    target: Warehouse,
    table_name: str,
    partition_column: str | None = None,
) -> ParquetTable:
    """Create or replace `namespace.table` in the target warehouse with a full copy of the source table."""
    source_df = source.read(table_name)
    for warehouse in (source, target):
        logger.info("namespaces at %s: %s", warehouse.location, warehouse.namespaces())
    replica = target.table(table_name, source_df.schema, partition_column)
    if replica.folder.uri() == source.table(table_name, source_df.schema).folder.uri():
        raise ValueError(f"{table_name} cannot be replaced by a copy of itself")
    replica.replace(source_df, Commit(f"copy from {source.location}"))
    return replica


def copy_between_catalogs(
    spark: SparkSession,
    source: str,
    target: str,
    table_name: str,
    partition_column: str | None = None,
) -> IcebergTable:
    """Copy a table between Iceberg catalogs, like `copy_table`. The target is replaced atomically."""
    for catalog in (source, target):
        logger.info("namespaces in %s: %s", catalog, list_namespaces(spark, catalog))
    source_df = spark.table(f"{source}.{table_name}")
    replica = IcebergTable(
        spark, f"{target}.{table_name}", source_df.schema, partition_column
    )
    replica.replace(source_df, Commit(f"copy from {source}"))
    return replica


def compare_hours(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return the replica's row count (`rows_before`) and the sync `action` for each hour on either side.

    Hours are compared by row count and two sums of 64-bit row hashes. These checksums ignore row order
    but detect duplicates, and are aggregated map-side, so no trade rows are shuffled.
    """

    def compute_checksums(df: DataFrame, alias: str) -> DataFrame:
        # xxhash64 skips nulls; null flags prevent collisions when a value shifts to an adjacent column.
        hash_inputs = [
            expr
            for name in source_df.columns
            for expr in (col(name).isNull(), col(name))
        ]
        hash_sums = [
            F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)")).alias(
                f"sum_{seed}"
            )
            for seed in (1, 2)
        ]
        return df.groupBy("hour_id").agg(
            struct(count("*").alias("rows"), *hash_sums).alias(alias)
        )

    source_checksum = F.max("wanted")
    replica_checksum = F.max("found")
    action = (
        when(replica_checksum.isNull(), "added")
        .when(source_checksum.isNull(), "emptied")
        .when(source_checksum == replica_checksum, "skipped")
        .otherwise("replaced")
    )
    return (
        compute_checksums(source_df, "wanted")
        .unionByName(compute_checksums(replica_df, "found"), allowMissingColumns=True)
        .groupBy("hour_id")
        .agg(
            action.alias("action"),
            zeroifnull(replica_checksum["rows"]).alias("rows_before"),
        )
    )


def sync_hours(source_df: DataFrame, replica: ParquetTable) -> DataFrame:
    """Overwrite the replica's hourly partitions that differ from the source, and return the comparison.

    The source is never modified, so the next run repairs an interrupted one.
    """
    replica.finish_interrupted_rewrites()
    source_df = source_df.select(*replica.schema.names)
    comparison = materialize(compare_hours(source_df, replica.read()))
    if hours := replica.partitions_of(comparison.filter(col("action") != "skipped")):
        changes_with_lineage = Commit().stamp(
            source_df.filter(replica.is_in(hours)), "sync"
        )
        replica.create().expire_versions(utc_now())
        replica.overwrite_partitions(changes_with_lineage, hours)
    return comparison
