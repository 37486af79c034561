"""Report table metadata and statistics, derived entirely from files, rows and the catalog."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    struct,
    unix_seconds,
    zeroifnull,
)

from tapewick import schemas
from tapewick.functions.times import SECONDS_PER_DAY, instant_literal
from tapewick.operators import inventory, ordered
from tapewick.sources.dataset import export_parquet
from tapewick.sources.folders import Partition
from tapewick.sources.named_catalogs import NamedCatalog, StoredTable
from tapewick.sources.scratch import literal_rows
from tapewick.sources.table import ParquetTable

TABLE_SUMMARY_SCHEMA = schemas.build_schema(
    **dict.fromkeys(("catalog_name", "namespace_name", "table_name"), schemas.STRING),
    column_count=schemas.INT,
    partition_columns=schemas.STRING,
    row_count=schemas.BIGINT,
    last_exchange_time=schemas.LOCAL_TIME,
    location=schemas.STRING,
    file_count=schemas.BIGINT,
    size_in_bytes=schemas.BIGINT,
)


def files_per_partition(
    table: ParquetTable, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return the data file count, total size and largest file size for each partition."""
    return (
        table.files(partitions)
        .groupBy(table.partition_column)
        .agg(
            count("*").alias("file_count"),
            F.sum("file_size_in_bytes").alias("size_in_bytes"),
            F.max("file_size_in_bytes").alias("largest_file_bytes"),
        )
    )


def rows_per_hour(table: ParquetTable) -> DataFrame:
    """Return the row count, distinct symbol count and volume for each hour."""
    return (
        table.read()
        .groupBy("hour_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            F.sum("size").alias("volume"),
        )
    )


def join_reports(
    join_key: str, base_report: DataFrame, *other_reports: DataFrame
) -> DataFrame:
    """Left-join the other reports to `base_report`, using null-safe equality on `join_key`."""

    def left_join(left: DataFrame, right: DataFrame) -> DataFrame:
        join_condition = col(join_key).eqNullSafe(col("_other"))
        return left.join(
            right.withColumnRenamed(join_key, "_other"), join_condition, "left"
        ).drop("_other")

    return reduce(left_join, other_reports, base_report)


def hour_report(table: ParquetTable) -> DataFrame:
    """Return row and file statistics for each hour."""
    return join_reports("hour_id", rows_per_hour(table), files_per_partition(table))


def rows_per_commit_note(table: ParquetTable) -> DataFrame:
    """Return the row count, volume and latest exchange time by hour and commit note."""
    return (
        table.read_with_lineage()
        .groupBy("hour_id", "commit_note")
        .agg(
            count("*").alias("row_count"),
            F.sum("size").alias("volume"),
            F.max("exchange_time_ts").alias("last_exchange_time"),
        )
    )


def history(table: ParquetTable) -> DataFrame:
    """Return the commits that have rows in the table, numbered from 0. Expired versions are excluded."""
    commits = (
        table.read_with_lineage()
        .groupBy(*schemas.LINEAGE.names)
        .agg(count("*").alias("row_count"))
    )
    commit_day = floor(unix_seconds("committed_at") / SECONDS_PER_DAY)
    versions = ordered.with_running_aggregates(
        commits,
        [],
        ["committed_at", "commit_id"],
        [commit_day],
        {"number": ordered.total(lit(1))},
    )
    if expiry_cutoff := table.horizon():
        is_current = col("committed_at") == commits.agg(F.max("committed_at")).scalar()
        versions = versions.filter(
            (col("committed_at") >= instant_literal(expiry_cutoff)) | is_current
        )
    return versions.select(
        (col("number") - 1).alias("table_version"),
        "committed_at",
        col("commit_operation").alias("operation"),
        "row_count",
        "commit_note",
        "commit_id",
    ).orderBy("table_version")


def detail(table: ParquetTable) -> DataFrame:
    """Return one row with the table's location, partitioning, and commit, row and file statistics."""
    row_counts = (
        table.read_with_lineage()
        .groupBy("commit_id", table.partition_column or lit("all"))
        .count()
    )
    row_stats = row_counts.toDF("commit_id", "partition", "count").agg(
        count_distinct("commit_id").alias("commits"),
        zeroifnull(F.sum("count")).alias("row_count"),
        count_distinct(struct("partition")).alias("partition_count"),
    )
    return (
        inventory.file_size_stats(table.files())
        .withColumn("content", row_stats.select(struct("*")).scalar())
        .select(
            lit(table.folder.uri().removeprefix("file:")).alias("location"),
            lit(table.partition_column or "").alias("partition_columns"),
            "content.*",
            "file_count",
            "size_in_bytes",
            "min_mb",
            "avg_mb",
            "max_mb",
        )
    )


def write_description(table: ParquetTable, output_dir: str) -> DataFrame:
    """Write the table's history to `commits` under `output_dir`, and return its `detail` summary."""
    export_parquet(history(table), f"{output_dir}/commits")
    return detail(table)


def describe_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Return catalog metadata and the non-null count for each of a table's data columns."""
    columns = [
        column
        for column in spark.catalog.listColumns(table_name)
        if column.name not in schemas.LINEAGE.names
    ]

    def describe_column(ordinal: int) -> Column:
        column = columns[ordinal - 1]
        return struct(
            lit(ordinal).alias("ordinal"),
            lit(column.name).alias("col_name"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            count(column.name).alias("filled_rows"),
        )

    column_stats = array(*map(describe_column, range(1, len(columns) + 1)))
    return (
        spark.table(table_name)
        .agg(column_stats.alias("described"))
        .select(inline("described"))
    )


def growth_since(table: StoredTable, as_of: datetime) -> DataFrame:
    """Compare each symbol's row count and latest trade time at `as_of` with its current values."""

    def aggregate_by_symbol(trades: DataFrame, suffix: str) -> DataFrame:
        return trades.groupBy("symbol").agg(
            count("*").alias(f"rows_{suffix}"),
            F.max("exchange_time_ts").alias(f"last_time_{suffix}"),
        )

    joined_df = join_reports(
        "symbol",
        aggregate_by_symbol(table.read(), "now"),
        aggregate_by_symbol(table.read_as_of(as_of), "then"),
    )
    return joined_df.select(
        "symbol",
        zeroifnull("rows_then").alias("rows_then"),
        "rows_now",
        "last_time_then",
        "last_time_now",
    )


def describe_catalogs(
    spark: SparkSession, catalogs: Sequence[NamedCatalog]
) -> DataFrame:
    """Return one `TABLE_SUMMARY_SCHEMA` row per table in the catalogs, including empty tables."""
    summaries = [
        _summary(spark, catalog, *identifier)
        for catalog in catalogs
        for identifier in catalog.table_names(spark)
    ]
    return reduce(
        lambda acc, df: acc.union(df),
        summaries,
        literal_rows(spark, [], TABLE_SUMMARY_SCHEMA),
    )


def _summary(
    spark: SparkSession, catalog: NamedCatalog, namespace: str, table_name: str
) -> DataFrame:
    table = catalog.open(spark, namespace, table_name)
    df = table.read()
    exchange_time = (
        col("exchange_time_ts")
        if "exchange_time_ts" in df.columns
        else lit(None).cast(schemas.LOCAL_TIME)
    )
    row_stats = df.agg(
        count("*").alias("row_count"), F.max(exchange_time).alias("last_exchange_time")
    )
    metadata = dict(
        catalog_name=catalog.name,
        namespace_name=namespace,
        table_name=table_name,
        column_count=len(df.columns),
    )
    return (
        row_stats.withColumns(
            {column: lit(value) for column, value in metadata.items()}
        )
        .withColumn("storage", table.storage().select(struct("*")).scalar())
        .select("*", "storage.*")
        .select(*TABLE_SUMMARY_SCHEMA.names)
    )
