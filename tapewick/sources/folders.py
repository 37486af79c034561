"""Helpers for Hive-style partition directories and Parquet write options."""

import re
import secrets
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tapewick.sources.storage import Location

Partition = str | int | None

# Spark's partition directory naming: the placeholder for null, and the characters it escapes.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
# Spark would write empty strings to the null partition, so they get a separate placeholder.
_EMPTY_PARTITION = "__EMPTY_PARTITION__"
# Values in these columns are nearly all unique, so dictionary encoding would be wasted work.
_HIGH_CARDINALITY_COLUMNS = "log_value log_offset trade_id exchange_time ingest_time exchange_time_ts ingest_time_ts".split()


def write_options() -> dict[str, str]:
    """Return the options for a single Parquet write.

    Hadoop commits everything in the pending directory for the job's attempt ID, which defaults to 0.
    A random attempt ID prevents a write from committing files left behind by a killed job.
    """
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    }
    return options | {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def list_data_entries(directory: Location) -> Iterator[str]:
    """Iterate over a directory's entry names, skipping those Spark treats as hidden or metadata."""
    return (name for name in directory.child_names() if not name.startswith(("_", ".")))


def encode_partition_value(value: Partition) -> Partition:
    """Replace an empty string with the placeholder used in partition paths and the catalog."""
    return _EMPTY_PARTITION if value == "" else value


def partition_folder(table_dir: Location, column: str, value: Partition) -> Location:
    """Return the directory for the given partition value."""
    if value is None:
        return table_dir / f"{column}={_NULL_PARTITION}"
    return (
        table_dir
        / f"{column}={_ESCAPED.sub(lambda match: f'%{ord(match[0]):02X}', str(encode_partition_value(value)))}"
    )


def partition_values(table_dir: Location) -> list[str | None]:
    """Parse a table's partition directory names into string values, with None for the null partition."""
    values = [
        name.partition("=")[2] for name in list_data_entries(table_dir) if "=" in name
    ]
    return [
        {_NULL_PARTITION: None, _EMPTY_PARTITION: ""}.get(value, unquote(value))
        for value in values
    ]


def encode_partition_column(df: DataFrame, column: str | None) -> DataFrame:
    """Encode empty strings in `column` for a partitioned write, matching `encode_partition_value`."""
    is_string = (column, "string") in df.dtypes
    return (
        df.withColumn(column, _replace_value(column, "", _EMPTY_PARTITION))
        if is_string
        else df
    )


def decode_partition_column(
    df: DataFrame, table_dir: Location, column: str | None
) -> DataFrame:
    """Reverse `encode_partition_column` on rows read from a table."""
    has_empty_partition = column and partition_folder(table_dir, column, "").exists()
    return (
        df.withColumn(column, _replace_value(column, _EMPTY_PARTITION, ""))
        if has_empty_partition
        else df
    )


def summarize_storage(
    files_df: DataFrame, table_dir: Location, partition_columns: Sequence[str]
) -> DataFrame:
    """Return one row with a table's location, partition columns, file count and total size."""
    return files_df.agg(
        lit(table_dir.uri().removeprefix("file:")).alias("location"),
        lit(",".join(partition_columns) or None)
        .cast("string")
        .alias("partition_columns"),
        count("*").alias("file_count"),
        zeroifnull(F.sum("file_size_in_bytes")).alias("size_in_bytes"),
    )


def _replace_value(column: str, old: str, new: str) -> Column:
    return when(col(column) == old, new).otherwise(col(column))
