"""I/O for a data directory, which holds one `<name>.parquet` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.sources.storage import Location

TABLES = {
    "feed_messages": schemas.FEED_MESSAGE,
    "products": schemas.PRODUCT,
    "trade_log": schemas.LOG_RECORD,
    "saved_offsets": schemas.SAVED_OFFSET,
    "trades": schemas.NARROW_TRADE,
    "batch_trades": schemas.WIDE_TRADE,
    "table_commits": schemas.TABLE_COMMIT,
    "table_files": schemas.TABLE_FILE,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by path, using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    return stream_parquet(spark, input_path(data_dir, table_name), TABLES[table_name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    By default, a micro-batch reads all available files, since rows may be out of order across them.
    `files_per_batch` limits the files per micro-batch, oldest first, leaving the rest for later batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory at `path` with `df` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
