"""Intermediate results, kept where they outlive an executor: under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewick.sources.folders import write_options
from tapewick.sources.storage import Location


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapewick-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet directory, deleted on application exit, and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    temp_dir = Location(spark, new_folder(spark, "intermediate"))
    rows.write.options(**write_options()).parquet(temp_dir.path)
    temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
    return spark.read.schema(rows.schema).parquet(temp_dir.path)


def with_size_stats(lookup_df: DataFrame) -> DataFrame:
    """Materialize the small side of a join if its estimated size exceeds the broadcast threshold.

    The optimizer estimates an aggregate to be as large as its input, so it shuffles the large side
    before runtime statistics are available. A materialized aggregate has a known size: Spark
    broadcasts it if it is under the threshold, and otherwise uses a shuffle join with adaptive skew handling.
    """
    broadcast_threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        lookup_df
        if int(str(estimated_bytes)) <= broadcast_threshold
        else materialize(lookup_df)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so it has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
