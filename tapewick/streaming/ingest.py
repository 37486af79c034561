"""Streaming ingestion from the trade log into trade tables."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewick.functions.times import LOCAL_ZONE, utc_now
from tapewick.operators.records import to_narrow, to_wide
from tapewick.sources.folders import write_options
from tapewick.sources.lakehouse import IcebergTable
from tapewick.sources.table import ParquetTable
from tapewick.streaming import runner
from tapewick.streaming.runner import BatchReport, MicroBatch

NARROW_TRIGGER_SECONDS = 30
WIDE_TRIGGER_SECONDS = 5


def start_ingest(
    records: DataFrame,
    table: ParquetTable | IcebergTable,
    checkpoint: str,
    trigger_seconds: float | None = NARROW_TRIGGER_SECONDS,
    on_batch: Callable[[BatchReport], None] = runner.log_batch,
    zone: str = LOCAL_ZONE,
    write_lock: AbstractContextManager | None = None,
) -> StreamingQuery:
    """Append every non-blank record to an 11-column table, exactly once across restarts.

    `on_batch` runs after a batch is written and before the next starts, so it can safely modify the table.
    Other threads can do so while holding `write_lock`.
    """
    table.create()

    def write_batch(batch: MicroBatch) -> None:
        with write_lock or nullcontext():
            write_result = table.append(batch.rows, batch.commit)
            on_batch(
                BatchReport(
                    batch.id, utc_now(), write_result.row_count, write_result.partitions
                )
            )

    return runner.for_each_batch(
        to_narrow(records, zone), write_batch, checkpoint, trigger_seconds
    )


def start_wide_ingest(
    records: DataFrame,
    target_path: str,
    checkpoint: str,
    trigger_seconds: float | None = WIDE_TRIGGER_SECONDS,
    table_format: str = "parquet",
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Append every record to an 18-column table using the format's native exactly-once sink.

    The Parquet sink tracks its files in a metadata log, so nothing else may write to its directory.
    """
    wide_df = to_wide(records, zone).hint("rebalance", "hour_id")
    writer = wide_df.writeStream.format(table_format).partitionBy("hour_id")
    return runner.start(
        writer.options(path=target_path, **write_options()), checkpoint, trigger_seconds
    )
