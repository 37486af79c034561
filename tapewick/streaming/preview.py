"""Streaming jobs that print the first rows of each micro-batch, for inspecting incoming data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tapewick import schemas
from tapewick.functions.times import LOCAL_ZONE
from tapewick.operators.records import decode, to_wide
from tapewick.sources.scratch import cached
from tapewick.sources.table import ParquetTable
from tapewick.streaming import runner
from tapewick.streaming.runner import LIVE_TRIGGER_SECONDS, MicroBatch

PREVIEWED_TRADE = schemas.build_schema(
    schemas.build_schema(batch_id=schemas.BIGINT, batch_rows=schemas.BIGINT),
    schemas.WIDE_TRADE,
)


def start_preview(
    records: DataFrame,
    checkpoint: str,
    trigger_seconds: float | None = LIVE_TRIGGER_SECONDS,
    num_rows: int = 20,
    output_table: ParquetTable | None = None,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Print each micro-batch's first parsed rows untruncated, and append them to `output_table` if given."""

    def show_batch(batch: MicroBatch) -> None:
        metadata = {"batch_id": batch.id, "batch_rows": batch.rows.count()}
        sample_df = to_wide(batch.rows.limit(num_rows), zone)
        with cached(
            sample_df.select(
                *[lit(v).cast("bigint").alias(k) for k, v in metadata.items()], "*"
            )
        ) as df:
            df.show(num_rows, truncate=False)
            if output_table:
                output_table.append(df, batch.commit)

    return runner.for_each_batch(records, show_batch, checkpoint, trigger_seconds)


def start_raw_preview(
    records: DataFrame,
    checkpoint: str,
    trigger_seconds: float | None = LIVE_TRIGGER_SECONDS,
    num_rows: int = 20,
) -> StreamingQuery:
    """Print the first records of each micro-batch as unparsed text, with their log positions."""
    writer = (
        decode(records)
        .writeStream.format("console")
        .options(numRows=num_rows, truncate=False)
    )
    return runner.start(writer, checkpoint, trigger_seconds)
