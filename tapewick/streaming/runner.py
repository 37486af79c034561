"""Helpers for starting streaming queries and assigning micro-batch commit ids for idempotent writes."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewick.sources.commits import Commit
from tapewick.sources.storage import Location

logger = logging.getLogger(__name__)

# Sentinel trigger interval for `availableNow`: process all available data, then stop.
UNTIL_CAUGHT_UP = None
# Default trigger interval for previews and streams that maintain derived tables.
LIVE_TRIGGER_SECONDS = 5


@dataclass(frozen=True)
class MicroBatch:
    """The rows of a single trigger and the commit to use when writing them."""

    id: int
    rows: DataFrame
    commit: Commit


@dataclass(frozen=True)
class BatchReport:
    """A micro-batch's completion time, written row count and affected hourly partitions."""

    batch_id: int
    completed_at: datetime
    row_count: int
    hours: frozenset[str | None]


def log_batch(report: BatchReport) -> None:
    """Log a micro-batch's id, row count and completion time."""
    logger.info(
        "batch %d stored %d rows at %s",
        report.batch_id,
        report.row_count,
        report.completed_at.isoformat(),
    )


def parse_trigger(text: str) -> float | None:
    """Parse a trigger interval in seconds, returning `UNTIL_CAUGHT_UP` for "once"."""
    return UNTIL_CAUGHT_UP if text == "once" else float(text)


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a checkpointed query with a processing-time trigger, or `availableNow` for `UNTIL_CAUGHT_UP`."""
    if trigger_seconds is UNTIL_CAUGHT_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its commit.

    The commit id combines the checkpoint's query id with the batch id, so it is stable across replays
    and unique across streams. Only the first batch after a restart can be a retry.
    """
    metadata_file = Location(stream.sparkSession, checkpoint) / "metadata"
    may_be_retry = metadata_file.exists()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        query_id = json.loads(metadata_file.read_text())["id"]
        handler(
            MicroBatch(
                batch_id,
                batch_df,
                Commit(id=f"{query_id}/{batch_id}", is_retry=may_be_retry),
            )
        )
        may_be_retry = False

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        trigger_seconds,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
