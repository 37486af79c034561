"""Publish captured feed messages to the trade log as keyed records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewick.operators import feed
from tapewick.sources.log import TradeLog
from tapewick.streaming import runner

PUBLISH_TRIGGER_SECONDS = 1


def start_publisher(
    messages: DataFrame,
    products: DataFrame,
    log: TradeLog,
    exchange: str,
    checkpoint: str,
    trigger_seconds: float | None = PUBLISH_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Publish each trade message to its product's partition, tagged with the exchange name."""
    records = feed.to_records(messages, products, exchange, log.topic)
    return runner.start(log.stream_writer(records), checkpoint, trigger_seconds)
