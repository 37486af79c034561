"""The keyed trade log, backed by a Kafka topic or a Parquet directory holding the same records.

Both backends read and write `schemas.LOG_RECORD` rows. Offsets use the format of Spark's Kafka
source: "earliest", "latest", or JSON such as `{"trades": {"0": 120, "1": 75}}`.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tapewick import schemas
from tapewick.operators import offsets
from tapewick.sources.dataset import input_path, stream_parquet
from tapewick.sources.folders import write_options
from tapewick.sources.scratch import literal_rows
from tapewick.sources.storage import Location

EARLIEST = "earliest"
LATEST = "latest"
DEFAULT_TOPIC = "trades"

# Maps log record columns to the Kafka connector's column names.
_KAFKA_NAMES = {
    "log_key": "key",
    "log_value": "value",
    "topic": "topic",
    "log_partition": "partition",
    "log_offset": "offset",
    "log_timestamp": "timestamp",
}


@dataclass(frozen=True)
class FolderLog:
    """A log backed by a directory of Parquet files.

    Streams read files oldest first. Jobs that depend on arrival order sort within each micro-batch,
    so rows may be unordered within a batch as long as they are ordered across batches.
    """

    path: str
    topic: str = DEFAULT_TOPIC
    files_per_batch: int | None = None

    def read(
        self, spark: SparkSession, start: str = EARLIEST, end: str = LATEST
    ) -> DataFrame:
        """Read from `start` (inclusive) to `end` (exclusive). Partitions with no offsets given are read in full."""
        records_df = spark.read.schema(schemas.LOG_RECORD).parquet(self.path)
        if start != EARLIEST:
            records_df = offsets.filter_from_positions(
                records_df, _parse_positions(spark, start)
            )
        if end != LATEST:
            records_df = offsets.filter_before_positions(
                records_df, _parse_positions(spark, end), keep_others=True
            )
        return records_df

    def read_stream(
        self, spark: SparkSession, checkpoint_dir: str, start: str = EARLIEST
    ) -> DataFrame:
        """Read the log as a stream. As with Kafka, `start` only applies to the first run on a checkpoint."""
        records_df = stream_parquet(
            spark, self.path, schemas.LOG_RECORD, self.files_per_batch
        )
        start_dir = Location(spark, checkpoint_dir) / "start"
        if not (start_dir / "choice").exists():
            if start != EARLIEST:
                self._positions(spark, start).write.mode("overwrite").parquet(
                    f"{start_dir}/positions"
                )
            (start_dir / "choice").write_text(start)
        if (start_dir / "choice").read_text() == EARLIEST:
            return records_df
        return offsets.filter_from_positions(
            records_df,
            spark.read.schema(schemas.POSITION).parquet(f"{start_dir}/positions"),
        )

    def _positions(self, spark: SparkSession, offset_spec: str) -> DataFrame:
        return (
            offsets.end_positions(self.read(spark))
            if offset_spec == LATEST
            else _parse_positions(spark, offset_spec)
        )

    def write(self, records_df: DataFrame) -> None:
        """Append a batch. Use a separate directory: Spark ignores files added to a streaming sink's directory."""
        writer = records_df.select(*schemas.LOG_RECORD.names).write
        writer.options(**write_options()).mode("append").parquet(self.path)

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch exactly once."""
        writer = records_df.select(*schemas.LOG_RECORD.names).writeStream
        return writer.format("parquet").options(path=self.path, **write_options())


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires the spark-sql-kafka package on the classpath.

    Each symbol maps to one partition, so a high-volume symbol would cause task skew. `records_per_task`
    splits each partition's offset range into chunks of that size. `options` are passed to the connector.
    """

    servers: str
    topic: str = DEFAULT_TOPIC
    records_per_task: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, start: str = EARLIEST, end: str = LATEST
    ) -> DataFrame:
        """Read from `start` (inclusive) to `end` (exclusive)."""
        options = {**self.source_options(start), "endingOffsets": end}
        return from_kafka_columns(spark.read.format("kafka").options(**options).load())

    def read_stream(
        self, spark: SparkSession, checkpoint_dir: str, start: str = EARLIEST
    ) -> DataFrame:
        """Read the topic as a stream. The connector saves the initial offsets in the checkpoint."""
        return from_kafka_columns(
            spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )

    def write(self, records_df: DataFrame) -> None:
        """Publish a batch, sending each record to its `log_partition`."""
        to_kafka_columns(records_df).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def stream_writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with at-least-once delivery."""
        return (
            to_kafka_columns(records_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def source_options(self, start: str) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": start,
            "maxRecordsPerPartition": str(self.records_per_task),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options. By default, all in-sync replicas must acknowledge each record."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            **self.options,
        }


TradeLog = FolderLog | KafkaLog


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match `schemas.LOG_RECORD`."""
    return kafka_df.select(
        *[
            col(kafka_name).alias(log_name)
            for log_name, kafka_name in _KAFKA_NAMES.items()
        ]
    )


def to_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Select the key, value and partition for the Kafka sink; the broker assigns offset and timestamp."""
    producer_columns = ["log_key", "log_value", "log_partition"]
    return records_df.select(
        *[col(name).alias(_KAFKA_NAMES[name]) for name in producer_columns]
    )


def open_log(
    uri: str, batch_limit: int | None = None, require_order: bool = False
) -> TradeLog:
    """Return a `KafkaLog` for `kafka://host:port,host:port/topic`, or a `FolderLog` for any other path.

    Kafka connector options can be given as a query string, e.g. `?kafka.linger.ms=5&failOnDataLoss=false`.
    `batch_limit` caps the micro-batch size, in files for a directory and in records for Kafka. For a
    directory it cannot be combined with `require_order`, because older files may contain later records.
    """
    if not uri.startswith("kafka://"):
        if batch_limit and require_order:
            raise ValueError(
                "this job depends on the order of arrival, so a log folder takes no batch limit"
            )
        return FolderLog(uri, files_per_batch=batch_limit)
    parts = urlsplit(uri)
    limit_options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    return KafkaLog(
        parts.netloc,
        parts.path.strip("/") or DEFAULT_TOPIC,
        options=limit_options | dict(parse_qsl(parts.query)),
    )


def replay_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trade log under `data_dir` as a batch, from the earliest to the latest offset."""
    return FolderLog(input_path(data_dir, "trade_log")).read(spark, EARLIEST, LATEST)


def _parse_positions(spark: SparkSession, offsets_json: str) -> DataFrame:
    try:
        rows = [
            (topic, int(partition), int(offset))
            for topic, partition_offsets in json.loads(offsets_json).items()
            for partition, offset in partition_offsets.items()
        ]
    except (ValueError, TypeError, AttributeError) as error:
        raise ValueError(
            f'offsets must look like {{"topic": {{"0": 120}}}}, got {offsets_json!r}'
        ) from error
    if any(offset < 0 for _, _, offset in rows):
        raise ValueError(
            f"a log folder takes no negative offsets, got {offsets_json!r}"
        )
    return literal_rows(spark, rows, schemas.POSITION)
