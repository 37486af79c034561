"""Streams whose result depends on the order of arrival: first deliveries and price jumps.

Spark hands a stateful function its rows in no order, and all rows of a busy key in one task. So
these sort within each micro-batch by aggregation and chunked scans, and remember in tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, shiftright, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tapewick import schemas
from tapewick.functions.times import LOCAL_ZONE
from tapewick.functions.trades import TRADE_IDENTITY
from tapewick.maintenance.compaction import compact_partitions
from tapewick.operators import filters, ordered
from tapewick.operators.records import LOG_ADDRESS, LOG_PARTITION, parse_trades
from tapewick.sources.commits import Commit
from tapewick.sources.scratch import cached
from tapewick.sources.table import ParquetTable
from tapewick.streaming import runner
from tapewick.streaming.runner import LIVE_TRIGGER_SECONDS, MicroBatch

FIRST_DELIVERY = schemas.build_schema(
    schemas.select_fields(schemas.NARROW_TRADE, "symbol", "trade_id"),
    schemas.select_fields(schemas.LOG_RECORD, "log_offset", "log_timestamp"),
    schemas.select_fields(
        schemas.NARROW_TRADE, "side", "price", "size", "exchange_time_ts"
    ),
)
_ARRIVAL = schemas.select_fields(
    schemas.ADDRESSED_TRADE, *LOG_ADDRESS, "symbol", "exchange_time_ts", "price"
)
PRICE_JUMP = schemas.build_schema(
    _ARRIVAL, previous_price=schemas.DOUBLE, ratio=schemas.DOUBLE
)

# Each `shelf` partition covers 2^20 consecutive trade ids for one of 16 symbol hash buckets. The id
# ranges wrap modulo 4,096, so outlier ids cannot create an unbounded number of partitions.
_SYMBOL_BUCKETS = 16
_ID_RANGE_BITS = 20
_ID_RANGES = 4096
# File count at which a `shelf` partition is compacted.
FILES_PER_SHELF = 16
_PRICE_SERIES = [*LOG_PARTITION, "symbol"]


def first_delivery_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the target table for `start_deduplication`."""
    return ParquetTable(
        spark,
        location,
        schemas.build_schema(FIRST_DELIVERY, shelf=schemas.INT),
        "shelf",
    )


def first_deliveries(trades: DataFrame) -> DataFrame:
    """Keep each trade's first record, by log timestamp and then position. Drop records with a null trade key."""
    value_cols = [
        c
        for c in FIRST_DELIVERY.names
        if c not in (*TRADE_IDENTITY, "log_timestamp", "log_offset")
    ]
    return (
        trades.dropna(subset=TRADE_IDENTITY)
        .groupBy(*TRADE_IDENTITY)
        .agg(F.min(struct("log_timestamp", *LOG_ADDRESS, *value_cols)).alias("first"))
        .select(*TRADE_IDENTITY, "first.*")
        .select(*FIRST_DELIVERY.names)
    )


def start_deduplication(
    records: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    trigger_seconds: float | None = LIVE_TRIGGER_SECONDS,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Append each trade's first delivery and drop duplicates, no matter how late they arrive.

    Each batch is anti-joined against the target table, which also makes replays idempotent. Trade ids
    mostly increase, so the lookup is pruned to the batch's partitions and id ranges. Partitions are
    compacted as the stream runs, so the cost per batch does not grow over time.
    """
    id_range = pmod(shiftright("trade_id", _ID_RANGE_BITS), lit(_ID_RANGES))
    partition_key = (
        id_range * _SYMBOL_BUCKETS + pmod(xxhash64("symbol"), lit(_SYMBOL_BUCKETS))
    ).cast("int")

    def write_batch(batch: MicroBatch) -> None:
        deduplicated_df = first_deliveries(batch.rows).withColumn(
            "shelf", partition_key
        )
        commit = Commit(id=batch.commit.id)
        table.finish_interrupted_rewrites()
        if table.is_empty():
            table.append(deduplicated_df, commit)
            return
        with cached(deduplicated_df):
            id_bounds_df = deduplicated_df.groupBy("shelf").agg(
                struct(F.min("trade_id"), F.max("trade_id"))
            )
            id_bounds = dict(id_bounds_df.collect())
            existing_df = table.read(id_bounds).filter(
                filters.covering_range_predicate("trade_id", id_bounds.values())
            )
            write_result = table.append(
                deduplicated_df.join(existing_df, TRADE_IDENTITY, "left_anti"), commit
            )
        compact_partitions(
            table, write_result.partitions, min_input_files=FILES_PER_SHELF
        )

    trades = parse_trades(
        records, "symbol", "trade_id", "side", "price", "size", zone=zone
    )
    return runner.for_each_batch(
        trades.drop("log_key", "exchange_time"),
        write_batch,
        checkpoint,
        trigger_seconds,
    )


def price_jump_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the target table for `start_price_jump_alerts`."""
    return ParquetTable(spark, location, PRICE_JUMP, "topic")


def price_jumps(
    trades: DataFrame, lowest: float = 0.99, highest: float = 1.01
) -> DataFrame:
    """Return trades whose price ratio to the previous trade, per symbol and log partition, is out of bounds."""
    chunks = ordered.number_chunks(col("log_offset"))
    previous_price = col("previous.price")
    return (
        ordered.with_previous(trades, _PRICE_SERIES, "log_offset", chunks, ["price"])
        .withColumns(
            {"previous_price": previous_price, "ratio": col("price") / previous_price}
        )
        .filter(~col("ratio").between(lowest, highest))
        .select(*PRICE_JUMP.names)
    )


def start_price_jump_alerts(
    records: DataFrame,
    alerts_table: ParquetTable,
    checkpoint: str,
    trigger_seconds: float | None = LIVE_TRIGGER_SECONDS,
    lowest: float = 0.99,
    highest: float = 1.01,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Append exactly one alert for each valid trade whose price jumps relative to the previous trade.

    The last trade of each series is stored under the checkpoint in two alternating state partitions.
    A batch reads one and writes the other, so a replayed batch starts from the same prices.
    """
    state_table = ParquetTable(
        records.sparkSession,
        f"{checkpoint}/last_trades",
        schemas.build_schema(_ARRIVAL, slot=schemas.INT),
        "slot",
    )
    last_trade_aggs = [
        max_by(name, "log_offset").alias(name)
        for name in _ARRIVAL.names
        if name not in _PRICE_SERIES
    ]

    def write_batch(batch: MicroBatch) -> None:
        slot = batch.id % 2
        previous_state_df = state_table.read([1 - slot]).drop("slot")
        with cached(batch.rows):
            combined_df = batch.rows.unionByName(previous_state_df)
            alerts_table.append(price_jumps(combined_df, lowest, highest), batch.commit)
            last_trades = (
                combined_df.groupBy(*_PRICE_SERIES)
                .agg(*last_trade_aggs)
                .withColumn("slot", lit(slot))
            )
            state_table.overwrite_partitions(
                batch.commit.stamp(last_trades, "replace"), [slot]
            )

    trades = filters.filter_valid_trades(
        parse_trades(records, "symbol", "price", "size", zone=zone)
    )
    return runner.for_each_batch(
        trades.select(*_ARRIVAL.names), write_batch, checkpoint, trigger_seconds
    )
