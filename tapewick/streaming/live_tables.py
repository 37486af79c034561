"""Incrementally updated tables: candles, sliding VWAP, aligned pair prices and latest trades.

A trade can arrive a month late and must still be counted, so no watermark could evict the state of
a windowed streaming aggregation. The target table serves as the state instead: each micro-batch is
reduced to partial aggregates, which are upserted into the affected hourly partitions. The cost of a
batch depends on those partitions, not on how long the stream has been running.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.functions.times import LOCAL_ZONE, SECONDS_PER_MINUTE, seconds
from tapewick.functions.trades import BUY, SELL, side_volume, tick_struct, turnover
from tapewick.maintenance.upsert import upsert
from tapewick.operators import candles, filters, pairs
from tapewick.operators.records import prefilter_by_symbols, parse_trades, with_hour_id
from tapewick.sources.table import ParquetTable
from tapewick.streaming import runner
from tapewick.streaming.runner import LIVE_TRIGGER_SECONDS, MicroBatch

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveAggregate:
    """A time-windowed aggregate that can be computed incrementally.

    `summarize` reduces log records to one partial aggregate per key, and `merge` combines partials
    with the same key. `complete` adds derived columns, so any engine can query the table directly.
    `present` drops intermediate state needed only for merging. The last key is the time column.
    """

    schema: StructType
    keys: Sequence[str]
    summarize: Transform
    merge: Transform
    complete: Transform
    present: Transform

    def table(self, spark: SparkSession, location: str) -> ParquetTable:
        """Return the target table, partitioned by the hour of the time column."""
        return ParquetTable(
            spark, location, schemas.build_schema(self.schema, hour_id=schemas.STRING)
        )

    def start(
        self,
        records: DataFrame,
        location: str,
        checkpoint: str,
        trigger_seconds: float | None = LIVE_TRIGGER_SECONDS,
    ) -> StreamingQuery:
        """Start a stream that upserts into the table at `location`. Replayed batches are not double-counted."""
        table = self.table(records.sparkSession, location)

        def finalize(df: DataFrame) -> DataFrame:
            return with_hour_id(self.complete(df), self.keys[-1])

        def write_batch(batch: MicroBatch) -> None:
            partials = finalize(self.summarize(batch.rows))
            upsert(
                table,
                partials,
                self.keys,
                batch.commit,
                combine=lambda df: finalize(self.merge(df)),
            )

        return runner.for_each_batch(
            records.select("log_key", "log_value"),
            write_batch,
            checkpoint,
            trigger_seconds,
        )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the current aggregate results."""
        return self.present(self.table(spark, location).read().drop("hour_id"))


def live_candles(
    width_seconds: int = SECONDS_PER_MINUTE, zone: str = LOCAL_ZONE
) -> LiveAggregate:
    """Build a per-symbol candle aggregate that matches a batch computation over all trades."""

    def summarize(records: DataFrame) -> DataFrame:
        trades = parse_trades(records, "symbol", "trade_id", "price", "size", zone=zone)
        return candles.partial_candles(trades, width_seconds)

    schema = schemas.build_schema(
        candles.CANDLE_SCHEMA,
        first_trade=candles.TICK_SCHEMA,
        last_trade=candles.TICK_SCHEMA,
    )
    transforms = (
        summarize,
        candles.merge_partials,
        candles.with_prices,
        candles.finish,
    )
    return LiveAggregate(schema, candles.CANDLE_KEY, *transforms)


def live_pair_prices(pair: pairs.Pair, zone: str = LOCAL_ZONE) -> LiveAggregate:
    """Build an aggregate of two symbols' maximum prices for each second in which both traded.

    Seconds in which only one symbol traded are also stored, so a match can arrive in any later batch.
    """
    keys = ["second_start"]
    schema = schemas.build_schema(
        second_start=schemas.LOCAL_TIME,
        **{f"{label}_price_max": schemas.DOUBLE for label in pair.labels},
        **{f"{label}_trades": schemas.BIGINT for label in pair.labels},
    )

    def summarize(records: DataFrame) -> DataFrame:
        trades = parse_trades(
            prefilter_by_symbols(records, [pair.left, pair.right]),
            "symbol",
            "price",
            zone=zone,
        )
        return pairs.align_by_time(trades, pair, "outer")

    def merge(partials: DataFrame) -> DataFrame:
        return pairs.merge_pair_partials(partials, pair, keys)

    def present(df: DataFrame) -> DataFrame:
        return pairs.drop_trade_counts(
            pairs.filter_by_join_type(df, pair, "inner"), pair
        )

    return LiveAggregate(schema, keys, summarize, merge, lambda df: df, present)


def live_sliding_vwap(
    window_seconds: int = 300,
    slide_seconds: int = SECONDS_PER_MINUTE,
    zone: str = LOCAL_ZONE,
) -> LiveAggregate:
    """Build a sliding-window aggregate of each symbol's VWAP, buy volume and sell volume.

    Trades are pre-aggregated per slide interval, and only those sums are exploded into their windows.
    """
    if window_seconds % slide_seconds:
        raise ValueError(
            f"a window of {window_seconds} s is no whole number of {slide_seconds} s slides"
        )
    keys = ["symbol", "window_start"]
    metric_cols = ["volume", "turnover", "volume_buy", "volume_sell"]
    schema = schemas.build_schema(
        symbol=schemas.STRING,
        window_start=schemas.LOCAL_TIME,
        window_end=schemas.LOCAL_TIME,
        trades=schemas.BIGINT,
        vwap=schemas.DOUBLE,
        **dict.fromkeys(metric_cols, schemas.DOUBLE),
    )

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in ["trades", *metric_cols]]
        )

    def summarize(records: DataFrame) -> DataFrame:
        trades = filters.filter_valid_trades(
            parse_trades(records, "symbol", "side", "price", "size", zone=zone)
        )
        return merge(
            candles.with_time_bucket(trades, slide_seconds)
            .groupBy(*candles.CANDLE_KEY)
            .agg(
                count("*").alias("trades"),
                F.sum("size").alias("volume"),
                F.sum(turnover()).alias("turnover"),
                side_volume(BUY).alias("volume_buy"),
                side_volume(SELL).alias("volume_sell"),
            )
            .withColumn(
                "age", explode(lit(list(range(0, window_seconds, slide_seconds))))
            )
            .withColumn("window_start", col("bucket_start") - seconds(col("age")))
        )

    def complete(df: DataFrame) -> DataFrame:
        return candles.with_window_end(df, window_seconds).withColumn(
            "vwap", col("turnover") / col("volume")
        )

    return LiveAggregate(
        schema,
        keys,
        summarize,
        merge,
        complete,
        lambda df: df.drop("volume", "turnover"),
    )


LATEST_TRADE = schemas.build_schema(
    schemas.select_fields(
        schemas.NARROW_TRADE, "symbol", "trade_id", "price", "size", "exchange_time_ts"
    ),
    trades_seen=schemas.BIGINT,
)
_LATEST_SHARDS = 4


def latest_trade_table(spark: SparkSession, location: str) -> ParquetTable:
    """Return the target table for `start_latest_trades`."""
    return ParquetTable(
        spark, location, schemas.build_schema(LATEST_TRADE, shard=schemas.INT), "shard"
    )


def start_latest_trades(
    records: DataFrame,
    table: ParquetTable,
    checkpoint: str,
    trigger_seconds: float | None = LIVE_TRIGGER_SECONDS,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Upsert each symbol's trade count and latest valid trade, by event time rather than arrival order.

    The state is one row per symbol and does not grow over time, so it is kept in Spark's state store.
    """
    latest_trades = (
        filters.filter_valid_trades(
            parse_trades(records, "symbol", "trade_id", "price", "size", zone=zone)
        )
        .groupBy("symbol")
        .agg(
            F.max(tick_struct("size")).alias("latest"), count("*").alias("trades_seen")
        )
        .select(
            "symbol",
            "latest.*",
            "trades_seen",
            pmod(F.hash("symbol"), lit(_LATEST_SHARDS)).alias("shard"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        upsert(table, batch.rows, ["symbol"], batch.commit)

    return runner.for_each_batch(
        latest_trades, write_batch, checkpoint, trigger_seconds, output_mode="update"
    )
