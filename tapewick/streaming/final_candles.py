"""Append-only candles, emitted once when final, for consumers that cannot handle updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tapewick import schemas
from tapewick.functions.text import pushdown_barrier
from tapewick.functions.times import (
    LOCAL_ZONE,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    parse_instant,
    to_local,
)
from tapewick.operators import candles, filters
from tapewick.operators.records import LOG_ADDRESS, parse_payloads
from tapewick.streaming import runner

FINAL_CANDLE = schemas.select_fields(
    candles.CANDLE_SCHEMA, *candles.CANDLE_KEY, *candles.OHLC, "volume", "trades"
)
OUT_OF_TOLERANCE_TRADE = schemas.build_schema(
    schemas.select_fields(schemas.LOG_RECORD, *LOG_ADDRESS, "log_timestamp"),
    schemas.select_fields(
        schemas.NARROW_TRADE, "symbol", "trade_id", "price", "size", "exchange_time_ts"
    ),
)


def start_final_candles(
    records: DataFrame,
    candles_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger_seconds: float | None = runner.LIVE_TRIGGER_SECONDS,
    width_seconds: int = SECONDS_PER_MINUTE,
    tolerance_seconds: int = 300,
    zone: str = LOCAL_ZONE,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append each candle once it is final, and quarantine valid trades outside the time tolerance.

    A trade is on time if its exchange time is within the tolerance of its log timestamp. This depends
    only on the record, not on batch boundaries. When the log is read in order, an on-time trade lags
    the latest one by at most twice the tolerance, so a watermark with that delay drops none of them.
    """
    event_ts = col("exchange_instant")
    trades = filters.filter_valid_trades(
        parse_payloads(
            records, ["symbol", "trade_id", "price", "size", "exchange_time"]
        )
        .withColumn(
            "exchange_instant", pushdown_barrier(parse_instant(col("exchange_time")))
        )
        .withColumn("exchange_time_ts", to_local(event_ts, zone))
    )
    on_time = (
        F.abs(unix_micros(event_ts) - unix_micros("log_timestamp"))
        <= tolerance_seconds * MICROS_PER_SECOND
    )
    final_candles = (
        candles.with_time_bucket(trades.filter(on_time), width_seconds)
        # Clamp to the Unix epoch: the watermark starts there and would drop older events as late.
        .withColumn("event_time", greatest(event_ts, timestamp_seconds(lit(0))))
        .withWatermark("event_time", f"{2 * tolerance_seconds} seconds")
        .groupBy(*candles.CANDLE_KEY, window("event_time", f"{width_seconds} seconds"))
        .agg(*candles.trade_aggregates())
        .transform(candles.with_prices)
    )

    def start_parquet_sink(
        df: DataFrame, path: str, checkpoint_name: str
    ) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", path)
        return runner.start(writer, f"{checkpoint}/{checkpoint_name}", trigger_seconds)

    return (
        start_parquet_sink(
            final_candles.select(*FINAL_CANDLE.names), candles_path, "candles"
        ),
        start_parquet_sink(
            trades.filter(~on_time).select(*OUT_OF_TOLERANCE_TRADE.names),
            quarantine_path,
            "untimely",
        ),
    )
