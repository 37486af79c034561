"""DuckDB reference queries for the final results of `plans.streams`, computed in batch over the full input."""

from tapewick.plans.common_sql import (
    COMMITTED,
    IS_USABLE,
    NARROW_COLUMNS,
    OHLCV,
    PARSED_FEED,
    PARSED_LOG,
    WIDE_LOG,
    bucket,
    candles,
    local,
    parsed_local,
)
from tapewick.plans.pairs_sql import align_by_second_sql

_USABLE_LOG = f"(SELECT * FROM {PARSED_LOG} WHERE {IS_USABLE})"
_FEED_TRADES = f"""(
    SELECT *, {parsed_local("exchange_time")} AS exchange_time_ts FROM {PARSED_FEED} WHERE message_type = 'match'
)"""

FEED_TO_CANDLES = candles(
    _FEED_TRADES, 60, "exchange_time_ts >= TIMESTAMP '2024-03-02 12:00:00'"
)

STREAM_INGEST_TRADES = f"SELECT {NARROW_COLUMNS} FROM {PARSED_LOG} WHERE NOT is_blank"

STREAM_INGEST_WIDE = f"SELECT * FROM {WIDE_LOG}"

RESUME_FROM_SAVED_OFFSETS = f"""
    SELECT topic, log_partition, {NARROW_COLUMNS}
    FROM {PARSED_LOG} r LEFT JOIN {COMMITTED} c USING (topic, log_partition)
    WHERE NOT is_blank AND (committed_offset IS NULL OR log_offset >= committed_offset)
"""

STREAM_CANDLES = candles(PARSED_LOG, 60)

STREAM_SLIDING_VWAP = f"""
    SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS trades,
        sum(price * size) / sum(size) AS vwap,
        sum(size) FILTER (side = 'buy') AS volume_buy, sum(size) FILTER (side = 'sell') AS volume_sell
    FROM (SELECT *, {bucket(60)} - to_minutes(unnest(range(5))) AS window_start FROM {_USABLE_LOG})
    GROUP BY symbol, window_start
"""

STREAM_PAIR_PRICES = f"""
    SELECT second_start, eth_price_max, btc_price_max
    FROM {align_by_second_sql(PARSED_LOG, "eth", "ETH-USD")} l
    JOIN {align_by_second_sql(PARSED_LOG, "btc", "BTC-USD")} r USING (second_start)
"""

STREAM_LATEST_PRICE = f"""
    SELECT symbol, trade_id, price, size, exchange_time_ts, count(*) OVER (PARTITION BY symbol) AS trades_seen
    FROM {_USABLE_LOG}
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY exchange_time_ts DESC, trade_id DESC NULLS LAST, price DESC, size DESC
    ) = 1
"""

STREAM_CLOSED_CANDLES = f"""
    WITH timely AS MATERIALIZED (
        SELECT * FROM {_USABLE_LOG}
        WHERE abs(epoch_us(exchange_time_ts) - epoch_us({local("log_timestamp")})) <= 300000000
    )
    SELECT symbol, {bucket(60)} AS bucket_start, {OHLCV} FROM timely
    WHERE bucket_start + INTERVAL 11 MINUTE <= (SELECT max(exchange_time_ts) FROM timely) GROUP BY ALL
"""

STREAM_DEDUPLICATE_TRADES = f"""
    SELECT symbol, trade_id, log_offset, log_timestamp, side, price, size, exchange_time_ts
    FROM {PARSED_LOG} WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_id ORDER BY log_timestamp, topic, log_partition, log_offset
    ) = 1
"""

STREAM_PRICE_JUMP_ALERTS = f"""
    SELECT topic, log_partition, log_offset, symbol, exchange_time_ts, price,
        lag(price) OVER (PARTITION BY topic, log_partition, symbol ORDER BY log_offset) AS previous_price,
        price / previous_price AS ratio
    FROM {_USABLE_LOG} QUALIFY ratio > 1.01 OR ratio < 0.99
"""
