"""DuckDB SQL reference queries for `plans.bars`."""

from tapewick.plans.common_sql import (
    MARKET_ORDER,
    OHLCV,
    UNSTORED,
    USABLE,
    bucket,
    candles,
)

DISTINCT_TRADE_CANDLES = f"""
    SELECT symbol, max(exchange_time_ts) AS candle_time,
        first(price {MARKET_ORDER}) AS open_price, max(price) AS high_price,
        min(price) AS low_price, last(price {MARKET_ORDER}) AS close_price,
        sum(size) AS volume, count(DISTINCT trade_id) AS trade_count
    FROM trades WHERE exchange_time_ts IS NOT NULL GROUP BY symbol, {bucket(300)}
"""

CANDLE_QUALITY_VIEW = (
    DISTINCT_TRADE_CANDLES + "ORDER BY symbol NULLS FIRST, candle_time DESC"
)

SIDE_VOLUME_BARS = f"""
    SELECT {bucket(300)} AS window_start, {bucket(300)} + INTERVAL 5 MINUTE AS window_end, symbol,
        count(*) AS trade_count,
        sum(size) FILTER (side = 'buy') AS volume_buy, sum(size) FILTER (side = 'sell') AS volume_sell,
        avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
        last(price {MARKET_ORDER}) FILTER (price IS NOT NULL) AS close_price,
        first(price {MARKET_ORDER}) FILTER (price IS NOT NULL) AS open_price
    FROM trades WHERE exchange_time_ts IS NOT NULL GROUP BY ALL
"""

DAILY_SYMBOL_SUMMARY = f"""
    SELECT *, turnover / sum(turnover) OVER (PARTITION BY day_start) AS market_share
    FROM (
        SELECT symbol, {bucket(86400)} AS day_start, {OHLCV},
            sum(price * size) AS turnover, sum(price * size) / sum(size) AS vwap,
            sum(if(side = 'buy', size, 0)) / sum(size) FILTER (side IN ('buy', 'sell')) AS buy_share
        FROM {USABLE} GROUP BY ALL
    )
"""

TICK_BARS = f"""
    SELECT symbol, (place - 1) // 100 + 1 AS bar_number,
        min(exchange_time_ts) AS first_time, max(exchange_time_ts) AS last_time, {OHLCV}
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol {MARKET_ORDER}, size) AS place FROM {USABLE})
    GROUP BY ALL
"""

LARGEST_TRADES = f"""
    SELECT symbol, {bucket(86400)} AS day_start,
        row_number() OVER (
            PARTITION BY symbol, day_start ORDER BY size DESC, exchange_time_ts, trade_id, price
        )::INT AS place,
        trade_id, exchange_time_ts, price, size, price * size AS turnover
    FROM (SELECT DISTINCT symbol, trade_id, exchange_time_ts, price, size FROM {USABLE} WHERE trade_id IS NOT NULL)
    QUALIFY place <= 10
"""

STORE_CANDLES_ALL_SIZES = " UNION ALL ".join(
    f"SELECT {bucket_seconds} AS bucket_seconds, * FROM ({candles('trades', bucket_seconds)})"
    for bucket_seconds in (30, 60, 300, 1800)
)

REFRESH_STORED_CANDLES = f"""
    SELECT symbol, {bucket(60)} AS bucket_start, max(exchange_time_ts) AS exchange_time_max, {OHLCV},
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
    FROM (SELECT *, false AS is_new FROM trades UNION ALL BY NAME SELECT *, true AS is_new FROM {UNSTORED})
    WHERE exchange_time_ts IS NOT NULL GROUP BY ALL
"""
