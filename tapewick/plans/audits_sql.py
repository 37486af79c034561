"""DuckDB SQL reference queries for `plans.audits`."""

from tapewick.plans.common_sql import (
    LATEST_FIRST,
    USABLE,
    bucket,
    hour_id,
    parsed_local,
)

DELAYS = f"""(
    SELECT symbol, exchange_time_ts, epoch_us({parsed_local("ingest_time")}) - epoch_us(exchange_time_ts) AS delay
    FROM trades WHERE delay IS NOT NULL
)"""

TRADES_PER_MINUTE = """
    SELECT exchange_minute, exchange_hour, count(DISTINCT trade_id) AS trade_cnt,
        count(DISTINCT (symbol, trade_id)) FILTER (symbol IS NOT NULL AND trade_id IS NOT NULL) AS symbol_trade_cnt
    FROM batch_trades WHERE exchange_day = 29 GROUP BY ALL
"""

TRADE_QUALITY_REPORT = f"""
    SELECT symbol, coalesce(symbol IN (SELECT product_id FROM products), false) AS is_listed,
        count(*) AS row_count, count(*) - count(trade_id) AS no_trade_id,
        count(*) - count(*) FILTER (isfinite(price) AND price > 0) AS bad_price,
        count(*) - count(*) FILTER (isfinite(size) AND size > 0) AS bad_size,
        count(*) - count(*) FILTER (side IN ('buy', 'sell')) AS bad_side,
        count(*) - count(exchange_time_ts) AS no_time,
        count(*) FILTER (hour_id IS DISTINCT FROM {hour_id("exchange_time_ts")}) AS wrong_hour,
        count(trade_id) - count(DISTINCT trade_id) AS repeated,
        count(DISTINCT trade_id) FILTER (prices > 1) AS conflicting_ids
    FROM (SELECT *, count(DISTINCT price) OVER (PARTITION BY symbol, trade_id) AS prices FROM trades)
    GROUP BY symbol
"""

TRADE_ID_GAPS = """
    SELECT symbol, lag(trade_id) OVER w + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
        trade_id - lag(trade_id) OVER w - 1 AS missing,
        lag(max(exchange_time_ts)) OVER w AS time_before, min(exchange_time_ts) AS time_after
    FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY symbol, trade_id
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing > 0
"""

DEDUPLICATE_TRADES = f"""
    SELECT *, count(*) OVER (PARTITION BY symbol, trade_id) AS copies
    FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id {LATEST_FIRST}) = 1
    UNION ALL
    SELECT *, 1 FROM trades WHERE symbol IS NULL OR trade_id IS NULL
"""

PRICE_SPIKES = f"""
    SELECT symbol, trade_id, exchange_time_ts, price,
        quantile_disc(price, 0.5) OVER (PARTITION BY symbol, {bucket(1800)}) AS median_price,
        price / median_price AS ratio
    FROM {USABLE} QUALIFY ratio > 1.1 OR ratio < 0.9
"""

MARKET_SILENCES = """
    SELECT lag(moment) OVER (ORDER BY moment) AS silent_from, moment AS silent_until,
        epoch_us(silent_until) - epoch_us(silent_from) AS silent_micros
    FROM (SELECT DISTINCT exchange_time_ts AS moment FROM trades WHERE exchange_time_ts IS NOT NULL)
    QUALIFY silent_micros > 60000000
"""

INGEST_DELAY_REPORT = f"""
    SELECT hour_start, count(*) AS trades,
        min(delay) FILTER (100 * place >= 50 * rows) AS p50_micros,
        min(delay) FILTER (100 * place >= 95 * rows) AS p95_micros,
        min(delay) FILTER (100 * place >= 99 * rows) AS p99_micros,
        max(delay) AS max_micros,
        count(*) FILTER (delay > 15000000) AS over_goal, count(*) FILTER (delay < 0) AS negative
    FROM (
        SELECT {bucket(3600)} AS hour_start, delay, count(*) OVER (PARTITION BY hour_start) AS rows,
            row_number() OVER (PARTITION BY hour_start ORDER BY delay) AS place
        FROM {DELAYS}
    )
    GROUP BY hour_start
"""
