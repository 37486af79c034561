"""DuckDB SQL reference queries for `plans.dashboard`."""

from tapewick.plans.common_sql import CLOCK, MARKET_ORDER, USABLE, candles


def _lookback_filter(hours: int) -> str:
    return f"exchange_time_ts >= {CLOCK} - INTERVAL {hours} HOUR"


DASHBOARD_CANDLES = candles(
    "trades", 60, f"symbol = 'BTC-USD' AND {_lookback_filter(6)}"
)

ALL_SYMBOL_CANDLES = candles("trades", 30, _lookback_filter(6))

LATEST_CANDLES = (
    candles("trades", 300, f"symbol = 'ETH-USD' AND {_lookback_filter(48)}")
    + "ORDER BY bucket_start DESC LIMIT 100"
)

_HALF_HOUR_CANDLES = candles(
    "trades", 1800, f"symbol = 'BTC-USD' AND {_lookback_filter(48)}"
)
CHART_SERIES = (
    f"SELECT bucket_start, open, high, low, close FROM ({_HALF_HOUR_CANDLES})"
)

ACTIVE_SYMBOLS = f"SELECT DISTINCT symbol FROM trades WHERE symbol IS NOT NULL AND {_lookback_filter(6)}"

GAP_FILLED_CANDLES = f"""
    WITH traded AS ({candles(USABLE, 60)}),
    grid AS (
        SELECT product_id AS symbol, unnest(range({CLOCK} - INTERVAL 6 HOUR, {CLOCK}, INTERVAL 1 MINUTE)) AS minute
        FROM products
    ), matched AS (
        SELECT g.symbol, g.minute, c.* EXCLUDE (symbol), c.bucket_start IS DISTINCT FROM g.minute AS is_filled
        FROM grid g ASOF LEFT JOIN traded c ON g.symbol = c.symbol AND g.minute >= c.bucket_start
    )
    SELECT symbol, minute AS bucket_start,
        if(is_filled, close, open) AS open, if(is_filled, close, high) AS high, if(is_filled, close, low) AS low,
        close, if(is_filled, 0, volume) AS volume, if(is_filled, 0, trades) AS trades, is_filled
    FROM matched
"""

TICKER_24H = f"""
    SELECT product_id AS symbol, last(price {MARKET_ORDER}) AS last_price, max(exchange_time_ts) AS last_time,
        last(price {MARKET_ORDER}) FILTER (NOT is_recent) AS price_24h_ago,
        last_price / price_24h_ago AS change_ratio,
        max(price) FILTER (is_recent) AS high, min(price) FILTER (is_recent) AS low,
        coalesce(sum(size) FILTER (is_recent), 0) AS volume, count(*) FILTER (is_recent) AS trades
    FROM products LEFT JOIN (
        SELECT *, exchange_time_ts > {CLOCK} - INTERVAL 24 HOUR AS is_recent
        FROM {USABLE} WHERE exchange_time_ts <= {CLOCK}
    ) u ON u.symbol = product_id
    GROUP BY product_id
"""
