"""DuckDB reference queries for `plans.indicators`. Recursive CTEs process each series one candle at a time."""

from tapewick.plans.common_sql import USABLE, bucket, candles

_NUMBERED_CANDLES_CTE = f"""
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER w AS n, close - lag(close) OVER w AS change
        FROM ({candles(USABLE, 300)}) WINDOW w AS (PARTITION BY symbol ORDER BY bucket_start)
    )
"""


def _returns_cte(interval_seconds: int) -> str:
    return f"""
        closes AS ({candles(USABLE, interval_seconds)}),
        changes AS (
            SELECT b.symbol, b.bucket_start, ln(b.close / a.close) AS change
            FROM closes a JOIN closes b
                ON a.symbol = b.symbol AND a.bucket_start + INTERVAL {interval_seconds} SECOND = b.bucket_start
        )
    """


_CORRELATIONS_CTE = f"""
    {_returns_cte(3600)},
    correlations AS (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
            if(min(a.change) < max(a.change) AND min(b.change) < max(b.change), corr(a.change, b.change), NULL)
                AS correlation
        FROM changes a JOIN changes b ON a.bucket_start = b.bucket_start AND a.symbol < b.symbol GROUP BY 1, 2
    )
"""

CANDLE_EMA = f"""
    WITH RECURSIVE {_NUMBERED_CANDLES_CTE}, walk AS (
        SELECT symbol, bucket_start, close, close AS ema_12, close AS ema_26, n FROM numbered WHERE n = 1
        UNION ALL
        SELECT c.symbol, c.bucket_start, c.close,
            (2 * c.close + 11 * ema_12) / 13, (2 * c.close + 25 * ema_26) / 27, c.n
        FROM walk JOIN numbered c ON c.symbol = walk.symbol AND c.n = walk.n + 1
    )
    SELECT * EXCLUDE (n) FROM walk
"""

CANDLE_RSI = f"""
    WITH RECURSIVE {_NUMBERED_CANDLES_CTE}, walk AS (
        SELECT symbol, max(n) AS n, avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss
        FROM numbered WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT c.symbol, c.n, (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
        FROM walk JOIN numbered c ON c.symbol = walk.symbol AND c.n = walk.n + 1
    )
    SELECT symbol, bucket_start, close, 100 * gain / nullif(gain + loss, 0) AS rsi
    FROM numbered LEFT JOIN walk USING (symbol, n)
"""

MOVING_PRICE_BANDS = f"""
    WITH {_NUMBERED_CANDLES_CTE}
    SELECT symbol, bucket_start, close, if(n >= 20, avg(close) OVER span, NULL) AS sma_20,
        if(n >= 20, max(high) OVER span, NULL) AS upper_band, if(n >= 20, min(low) OVER span, NULL) AS lower_band
    FROM numbered WINDOW span AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
"""

RUNNING_VWAP = f"""
    SELECT DISTINCT ON (symbol, exchange_time_ts) symbol, exchange_time_ts, count(*) OVER today AS day_trades,
        sum(size) OVER today AS day_volume, sum(price * size) OVER today / sum(size) OVER today AS vwap
    FROM {USABLE} WINDOW today AS (PARTITION BY symbol, {bucket(86400)} ORDER BY exchange_time_ts)
"""

REALIZED_VOLATILITY = f"""
    WITH {_returns_cte(60)}
    SELECT symbol, {bucket(3600, "bucket_start")} AS hour_start,
        count(*) AS return_count, sqrt(sum(change * change)) AS volatility
    FROM changes GROUP BY ALL
"""

SYMBOL_BETAS = f"""
    WITH {_returns_cte(3600)}, fits AS (
        SELECT own.symbol, count(*) AS hours, count(*) >= 3 AND min(btc.change) < max(btc.change) AS can_fit,
            regr_intercept(own.change, btc.change) AS intercept, regr_slope(own.change, btc.change) AS slope
        FROM changes own JOIN changes btc ON own.bucket_start = btc.bucket_start AND btc.symbol = 'BTC-USD'
        GROUP BY 1
    )
    SELECT symbol, coalesce(hours, 0) AS shared_hours,
        if(can_fit, intercept, NULL) AS alpha, if(can_fit, slope, NULL) AS beta
    FROM (SELECT DISTINCT symbol FROM closes WHERE symbol <> 'BTC-USD') LEFT JOIN fits USING (symbol)
"""

RETURN_CORRELATIONS = (
    f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations WHERE shared_hours >= 3"
)

CORRELATED_SYMBOL_GROUPS = f"""
    WITH RECURSIVE {_CORRELATIONS_CTE}, links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
        FROM correlations WHERE shared_hours >= 10 AND correlation >= 0.7
    ), reach AS (
        SELECT symbol, symbol AS member FROM closes
        UNION
        SELECT symbol, there FROM reach JOIN links ON member = here
    )
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
"""

CROSSOVER_BACKTEST = f"""
    WITH RECURSIVE {_NUMBERED_CANDLES_CTE}, walk AS (
        SELECT symbol, n, open, close, close AS fast, close AS slow, false AS holds, false AS switch,
            1::DOUBLE AS equity
        FROM numbered WHERE n = 1
        UNION ALL
        SELECT c.symbol, c.n, c.open, c.close, (2 * c.close + 11 * fast) / 13, (2 * c.close + 25 * slow) / 27,
            fast > 1.000001 * slow AS buys, buys != holds,
            equity * if(holds, c.open / walk.close, 1) * if(buys != holds, 0.999, 1) * if(buys, c.close / c.open, 1)
        FROM walk JOIN numbered c ON c.symbol = walk.symbol AND c.n = walk.n + 1
    )
    SELECT symbol, count(*) AS candles, count(*) FILTER (switch) AS switches, arg_max(equity, n) AS final_equity,
        arg_max(close, n) / arg_min(open, n) AS hold_ratio, min(equity / peak) AS worst_ratio
    FROM (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY n) AS peak FROM walk) GROUP BY symbol
"""
