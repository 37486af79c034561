"""The results of `plans.pairs`, in DuckDB SQL. These align by a join, which the operators avoid."""

from tapewick.plans.common_sql import (
    CALENDAR_SECOND,
    MARKET_ORDER,
    USABLE,
    WIDE_LOG,
    bucket,
)


def _max_price_sql(source: str, symbol: str) -> str:
    return f"""(
        SELECT {CALENDAR_SECOND}, symbol, max(price) AS price_max FROM {source} WHERE symbol = '{symbol}' GROUP BY ALL
    )"""


def _align_by_calendar_sql(source: str) -> str:
    return f"""
        SELECT {CALENDAR_SECOND}, l.price_max AS eth_price_max, r.price_max AS btc_price_max
        FROM {_max_price_sql(source, "ETH-USD")} l JOIN {_max_price_sql(source, "BTC-USD")} r USING ({CALENDAR_SECOND})
    """


def align_by_second_sql(source: str, label: str, symbol: str) -> str:
    """Both symbols' highest prices and trades in each second in which either traded."""
    return f"""(
        SELECT {bucket(1)} AS second_start, max(price) AS {label}_price_max, count(*) AS {label}_rows
        FROM {source} WHERE symbol = '{symbol}' AND exchange_time_ts IS NOT NULL GROUP BY ALL
    )"""


MAX_PRICE_PER_SECOND = f"SELECT * FROM {_max_price_sql('batch_trades', 'ETH-USD')}"

PAIR_PRICES = _align_by_calendar_sql("batch_trades")

PAIR_PRICES_SQL = PAIR_PRICES

REPLAY_PAIR_EXPORT = _align_by_calendar_sql(WIDE_LOG)

PAIR_PRICES_OUTER = f"""
    SELECT second_start, eth_price_max, btc_price_max,
        coalesce(eth_rows, 0) AS eth_trades, coalesce(btc_rows, 0) AS btc_trades
    FROM {align_by_second_sql("trades", "eth", "ETH-USD")} l
    FULL JOIN {align_by_second_sql("trades", "btc", "BTC-USD")} r USING (second_start)
"""

ASOF_REFERENCE_PRICE = f"""
    SELECT symbol, trade_id, exchange_time_ts, price, btc_time, btc_price, price / btc_price AS price_in_btc
    FROM (SELECT * FROM {USABLE} WHERE symbol <> 'BTC-USD') t ASOF LEFT JOIN (
        SELECT exchange_time_ts AS btc_time, last(price {MARKET_ORDER}) AS btc_price
        FROM {USABLE} WHERE symbol = 'BTC-USD' GROUP BY ALL
    ) q ON exchange_time_ts >= btc_time
"""
