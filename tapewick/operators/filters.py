"""Row filters for trade tables. Each compares a plain column with a literal to allow predicate pushdown."""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tapewick.functions.times import hour_id_at, local_literal, wall_clock
from tapewick.functions.trades import is_valid_trade

# Maximum number of symbols and ranges to push down to a scan as literals.
_MAX_PUSHDOWN_SYMBOLS = 1000
_MAX_PUSHDOWN_RANGES = 32


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a timestamp, and a finite, positive price and size."""
    return trades.filter(is_valid_trade())


def filter_by_symbol(trades: DataFrame, symbol: str | None) -> DataFrame:
    """Keep trades that match `symbol` exactly, or all trades if it is None."""
    return trades if symbol is None else trades.filter(col("symbol") == symbol)


def filter_by_symbols(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep trades whose symbol is in `symbols`. Short lists are pushed down; long lists use a semi join."""
    symbol_list = [row.symbol for row in symbols.take(_MAX_PUSHDOWN_SYMBOLS + 1)]
    if len(symbol_list) > _MAX_PUSHDOWN_SYMBOLS:
        return trades.join(symbols, "symbol", "left_semi")
    return trades.filter(col("symbol").isin(symbol_list))


def covering_range_predicate(
    column: str, ranges: Iterable[tuple], to_literal: Callable[..., Column] = lit
) -> Column:
    """Build a predicate that covers all the inclusive ranges.

    The closest ranges are merged to limit its size, so it may also match values in the smallest gaps.
    """
    sorted_ranges = sorted(ranges)
    if not sorted_ranges:
        return lit(False)
    lows = [low for low, _ in sorted_ranges]
    highs = list(accumulate((high for _, high in sorted_ranges), max))
    split_indices = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
        : _MAX_PUSHDOWN_RANGES - 1
    ]
    groups = pairwise([0, *sorted(split_indices), len(lows)])
    predicates = [
        col(column).between(to_literal(lows[start]), to_literal(highs[end - 1]))
        for start, end in groups
    ]
    return reduce(lambda acc, predicate: acc | predicate, predicates)


def first_hour_of_lookback(hours: float, clock: datetime | None = None) -> str:
    """Return the earliest exchange-hour partition in the lookback window from `clock` (local time)."""
    return hour_id_at((clock or wall_clock()) - timedelta(hours=hours))


def filter_by_lookback(
    trades: DataFrame,
    hours: float,
    clock: datetime | None = None,
    prune_hours: bool = False,
) -> DataFrame:
    """Keep trades from `hours` before `clock` (local time) onward, with no upper bound.

    `prune_hours` enables partition pruning. It is only correct when `hour_id` is known
    to be the exchange hour, as in tables written by the ingest service.
    """
    cutoff = (clock or wall_clock()) - timedelta(hours=hours)
    if prune_hours:
        trades = trades.filter(col("hour_id") >= hour_id_at(cutoff))
    return trades.filter(col("exchange_time_ts") >= local_literal(cutoff))


def filter_by_day_of_month(wide_trades: DataFrame, day: int) -> DataFrame:
    """Keep trades on the given day of the month, across all months."""
    return wide_trades.filter(col("exchange_day") == day)


def hour_is_before(hour: str) -> Column:
    """Build a predicate matching partitions older than `hour`. The null partition never matches."""
    return col("hour_id").isNotNull() & (col("hour_id") < hour)


def filter_closed_hours(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Keep rows in partitions before the hour containing `clock` (local time)."""
    return df.filter(hour_is_before(hour_id_at(clock or wall_clock())))
