"""Align the per-second maximum prices of two symbols.

The alignment is logically a join of two aggregations, but is implemented as one conditional aggregation:
one scan and one shuffle instead of two of each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from tapewick.operators import filters
from tapewick.operators.candles import with_time_bucket

# Per-second grouping key for the 18-column table. It has no month, so different months are grouped together.
CALENDAR_SECOND = [
    "exchange_day",
    "exchange_hour",
    "exchange_minute",
    "exchange_second",
]


def base_asset(symbol: str) -> str:
    """Return a symbol's base asset in lowercase, e.g. "eth" for "ETH-USD"."""
    return symbol.partition("-")[0].lower()


@dataclass(frozen=True)
class Pair:
    """Two distinct symbols. Result columns are named after their base assets."""

    left: str
    right: str

    def __post_init__(self) -> None:
        if self.left == self.right:
            raise ValueError(
                f"a pair needs two different symbols, got {self.left!r} twice"
            )

    @property
    def labels(self) -> dict[str, str]:
        """Map column prefixes to symbols. Use "left" and "right" unless the base assets are distinct, valid identifiers."""
        prefixes = [base_asset(self.left), base_asset(self.right)]
        if prefixes[0] == prefixes[1] or not all(
            prefix.isidentifier() for prefix in prefixes
        ):
            prefixes = ["left", "right"]
        return dict(zip(prefixes, (self.left, self.right), strict=True))


def max_price_per_second(
    trades: DataFrame, symbol: str, time_columns: Sequence[str] = CALENDAR_SECOND
) -> DataFrame:
    """Return one symbol's maximum price, grouped by `time_columns`."""
    return (
        filters.filter_by_symbol(trades, symbol)
        .groupBy(*time_columns, "symbol")
        .agg(F.max("price").alias("price_max"))
    )


def pivot_pair_prices(trades: DataFrame, pair: Pair, keys: Sequence[str]) -> DataFrame:
    """Pivot each symbol's maximum price and trade count into columns, for keys where either symbol traded."""
    symbol_filters = {
        label: col("symbol") == symbol for label, symbol in pair.labels.items()
    }
    return (
        trades.filter(col("symbol").isin(pair.left, pair.right))
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(condition, col("price"))).alias(f"{label}_price_max")
                for label, condition in symbol_filters.items()
            ],
            *[
                count_if(condition).alias(f"{label}_trades")
                for label, condition in symbol_filters.items()
            ],
        )
    )


def merge_pair_partials(
    partials: DataFrame, pair: Pair, keys: Sequence[str]
) -> DataFrame:
    """Merge partial results of `pivot_pair_prices` computed from disjoint sets of trades."""
    return partials.groupBy(*keys).agg(
        *[
            F.max(f"{label}_price_max").alias(f"{label}_price_max")
            for label in pair.labels
        ],
        *[F.sum(f"{label}_trades").alias(f"{label}_trades") for label in pair.labels],
    )


def filter_by_join_type(pivoted: DataFrame, pair: Pair, how: str) -> DataFrame:
    """Return the rows that an inner, left, right or outer join of the two symbols would keep."""
    has_left, has_right = (col(f"{label}_trades") > 0 for label in pair.labels)
    join_filters = {
        "inner": has_left & has_right,
        "left": has_left,
        "right": has_right,
        "outer": lit(True),
    }
    if how not in join_filters:
        raise ValueError(f"how must be one of {sorted(join_filters)}, got {how!r}")
    return pivoted.filter(join_filters[how])


def drop_trade_counts(pivoted: DataFrame, pair: Pair) -> DataFrame:
    """Drop both symbols' trade count columns."""
    return pivoted.drop(*[f"{label}_trades" for label in pair.labels])


def align_by_time(
    trades: DataFrame, pair: Pair, how: str = "inner", width_seconds: int = 1
) -> DataFrame:
    """Align the pair's prices on the full timestamp, bucketed as `second_start`."""
    pivoted = pivot_pair_prices(
        with_time_bucket(trades, width_seconds, "second_start"), pair, ["second_start"]
    )
    return filter_by_join_type(pivoted, pair, how)


def align_by_calendar(
    wide_trades: DataFrame, pair: Pair, how: str = "inner"
) -> DataFrame:
    """Align the pair's prices on day of the month, hour, minute and second."""
    return drop_trade_counts(
        filter_by_join_type(
            pivot_pair_prices(wide_trades, pair, CALENDAR_SECOND), pair, how
        ),
        pair,
    )


def sort_for_display(aligned: DataFrame) -> DataFrame:
    """Sort by day ascending, then by time of day descending."""
    day, *time_of_day = CALENDAR_SECOND
    return aligned.orderBy(day, *map(desc, time_of_day))
