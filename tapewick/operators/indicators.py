"""Technical indicators, computed without loading a symbol's full history into a single task."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tapewick.functions.times import SECONDS_PER_DAY, slot_number
from tapewick.functions.trades import clamp, turnover
from tapewick.operators import candles, filters, ordered
from tapewick.operators.candles import CANDLE_KEY
from tapewick.sources.scratch import materialize

# Candles per block. Weights within a block span decay^BLOCK_SIZE, which must fit in a double.
BLOCK_SIZE = 256
# The ratio of the largest double to the smallest positive double is below 2^2098.
_DOUBLE_RANGE_BITS = 2098
# Impulses with magnitude above 1 are divided by this and summed separately, so weighting cannot overflow.
_LARGE_UNIT = 2.0**512


@dataclass(frozen=True)
class Recurrence:
    """The linear recurrence y[n] = decay * y[n - 1] + impulse[n], with initial value 0."""

    decay: float
    impulse: Column


def numbered_candles(trades: DataFrame, width_seconds: int, *columns: str) -> DataFrame:
    """Build candles from valid trades, with `columns` and a consecutive zero-based `number` per symbol.

    The candles are materialized so that multiple passes over them scan the trades only once.
    """
    candles_df = materialize(
        candles.candles(filters.filter_valid_trades(trades), width_seconds).select(
            *CANDLE_KEY, *columns
        )
    )
    day = slot_number(col("bucket_start"), SECONDS_PER_DAY)
    running_count = {"number": ordered.total(lit(1))}
    return ordered.with_running_aggregates(
        candles_df, ["symbol"], ["bucket_start"], [day], running_count, inclusive=False
    )


def solve_recurrences(
    numbered_df: DataFrame,
    recurrences: Mapping[str, Recurrence],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a column for each recurrence, evaluated per symbol in `number` order.

    The recurrence is linear, so each block can be solved from 0 and then corrected by adding its
    decayed initial value. Only one value per block is carried forward, and the lookback is limited
    to the number of blocks it takes the largest double to decay below the smallest.
    """
    block_offset = col("number") % block_size
    blocked_df = numbered_df.withColumn("block", floor(col("number") / block_size))

    def compute_decayed_sum(
        recurrence: Recurrence, sum_fn: Callable[[Column], Column], last_offset: Column
    ) -> Column:
        is_large = F.abs(recurrence.impulse) > 1
        weight = F.pow(recurrence.decay, -block_offset)
        small_sum = sum_fn(when(is_large, 0.0).otherwise(recurrence.impulse) * weight)
        large_sum = sum_fn(
            when(is_large, recurrence.impulse / _LARGE_UNIT).otherwise(0.0) * weight
        )
        return (
            small_sum * F.pow(recurrence.decay, last_offset)
            + large_sum * F.pow(recurrence.decay, last_offset) * _LARGE_UNIT
        )

    def compute_initial_value(name: str, recurrence: Recurrence) -> Column:
        lookback_blocks = (
            math.ceil(_DOUBLE_RANGE_BITS / -math.log2(recurrence.decay) / block_size)
            + 1
        )
        previous_sums = collect_list(name).over(
            Window.partitionBy("symbol")
            .orderBy("block")
            .rowsBetween(-lookback_blocks, -1)
        )
        return F.aggregate(
            previous_sums,
            lit(0.0),
            lambda acc, block_sum: acc * recurrence.decay**block_size + block_sum,
        )

    def compute_row_value(name: str, recurrence: Recurrence) -> Column:
        block_window = Window.partitionBy("symbol", "block").orderBy("number")
        running_sum = compute_decayed_sum(
            recurrence, lambda terms: F.sum(terms).over(block_window), block_offset
        )
        return col(f"_{name}") * F.pow(recurrence.decay, block_offset + 1) + running_sum

    block_sums = blocked_df.groupBy("symbol", "block").agg(
        *[
            compute_decayed_sum(recurrence, F.sum, lit(block_size - 1)).alias(name)
            for name, recurrence in recurrences.items()
        ]
    )
    initial_values = block_sums.select(
        "symbol",
        "block",
        *[
            compute_initial_value(name, recurrence).alias(f"_{name}")
            for name, recurrence in recurrences.items()
        ],
    )
    return blocked_df.join(initial_values, ["symbol", "block"]).select(
        *numbered_df.columns,
        *[
            compute_row_value(name, recurrence).alias(name)
            for name, recurrence in recurrences.items()
        ],
    )


def exponential_averages(
    trades: DataFrame, spans: Sequence[int] = (12, 26), width_seconds: int = 300
) -> DataFrame:
    """Compute exponential moving averages (`ema_<span>`) of each symbol's closes, seeded with its first close."""
    return with_exponential_averages(
        numbered_candles(trades, width_seconds, "close"), spans
    ).drop("number")


def with_exponential_averages(
    numbered_df: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Add `ema_<span>` to the result of `numbered_candles`."""
    if min(spans) < 2:
        raise ValueError(f"a span is at least 2 candles, got {spans}")
    close = col("close")
    recurrences = {
        f"ema_{span}": Recurrence(
            (span - 1) / (span + 1),
            when(col("number") == 0, close).otherwise(close * (2 / (span + 1))),
        )
        for span in spans
    }
    return solve_recurrences(numbered_df, recurrences)


def relative_strength_index(
    trades: DataFrame, period: int = 14, width_seconds: int = 300
) -> DataFrame:
    """Compute Wilder's RSI; null for the first `period` candles, or while average gain and loss are both zero."""
    if period < 2:
        raise ValueError(f"the period is at least 2 candles, got {period}")
    number = col("number")
    decay = (period - 1) / period
    changes = with_rolling_aggregates(
        numbered_candles(trades, width_seconds, "close"),
        2,
        {"previous_close": first("close")},
    ).withColumn("change", col("close") - col("previous_close"))
    # The averages are seeded with a simple mean, so cancel out the decay over the first period.
    weight = F.pow(decay, least(number - period, lit(0))) / period
    recurrences = {
        "gain": Recurrence(decay, greatest(col("change"), lit(0.0)) * weight),
        "loss": Recurrence(decay, greatest(-col("change"), lit(0.0)) * weight),
    }
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return solve_recurrences(changes, recurrences).select(
        *CANDLE_KEY, "close", when(number >= period, rsi).alias("rsi")
    )


def with_rolling_aggregates(
    numbered_df: DataFrame,
    span: int,
    aggregates: Mapping[str, Column],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add rolling aggregates per symbol over the current row and up to `span - 1` preceding rows.

    Each block's trailing rows are replicated into the next block so blocks can be processed independently.
    """
    rows_per_block = max(block_size, span)
    source_block = floor(col("number") / rows_per_block)
    last_block = floor((col("number") + (span - 1)) / rows_per_block)
    window = (
        Window.partitionBy("symbol", "block").orderBy("number").rowsBetween(1 - span, 0)
    )
    return (
        numbered_df.withColumn("block", explode(sequence(source_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("block") == source_block)
        .drop("block")
    )


def price_bands(
    trades: DataFrame, span: int = 20, width_seconds: int = 300
) -> DataFrame:
    """Compute the mean close, highest high and lowest low of the last `span` candles; null until the window is full."""
    bands = {
        f"sma_{span}": avg("close"),
        "upper_band": F.max("high"),
        "lower_band": F.min("low"),
    }
    rolling_df = with_rolling_aggregates(
        numbered_candles(trades, width_seconds, "close", "high", "low"), span, bands
    )
    rolling_df = rolling_df.withColumn(
        f"sma_{span}", clamp(f"sma_{span}", "lower_band", "upper_band")
    )
    is_window_full = col("number") >= span - 1
    return rolling_df.select(
        *CANDLE_KEY,
        "close",
        *[when(is_window_full, col(name)).alias(name) for name in bands],
    )


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative trade count, volume and VWAP since local midnight, at each trade time."""
    event_time = col("exchange_time_ts")
    aggregates = {
        "day_trades": count("*"),
        "day_volume": F.sum("size"),
        "day_turnover": F.sum(turnover()),
    }
    per_timestamp = (
        filters.filter_valid_trades(trades)
        .groupBy("symbol", event_time)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumn("day", event_time.cast("date"))
    )
    running_totals = ordered.with_running_aggregates(
        per_timestamp,
        ["symbol", "day"],
        ["exchange_time_ts"],
        [slot_number(event_time, ordered.SLOT_SECONDS)],
        {name: ordered.total(col(name)) for name in aggregates},
    )
    vwap = col("day_turnover") / col("day_volume")
    return running_totals.select(
        "symbol", event_time, "day_trades", "day_volume", vwap.alias("vwap")
    )
