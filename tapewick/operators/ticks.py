"""Tick-level analytics on trades in execution order: tick bars, largest trades and price outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tapewick.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    epoch_seconds,
    slot_number,
)
from tapewick.functions.trades import TRADE_DISPLAY_COLUMNS, turnover
from tapewick.operators import filters, ordered
from tapewick.operators.candles import with_time_bucket
from tapewick.operators.quantiles import exact_percentiles
from tapewick.sources.scratch import with_size_stats

_MARKET_ORDER = ["exchange_time_ts", "trade_id", "price", "size"]


def tick_bars(
    trades: DataFrame,
    trades_per_bar: int = 100,
    rows_per_task: int = ordered.ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate each symbol's valid trades into OHLCV bars of `trades_per_bar` trades; the last may be partial."""
    bar = col("bar")
    rank = col("rank")
    occurrences = col("copies")
    first_bar = floor((rank - occurrences) / trades_per_bar)
    last_bar = floor((rank - 1) / trades_per_bar)
    occurrences_in_bar = least(rank, (bar + 1) * trades_per_bar) - greatest(
        rank - occurrences, bar * trades_per_bar
    )
    # Duplicates of one trade can fill arbitrarily many identical bars. Compute one row per `stride` bars
    # and explode it only after the shuffle has distributed those rows across tasks.
    stride = 65_536
    stride_starts = when(
        last_bar - first_bar > 1, sequence(first_bar + 1, last_bar - 1, lit(stride))
    )
    repeat_count = when(
        bar.between(first_bar + 1, last_bar - 1), least(lit(stride), last_bar - bar)
    ).otherwise(1)
    bar_assignments = (
        _rank_trades(filters.filter_valid_trades(trades), rows_per_task)
        .withColumn(
            "bar",
            explode(
                array_union(
                    array(first_bar, last_bar), coalesce(stride_starts, array())
                )
            ),
        )
        .withColumns({"share": occurrences_in_bar, "repeats": repeat_count})
    )
    bars = bar_assignments.groupBy("symbol", "bar", "repeats").agg(
        F.min("exchange_time_ts").alias("first_time"),
        F.max("exchange_time_ts").alias("last_time"),
        min_by("price", rank).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", rank).alias("close"),
        F.sum(col("size") * col("share")).alias("volume"),
        F.sum("share").alias("trades"),
    )
    bar_number = explode(sequence(bar + 1, bar + col("repeats"))).alias("bar_number")
    return bars.select(
        "symbol", bar_number, *bars.drop("symbol", "bar", "repeats").columns
    )


def _rank_trades(trades: DataFrame, rows_per_task: int) -> DataFrame:
    """Deduplicate trades, adding the occurrence count (`copies`) and the last occurrence's per-symbol `rank`.

    Ranking is chunked by minute. Skewed minutes are split by second, then by timestamp and trade id range.
    """
    exchange_time = col("exchange_time_ts")
    minute = col("minute")
    bucketed = trades.withColumn(
        "minute", slot_number(exchange_time, SECONDS_PER_MINUTE)
    )
    skewed_minutes = (
        bucketed.groupBy("symbol", "minute")
        .count()
        .filter(col("count") > rows_per_task)
    )
    is_skewed = col("count").isNotNull()
    id_range = coalesce(shiftright("trade_id", 16), lit(-(2**62)))
    chunk_keys = [
        floor(minute / (SECONDS_PER_DAY // SECONDS_PER_MINUTE)),
        when(is_skewed, epoch_seconds(exchange_time)).otherwise(
            minute * SECONDS_PER_MINUTE
        ),
        when(is_skewed, struct(exchange_time, id_range.alias("ids"))),
    ]
    distinct_trades = (
        bucketed.groupBy("symbol", "minute", *_MARKET_ORDER)
        .agg(F.count("*").alias("copies"))
        .join(with_size_stats(skewed_minutes), ["symbol", "minute"], "left")
    )
    return ordered.with_running_aggregates(
        distinct_trades,
        ["symbol"],
        _MARKET_ORDER,
        chunk_keys,
        {"rank": ordered.total(col("copies"))},
    )


def largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` distinct trades by size for each symbol and day.

    A first pass hashes trade ids into buckets and finds each bucket's maximum size. These maxima come
    from distinct trades, so the `count`th largest is a lower bound used to prune rows before the shuffle.
    """
    group_keys = ["symbol", "day_start"]
    valid_trades = with_time_bucket(
        filters.filter_valid_trades(trades).filter(col("trade_id").isNotNull()),
        SECONDS_PER_DAY,
        "day_start",
    )
    size_thresholds = (
        valid_trades.groupBy(*group_keys, pmod(F.hash("trade_id"), lit(4 * count)))
        .agg(F.max("size").alias("least_size"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*group_keys).orderBy(desc("least_size"))
            ),
        )
        .filter(col("place") == count)
        .select(*group_keys, "least_size")
    )
    size_window = Window.partitionBy(*group_keys).orderBy(
        desc("size"), "exchange_time_ts", "trade_id", "price"
    )
    return (
        valid_trades.join(with_size_stats(size_thresholds), group_keys, "left")
        .filter(col("size") >= zeroifnull("least_size"))
        .select("day_start", *TRADE_DISPLAY_COLUMNS, "size")
        .distinct()
        .withColumn("place", row_number().over(size_window))
        .filter(col("place") <= count)
        .select(
            *group_keys,
            "place",
            *TRADE_DISPLAY_COLUMNS[1:],
            "size",
            turnover().alias("turnover"),
        )
    )


def price_spikes(
    trades: DataFrame,
    min_ratio: float = 0.9,
    max_ratio: float = 1.1,
    bucket_seconds: int = 1800,
) -> DataFrame:
    """Return trades whose ratio of price to bucket median is outside [`min_ratio`, `max_ratio`]."""
    group_keys = ["symbol", "bucket_start"]
    valid_trades = with_time_bucket(filters.filter_valid_trades(trades), bucket_seconds)
    medians = exact_percentiles(valid_trades, group_keys, "price", {"median_price": 50})
    return (
        valid_trades.join(with_size_stats(medians), group_keys)
        .select(
            *TRADE_DISPLAY_COLUMNS,
            "median_price",
            (col("price") / col("median_price")).alias("ratio"),
        )
        .filter(~col("ratio").between(min_ratio, max_ratio))
    )
