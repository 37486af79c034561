"""OHLCV (open, high, low, close, volume) candles and related aggregations.

A *partial candle* stores its first and last trades as structs rather than just their prices. Partial
candles merge exactly and in any order, which allows map-side aggregation before the shuffle,
rollups into larger candles, and merging late-arriving trades into stored candles.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tapewick import schemas
from tapewick.functions import id_sets
from tapewick.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    bucket_start,
    epoch_seconds,
    local_literal,
    seconds,
)
from tapewick.functions.trades import (
    BUY,
    SELL,
    clamp,
    side_volume,
    tick_struct,
    turnover,
)
from tapewick.operators import filters
from tapewick.sources.scratch import materialize

# Candle sizes (in seconds) and maximum lookback (in hours) supported by the dashboard.
DASHBOARD_SIZES = (30, 60, 300, 1800)
MAX_LOOKBACK_HOURS = 48

CANDLE_KEY = ["symbol", "bucket_start"]
OHLC = ["open", "high", "low", "close"]

TICK_SCHEMA = schemas.select_fields(
    schemas.NARROW_TRADE, "exchange_time_ts", "trade_id", "price"
)
CANDLE_SCHEMA = schemas.build_schema(
    symbol=schemas.STRING,
    bucket_start=schemas.LOCAL_TIME,
    exchange_time_max=schemas.LOCAL_TIME,
    **dict.fromkeys([*OHLC, "volume"], schemas.DOUBLE),
    trades=schemas.BIGINT,
)


def trade_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a partial candle from trades."""
    return [
        F.min(tick_struct()).alias("first_trade"),
        F.max(tick_struct()).alias("last_trade"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
        F.count("*").alias("trades"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several partial candles into one."""
    agg_funcs = dict(
        first_trade=F.min,
        last_trade=F.max,
        high=F.max,
        low=F.min,
        volume=F.sum,
        trades=F.sum,
    )
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def with_time_bucket(
    trades: DataFrame, width_seconds: int, name: str = "bucket_start"
) -> DataFrame:
    """Add a column with the start of each trade's time bucket."""
    return trades.withColumn(name, bucket_start("exchange_time_ts", width_seconds))


def partial_candles(trades: DataFrame, width_seconds: int) -> DataFrame:
    """Aggregate trades into one partial candle per symbol and non-empty bucket."""
    return (
        with_time_bucket(trades, width_seconds)
        .groupBy(*CANDLE_KEY)
        .agg(*trade_aggregates())
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial candles into one per symbol and bucket. The inputs must cover disjoint sets of trades."""
    return partials.groupBy(*CANDLE_KEY).agg(*rollup_aggregates())


def with_prices(partials: DataFrame) -> DataFrame:
    """Add `open`, `close` and `exchange_time_max` from each partial candle's first and last trades."""
    return partials.withColumns(
        {
            "open": col("first_trade.price"),
            "close": col("last_trade.price"),
            "exchange_time_max": col("last_trade.exchange_time_ts"),
        }
    )


def finish(partials: DataFrame) -> DataFrame:
    """Convert partial candles to the output schema, `CANDLE_SCHEMA`."""
    return with_prices(partials).select(*CANDLE_SCHEMA.names)


def candles(trades: DataFrame, width_seconds: int) -> DataFrame:
    """Aggregate trades into one candle per symbol and non-empty bucket, without validating or deduplicating."""
    return finish(partial_candles(trades, width_seconds))


def recent_candles(
    trades: DataFrame,
    symbol: str | None,
    bucket_seconds: int = 60,
    lookback_hours: int = 6,
    clock: datetime | None = None,
    prune_hours: bool = False,
) -> DataFrame:
    """Return dashboard candles for `symbol` (all symbols if None), newest first.

    The lookback filters trades, not buckets, so the oldest candle may be incomplete.
    """
    if bucket_seconds not in DASHBOARD_SIZES:
        raise ValueError(
            f"bucket_seconds must be one of {DASHBOARD_SIZES}, got {bucket_seconds}"
        )
    if not 1 <= lookback_hours <= MAX_LOOKBACK_HOURS:
        raise ValueError(
            f"lookback_hours must be from 1 to {MAX_LOOKBACK_HOURS}, got {lookback_hours}"
        )
    recent_trades = filters.filter_by_lookback(
        filters.filter_by_symbol(trades, symbol), lookback_hours, clock, prune_hours
    )
    return candles(recent_trades, bucket_seconds).orderBy(
        desc("bucket_start"), "symbol"
    )


def get_latest_candles(candles_df: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` candles, newest first."""
    return candles_df.orderBy(desc("bucket_start"), "symbol").limit(count)


def chart_series(candles_df: DataFrame) -> DataFrame:
    """Select the time and OHLC prices from a single symbol's candles for charting, oldest first."""
    return candles_df.select("bucket_start", *OHLC).orderBy("bucket_start")


def traded_symbols(trades: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols, without normalizing them."""
    return trades.select("symbol").filter(col("symbol").isNotNull()).distinct()


def multi_resolution_candles(
    trades: DataFrame, sizes: Sequence[int] = DASHBOARD_SIZES
) -> DataFrame:
    """Build candles of several sizes in one pass over the trades by rolling up the smallest size."""
    min_size = min(sizes)
    if any(size % min_size for size in sizes):
        raise ValueError(f"every size must be a multiple of the smallest, got {sizes}")
    start = col("bucket_start")
    rolled_up = (
        partial_candles(trades, min_size)
        .withColumn("bucket_seconds", explode(lit(sorted(set(sizes)))))
        .withColumn(
            "bucket_start",
            start - seconds(pmod(epoch_seconds(start), col("bucket_seconds"))),
        )
        .groupBy("bucket_seconds", *CANDLE_KEY)
        .agg(*rollup_aggregates())
    )
    return with_prices(rolled_up).select("bucket_seconds", *CANDLE_SCHEMA.names)


def distinct_trade_candles(
    trades: DataFrame, width_seconds: int = 300, by_symbol: bool = False
) -> DataFrame:
    """Build candles timestamped by their last trade, with `trade_count` counting distinct trade IDs.

    Results are sorted newest first. Set `by_symbol` to sort by symbol first for manual inspection.
    """
    partials = (
        with_time_bucket(trades, width_seconds)
        .groupBy(id_sets.word("trade_id"), *CANDLE_KEY)
        .agg(*trade_aggregates(), id_sets.bitmap_agg("trade_id").alias("ids"))
        .groupBy(*CANDLE_KEY)
        .agg(*rollup_aggregates(), id_sets.sum_bit_counts("ids").alias("trade_count"))
    )
    result = with_prices(partials).select(
        "symbol",
        col("exchange_time_max").alias("candle_time"),
        *[col(name).alias(f"{name}_price") for name in OHLC],
        "volume",
        "trade_count",
    )
    sort_keys = [asc("symbol"), desc("candle_time")]
    return result.orderBy(*(sort_keys if by_symbol else reversed(sort_keys)))


def side_volume_bars(trades: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Build bars of buy and sell volume with price statistics. Open and close ignore null prices."""
    priced_tick = when(col("price").isNotNull(), tick_struct())
    return (
        with_time_bucket(trades, width_seconds, "window_start")
        .groupBy("window_start", "symbol")
        .agg(
            F.count("*").alias("trade_count"),
            side_volume(BUY).alias("volume_buy"),
            side_volume(SELL).alias("volume_sell"),
            avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max(priced_tick).price.alias("close_price"),
            F.min(priced_tick).price.alias("open_price"),
        )
        .transform(with_window_end, width_seconds)
        .orderBy(desc("window_start"), "symbol")
    )


def with_window_end(bars: DataFrame, width_seconds: int) -> DataFrame:
    """Insert a `window_end` column immediately after `window_start`."""
    insert_index = bars.columns.index("window_start") + 1
    end = (col("window_start") + seconds(width_seconds)).alias("window_end")
    return bars.select(*bars.columns[:insert_index], end, *bars.columns[insert_index:])


def bucket_grid(
    products: DataFrame, start: datetime, end: datetime, width_seconds: int
) -> DataFrame:
    """Generate one row per product (as `symbol`) and time bucket in `[start, end)`."""
    width = timedelta(seconds=width_seconds)
    if end <= start or any(
        (bound - datetime(1970, 1, 1)) % width for bound in (start, end)
    ):
        raise ValueError(
            f"{start} to {end} is not a run of whole {width_seconds}-second buckets"
        )
    offsets = sequence(
        lit(0), lit(int((end - width - start).total_seconds())), lit(width_seconds)
    )
    return products.select(
        col("product_id").alias("symbol"), explode(offsets).alias("offset")
    ).select(
        "symbol", (local_literal(start) + seconds(col("offset"))).alias("bucket_start")
    )


def last_trades(trades: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """Return each product's latest valid trade at or before `as_of` (local time), as `symbol` and `carried`.

    There is no lookback limit. Nearly all products trade in the preceding hour, so older trades are
    scanned only for those that did not.
    """
    event_time = col("exchange_time_ts")
    cutoff = local_literal(as_of - timedelta(hours=1))

    def get_latest(time_filter: Column, symbols: DataFrame) -> DataFrame:
        matching_trades = filters.filter_by_symbols(
            filters.filter_valid_trades(trades).filter(time_filter), symbols
        )
        return matching_trades.groupBy("symbol").agg(
            F.max(tick_struct()).alias("carried")
        )

    recent = materialize(
        get_latest(event_time.between(cutoff, local_literal(as_of)), _symbols(products))
    )
    return recent.unionByName(
        get_latest(
            event_time < cutoff, _symbols(products).join(recent, "symbol", "left_anti")
        )
    )


def _symbols(products: DataFrame) -> DataFrame:
    return products.select(col("product_id").alias("symbol"))


def gap_filled(
    trades: DataFrame,
    products: DataFrame,
    start: datetime,
    end: datetime,
    width_seconds: int = SECONDS_PER_MINUTE,
) -> DataFrame:
    """Build a candle per product and bucket in `[start, end)`, forward-filling empty buckets with the last price."""
    grid = bucket_grid(products, start, end, width_seconds)
    event_time = col("exchange_time_ts")
    trades_in_range = filters.filter_valid_trades(trades).filter(
        (event_time >= local_literal(start)) & (event_time < local_literal(end))
    )
    last_close = last("close", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("bucket_start")
    )
    return (
        grid.join(
            with_prices(partial_candles(trades_in_range, width_seconds)),
            CANDLE_KEY,
            "left",
        )
        .join(
            last_trades(trades, products, start - timedelta.resolution),
            "symbol",
            "left",
        )
        .withColumn("last_price", coalesce(last_close, "carried.price"))
        .select(
            *CANDLE_KEY,
            *[coalesce(name, "last_price").alias(name) for name in OHLC],
            zeroifnull("volume").alias("volume"),
            zeroifnull("trades").alias("trades"),
            col("trades").isNull().alias("is_filled"),
        )
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily candle, VWAP, buy share of volume and share of market turnover."""
    daily_partials = (
        with_time_bucket(
            filters.filter_valid_trades(trades), SECONDS_PER_DAY, "day_start"
        )
        .groupBy("symbol", "day_start")
        .agg(
            *trade_aggregates(),
            F.sum(turnover()).alias("turnover"),
            zeroifnull(side_volume(BUY)).alias("bought"),
            zeroifnull(side_volume(SELL)).alias("sold"),
        )
    )
    market_turnover = F.sum("turnover").over(Window.partitionBy("day_start"))
    return with_prices(daily_partials).select(
        "symbol",
        "day_start",
        *OHLC,
        "volume",
        "trades",
        "turnover",
        clamp(col("turnover") / col("volume"), "low", "high").alias("vwap"),
        try_divide("bought", col("bought") + col("sold")).alias("buy_share"),
        try_divide("turnover", market_turnover).alias("market_share"),
    )


def ticker(trades: DataFrame, products: DataFrame, clock: datetime) -> DataFrame:
    """Return each product's last price as of `clock` (local time), with its 24-hour change, range and volume."""
    event_time = col("exchange_time_ts")
    window_start = clock - timedelta(hours=24)
    trades_in_range = filters.filter_valid_trades(trades).filter(
        (event_time > local_literal(window_start))
        & (event_time <= local_literal(clock))
    )
    return (
        _symbols(products)
        .join(
            trades_in_range.groupBy("symbol").agg(*trade_aggregates()), "symbol", "left"
        )
        .join(last_trades(trades, products, window_start), "symbol", "left")
        .withColumns(
            {
                "latest": coalesce("last_trade", "carried"),
                "price_24h_ago": col("carried.price"),
            }
        )
        .select(
            "symbol",
            col("latest.price").alias("last_price"),
            col("latest.exchange_time_ts").alias("last_time"),
            "price_24h_ago",
            (col("latest.price") / col("price_24h_ago")).alias("change_ratio"),
            "high",
            "low",
            zeroifnull("volume").alias("volume"),
            zeroifnull("trades").alias("trades"),
        )
    )
