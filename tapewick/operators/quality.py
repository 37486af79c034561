"""Profiling and data quality checks for trade tables: gaps, duplicates and invalid values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from tapewick.functions import id_sets
from tapewick.functions.times import hour_id
from tapewick.functions.trades import BUY, SELL, TRADE_IDENTITY, is_finite_positive
from tapewick.operators import filters, ordered
from tapewick.sources.scratch import materialize


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count as `total_rows`."""
    return df.agg(count("*").alias("total_rows"))


def preview(df: DataFrame, limit: int = 20) -> DataFrame:
    """Return up to `limit` arbitrary rows, each with the total row count."""
    return df.limit(limit).withColumn("total_rows", row_count(df).scalar())


def scan_profile(df: DataFrame) -> DataFrame:
    """Return the row count of each Spark partition in a scan, including empty partitions.

    `load_ratio` is the partition's row count divided by the mean; the largest determines stage duration.
    """
    num_partitions = df.rdd.getNumPartitions()
    counts = df.select(spark_partition_id().alias("piece")).groupBy("piece").count()
    partition_ids = df.sparkSession.range(num_partitions).select(
        col("id").cast("int").alias("piece")
    )
    total_rows = counts.agg(F.sum("count")).scalar()
    return partition_ids.join(counts, "piece", "left").select(
        lit(num_partitions).alias("pieces"),
        "piece",
        zeroifnull("count").alias("row_count"),
        try_divide(zeroifnull("count") * num_partitions, total_rows).alias(
            "load_ratio"
        ),
    )


def trades_per_minute(wide_trades: DataFrame, day: int) -> DataFrame:
    """Count distinct trades per minute for a day of the month, both by ID alone and by symbol and ID."""
    minute_keys = ["exchange_minute", "exchange_hour"]
    ids_with_symbol = when(col("symbol").isNotNull(), col("ids"))
    return (
        filters.filter_by_day_of_month(wide_trades, day)
        .groupBy(*minute_keys, id_sets.word("trade_id").alias("word"), "symbol")
        .agg(id_sets.bitmap_agg("trade_id").alias("ids"))
        .groupBy(*minute_keys, "word")
        .agg(
            bit_or("ids").alias("ids"),
            id_sets.sum_bit_counts(ids_with_symbol).alias("named"),
        )
        .groupBy(*minute_keys)
        .agg(
            id_sets.sum_bit_counts("ids").alias("trade_cnt"),
            F.sum("named").alias("symbol_trade_cnt"),
        )
        .orderBy(desc("exchange_hour"), desc("exchange_minute"))
    )


def latest_versions(trades: DataFrame) -> DataFrame:
    """Return the row with the highest offset for each symbol and ID, with the group's row count as `copies`.

    Ties go to the greatest values in the remaining columns. Rows with a null symbol or ID are dropped.
    """
    value_columns = [
        name for name in trades.columns if name not in (*TRADE_IDENTITY, "log_offset")
    ]
    return (
        trades.dropna(subset=TRADE_IDENTITY)
        .groupBy(*TRADE_IDENTITY)
        .agg(
            F.max(struct("log_offset", *value_columns)).alias("latest"),
            count("*").alias("copies"),
        )
        .select(
            *[
                name if name in TRADE_IDENTITY else f"latest.{name}"
                for name in trades.columns
            ],
            "copies",
        )
    )


def deduplicate(trades: DataFrame) -> DataFrame:
    """Keep the latest row per trade so corrections take precedence. Rows with null keys pass through unshuffled."""
    null_key_trades = trades.filter(col("symbol").isNull() | col("trade_id").isNull())
    return latest_versions(trades).unionByName(
        null_key_trades.withColumn("copies", lit(1).cast("bigint"))
    )


def id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing IDs between each symbol's first and last, with the timestamps on either side."""
    trade_id = col("trade_id")
    previous_id = col("previous.trade_id")
    chunks = ordered.number_chunks(trade_id)
    boundaries = materialize(_id_run_boundaries(trades, chunks[-1]))
    return (
        ordered.with_previous(
            boundaries, ["symbol"], "trade_id", chunks, ["time_before"]
        )
        .filter(col("opens_run") & (previous_id + 1 < trade_id))
        .select(
            "symbol",
            (previous_id + 1).alias("first_missing_id"),
            (trade_id - 1).alias("last_missing_id"),
            try_subtract(trade_id - 1, previous_id).alias("missing"),
            "previous.time_before",
            "time_after",
        )
    )


def _id_run_boundaries(trades: DataFrame, chunk: Column) -> DataFrame:
    """Return the first and last ID of each consecutive run within a chunk. Only these IDs can border a gap."""
    trade_id = col("trade_id")
    window = Window.partitionBy(chunk, "symbol").orderBy("trade_id")

    def is_run_boundary(lower: Column, higher: Column) -> Column:
        return ~(higher - lower).eqNullSafe(1)

    return (
        trades.dropna(subset=TRADE_IDENTITY)
        .groupBy(*TRADE_IDENTITY)
        .agg(
            F.min("exchange_time_ts").alias("time_after"),
            F.max("exchange_time_ts").alias("time_before"),
        )
        .withColumns(
            {
                "opens_run": is_run_boundary(lag(trade_id).over(window), trade_id),
                "closes_run": is_run_boundary(trade_id, lead(trade_id).over(window)),
            }
        )
        .filter(col("opens_run") | col("closes_run"))
    )


def quality_report(trades: DataFrame, products: DataFrame) -> DataFrame:
    """Count rows failing each quality check, duplicate rows and IDs with conflicting prices, per symbol."""
    has_id = col("trade_id").isNotNull()
    checks = {
        "row_count": lit(True),
        "no_trade_id": ~has_id,
        "bad_price": ~is_finite_positive("price").eqNullSafe(True),
        "bad_size": ~is_finite_positive("size").eqNullSafe(True),
        "bad_side": ~col("side").isin(BUY, SELL).eqNullSafe(True),
        "no_time": col("exchange_time_ts").isNull(),
        "wrong_hour": ~col("hour_id").eqNullSafe(hour_id(col("exchange_time_ts"))),
    }
    per_trade = trades.groupBy(*TRADE_IDENTITY).agg(
        *[count_if(condition).alias(name) for name, condition in checks.items()],
        (F.min("price") != F.max("price")).alias("prices_differ"),
    )
    per_symbol = per_trade.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in checks],
        F.sum(when(has_id, col("row_count") - 1).otherwise(0)).alias("repeated"),
        count_if(has_id & col("prices_differ")).alias("conflicting_ids"),
    )
    return per_symbol.join(products, col("symbol") == col("product_id"), "left").select(
        "symbol",
        col("product_id").isNotNull().alias("is_listed"),
        *per_symbol.columns[1:],
    )
