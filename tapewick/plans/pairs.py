"""Queries that compare prices between symbols."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import as_of, pairs, records
from tapewick.operators.pairs import Pair
from tapewick.plans.defaults import LEAD_SYMBOL, SECOND_SYMBOL, work_folder
from tapewick.sources.catalog import run_sql
from tapewick.sources.dataset import export_parquet, read_input
from tapewick.sources.log import replay_input

# Example ad hoc query over the registered table, with the symbols bound as named parameters.
PAIR_QUESTION = """
    SELECT exchange_day, exchange_hour, exchange_minute, exchange_second,
        max(price) FILTER (WHERE symbol = :left) AS left_price_max,
        max(price) FILTER (WHERE symbol = :right) AS right_price_max
    FROM batch_trades
    WHERE symbol IN (:left, :right)
        AND exchange_day IS NOT NULL AND exchange_hour IS NOT NULL
        AND exchange_minute IS NOT NULL AND exchange_second IS NOT NULL
    GROUP BY exchange_day, exchange_hour, exchange_minute, exchange_second
    HAVING bool_or(symbol = :left) AND bool_or(symbol = :right)
    ORDER BY exchange_day, exchange_hour DESC, exchange_minute DESC, exchange_second DESC
"""


def max_price_per_second(
    spark: SparkSession, data_dir: str, *, symbol: str = SECOND_SYMBOL
) -> DataFrame:
    """Return a symbol's maximum price per calendar second from the wide trade table."""
    return pairs.max_price_per_second(
        read_input(spark, data_dir, "batch_trades"), symbol
    )


def pair_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = SECOND_SYMBOL,
    right: str = LEAD_SYMBOL,
    how: str = "inner",
) -> DataFrame:
    """Align two symbols' maximum prices from the wide trade table by calendar second."""
    trades = read_input(spark, data_dir, "batch_trades")
    return pairs.sort_for_display(
        pairs.align_by_calendar(trades, Pair(left, right), how)
    )


def pair_prices_outer(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = SECOND_SYMBOL,
    right: str = LEAD_SYMBOL,
    how: str = "outer",
) -> DataFrame:
    """Align two symbols' per-second maximum prices by full timestamp, including seconds where only one traded."""
    return pairs.align_by_time(
        read_input(spark, data_dir, "trades"), Pair(left, right), how
    )


def pair_prices_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = PAIR_QUESTION,
    left: str = SECOND_SYMBOL,
    right: str = LEAD_SYMBOL,
) -> DataFrame:
    """Run a SQL query against the `batch_trades` view, with two symbols bound as `:left` and `:right`.

    The `left_price_max` and `right_price_max` columns are renamed using those symbols' labels.
    """
    views = {"batch_trades": read_input(spark, data_dir, "batch_trades")}
    side_labels = zip(("left", "right"), Pair(left, right).labels, strict=True)
    result = run_sql(spark, question, views, {"left": left, "right": right})
    return result.withColumnsRenamed(
        {f"{side}_price_max": f"{label}_price_max" for side, label in side_labels}
    )


def replay_pair_export(
    spark: SparkSession,
    data_dir: str,
    *,
    left: str = SECOND_SYMBOL,
    right: str = LEAD_SYMBOL,
    output_dir: str | None = None,
) -> DataFrame:
    """Align two symbols' prices from a log replay and export the result to a Parquet directory."""
    log = records.prefilter_by_symbols(replay_input(spark, data_dir), [left, right])
    trades = records.with_calendar(records.parse_trades(log, "symbol", "price"))
    aligned_prices = pairs.align_by_calendar(trades, Pair(left, right))
    return pairs.sort_for_display(
        export_parquet(aligned_prices, f"{work_folder(spark, output_dir)}/pair_prices")
    )


def asof_reference_price(
    spark: SparkSession, data_dir: str, *, lead: str = LEAD_SYMBOL
) -> DataFrame:
    """Convert other symbols' trade prices to units of `lead`, using its latest price as of each trade."""
    base_asset = pairs.base_asset(lead)
    renames = {
        "lead_time": f"{base_asset}_time",
        "lead_price": f"{base_asset}_price",
        "price_in_lead": f"price_in_{base_asset}",
    }
    return as_of.with_lead_trade(
        read_input(spark, data_dir, "trades"), lead
    ).withColumnsRenamed(renames)
