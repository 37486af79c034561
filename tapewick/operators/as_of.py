"""As-of join of each trade to the lead symbol's latest trade (its *quote*).

Rows are partitioned into time buckets (`slot`) of a few seconds. Trades and quotes are sorted together
within each slot, which is seeded with the last quote before it. Skewed slots are salted (`lane`), with
their quotes replicated for each salt. The salt count is capped so the copies never outnumber the trades.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tapewick.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, slot_number
from tapewick.functions.trades import TRADE_DISPLAY_COLUMNS, tick_struct
from tapewick.operators import filters, ordered
from tapewick.operators.ordered import SLOT_SECONDS
from tapewick.sources.scratch import materialize, with_size_stats


def with_lead_trade(
    trades: DataFrame, lead_symbol: str, rows_per_task: int = ordered.ROWS_PER_TASK
) -> DataFrame:
    """Add the lead symbol's latest trade time and price to other symbols' valid trades, with no lookback limit."""
    event_time = col("exchange_time_ts")
    is_lead = col("symbol") == lead_symbol
    bucketed_trades = filters.filter_valid_trades(trades).select(
        *TRADE_DISPLAY_COLUMNS, slot_number(event_time, SLOT_SECONDS).alias("slot")
    )
    slots = materialize(_summarize_slots(bucketed_trades, is_lead, rows_per_task))
    skewed_slots = with_size_stats(
        slots.filter(col("lanes") > 1).select("slot", "lanes")
    )
    num_salts = coalesce("lanes", lit(1))

    quotes = (
        bucketed_trades.filter(is_lead)
        .groupBy(event_time, "slot")
        .agg(F.max(tick_struct()).alias("quote"))
    )
    replicated_quotes = (
        quotes.join(skewed_slots, "slot", "left")
        .unionByName(_get_opening_quotes(slots))
        .withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    )
    # Salting with the input partition ID spreads even duplicate rows and is stable across task retries.
    salted_trades = (
        bucketed_trades.filter(~is_lead)
        .withColumn("lane", F.hash(spark_partition_id(), "trade_id"))
        .join(skewed_slots, "slot", "left")
        .withColumn("lane", pmod("lane", num_salts))
    )
    window = Window.partitionBy("slot", "lane").orderBy(
        event_time, col("quote").isNull()
    )
    latest_quote = last("quote", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_trades.unionByName(replicated_quotes, allowMissingColumns=True)
        .select(*TRADE_DISPLAY_COLUMNS, latest_quote.alias("latest"))
        .filter(col("symbol").isNotNull())
        .select(
            *TRADE_DISPLAY_COLUMNS,
            col("latest.exchange_time_ts").alias("lead_time"),
            col("latest.price").alias("lead_price"),
            (col("price") / col("latest.price")).alias("price_in_lead"),
        )
    )


def _summarize_slots(
    bucketed_trades: DataFrame, is_lead: Column, rows_per_task: int
) -> DataFrame:
    """Compute each slot's `closing` quote, if any, and its salt count (`lanes`)."""
    max_quotes = least(count_if(is_lead), lit(SLOT_SECONDS * MICROS_PER_SECOND))
    num_salts = ceil(
        count_if(~is_lead) / greatest(max_quotes, lit(rows_per_task))
    ).cast("int")
    return bucketed_trades.groupBy("slot").agg(
        F.max(when(is_lead, tick_struct())).alias("closing"),
        greatest(num_salts, lit(1)).alias("lanes"),
    )


def _get_opening_quotes(slots: DataFrame) -> DataFrame:
    """Return the last quote before each slot."""
    day = floor(col("slot") / (SECONDS_PER_DAY // SLOT_SECONDS))
    opening_quotes = ordered.with_running_aggregates(
        slots,
        [],
        ["slot"],
        [day],
        {"quote": ordered.running_max(col("closing"))},
        inclusive=False,
    )
    return opening_quotes.select("slot", "lanes", "quote", "quote.exchange_time_ts")
