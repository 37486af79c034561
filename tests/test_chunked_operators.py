"""Test chunked operators with small chunk sizes against simple unchunked reference implementations."""

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, sequence

from tapewick import schemas
from tapewick.operators import as_of, correlation, indicators, ordered, ticks
from tapewick.operators.components import connected_components
from tapewick.operators.quantiles import exact_percentiles
from tapewick.plans import bars_sql, indicators_sql, pairs_sql
from tapewick.sources.dataset import read_input
from tests.builders import at, make_dataframe, make_trade
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples

SERIES_SCHEMA = schemas.build_schema(
    symbol=schemas.STRING, number=schemas.BIGINT, value=schemas.DOUBLE
)


def create_series_df(spark, rows):
    return make_dataframe(
        spark,
        [dict(zip(SERIES_SCHEMA.names, row, strict=True)) for row in rows],
        SERIES_SCHEMA,
    )


def test_running_aggregates_span_chunks_and_include_ties(spark):
    rng = random.Random(2)
    amounts = [None, 1.0, 2.5, -4.0]
    rows = [
        (rng.choice("aab"), rng.randrange(-60, 60), rng.choice(amounts))
        for _ in range(200)
    ]
    order_col = col("number")
    aggregates = {
        "sum": ordered.total(col("value")),
        "top": ordered.running_max(col("value")),
    }
    chunk_keys = [floor(order_col / 20), floor(order_col / 4)]
    result_df = ordered.with_running_aggregates(
        create_series_df(spark, rows), ["symbol"], ["number"], chunk_keys, aggregates
    )

    def compute_expected_aggregates(symbol, upper_bound):
        values = [
            v for s, n, v in rows if s == symbol and n <= upper_bound and v is not None
        ]
        return float(sum(values)), max(values, default=None)

    assert_same_rows(
        result_df, [(*row, *compute_expected_aggregates(*row[:2])) for row in rows]
    )


def test_finds_previous_row_across_arbitrary_gaps(spark):
    numbers = [-(2**63), -1, 0, 65_535, 65_536, 2**40 - 1, 2**40, 2**63 - 1]
    series_df = create_series_df(spark, [("a", number, None) for number in numbers])
    result_df = ordered.with_previous(
        series_df, ["symbol"], "number", ordered.number_chunks(col("number")), []
    )
    assert_same_rows(
        result_df.select(col("previous.number").alias("before"), "number"),
        pairwise([None, *numbers]),
    )


def test_recurrences_carry_state_across_blocks(spark):
    impulses = [random.Random(n).uniform(1, 9) for n in range(50)]
    series_df = create_series_df(
        spark, [("a", n, impulse) for n, impulse in enumerate(impulses)]
    )
    result_df = indicators.solve_recurrences(
        series_df, {"y": indicators.Recurrence(0.97, col("value"))}, block_size=4
    )
    assert_same_rows(
        result_df.select("number", "y"),
        enumerate(accumulate(impulses, lambda y, x: 0.97 * y + x)),
    )


def test_ema_is_accurate_across_full_double_range(spark):
    prices = {
        "huge": [1e295] * 260,
        "tiny": [1e-295] * 260,
        "both": [1e-295] * 200 + [1.7e308] * 60,
    }
    rows = [
        make_trade(n, at(300 * n), price, symbol=symbol)
        for symbol in prices
        for n, price in enumerate(prices[symbol])
    ]
    actual = (
        indicators.exponential_averages(make_dataframe(spark, rows), [2])
        .orderBy("bucket_start")
        .collect()
    )
    for symbol, closes in prices.items():
        expected = list(
            accumulate(closes, lambda ema, close: ema / 3 + close * (2 / 3))
        )
        assert [row.ema_2 for row in actual if row.symbol == symbol] == pytest.approx(
            expected, rel=1e-9, abs=0
        )


def test_rolling_windows_include_rows_from_previous_block(spark):
    series_df = create_series_df(spark, [("a", n, float(n)) for n in range(23)])
    result_df = indicators.with_rolling_aggregates(
        series_df, 3, {"sum": F.sum("value")}, block_size=4
    )
    assert_same_rows(
        result_df.select("number", "sum"),
        [(n, float(sum(range(max(0, n - 2), n + 1)))) for n in range(23)],
    )


def test_rsi_is_null_until_price_changes(spark):
    prices = [5.0] * 16 + [6.0, 5.0]
    trades_df = make_dataframe(
        spark, [make_trade(n, at(900 * n), price) for n, price in enumerate(prices)]
    )
    actual = [
        rsi
        for (rsi,) in to_tuples(
            indicators.relative_strength_index(trades_df)
            .orderBy("bucket_start")
            .select("rsi")
        )
    ]
    assert actual == [None] * 16 + [100.0, pytest.approx(100 * 13 / 27)]


def test_percentiles_are_exact_for_any_distribution(spark):
    rng = random.Random(3)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(301)
        ],
        "narrow": [100 + rng.randrange(40) * 1e-9 for _ in range(200)],
        "copies": [7.0] * 99 + [8.0],
        "single": [-0.5],
    }
    series_df = create_series_df(
        spark, [(name, 0, value) for name, values in groups.items() for value in values]
    )
    percents = {f"p{percent}": percent for percent in (1, 50, 99, 100)}
    result_df = exact_percentiles(series_df, ["symbol"], "value", percents)
    assert {name: percentiles for name, *percentiles in to_tuples(result_df)} == {
        name: [
            sorted(values)[math.ceil(len(values) * percent / 100) - 1]
            for percent in percents.values()
        ]
        for name, values in groups.items()
    }


def test_tick_bars_match_sql_when_skewed_minutes_are_split(spark, data_folder, duck):
    result_df = ticks.tick_bars(
        read_input(spark, data_folder("awkward"), "trades"), rows_per_task=3
    )
    assert_matches_sql(result_df, duck("awkward"), bars_sql.TICK_BARS)


def test_duplicate_trades_span_multiple_tick_bars(spark):
    duplicates_df = make_dataframe(spark, [make_trade()]).withColumn(
        "copy", explode(sequence(lit(1), lit(140_001)))
    )
    result_df = ticks.tick_bars(duplicates_df, trades_per_bar=2).agg(
        count("*"), F.max("bar_number"), F.sum("trades")
    )
    assert to_tuples(result_df) == [(70_001, 70_001, 140_001)]


def test_as_of_join_matches_sql_when_skewed_buckets_are_salted(
    spark, data_folder, duck
):
    result_df = as_of.with_lead_trade(
        read_input(spark, data_folder("awkward"), "trades"), "BTC-USD", rows_per_task=1
    )
    assert_same_rows(
        result_df, duck("awkward").sql(pairs_sql.ASOF_REFERENCE_PRICE).fetchall()
    )


def test_tiled_correlations_match_sql(spark, data_folder, duck):
    trades_df = read_input(spark, data_folder("sf0.01"), "trades")
    correlations_df = correlation.return_correlations(trades_df, symbols_per_band=9)
    assert_matches_sql(
        correlations_df, duck("sf0.01"), indicators_sql.RETURN_CORRELATIONS
    )
    groups_df = correlation.correlated_groups(trades_df, symbols_per_band=9)
    assert_matches_sql(
        groups_df, duck("sf0.01"), indicators_sql.CORRELATED_SYMBOL_GROUPS
    )


def test_connected_components_handle_long_chains(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [*pairwise(chain), (200, 201), (201, 200), (202, 201), (300, 300)]
    edges_df = make_dataframe(
        spark,
        [{"a": a, "b": b} for a, b in edges],
        schemas.build_schema(a=schemas.BIGINT, b=schemas.BIGINT),
    )
    assert_same_rows(
        connected_components(edges_df),
        [(node, 0) for node in range(1, 100)] + [(201, 200), (202, 200)],
    )
