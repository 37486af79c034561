"""Test candles and aligned prices against hand-calculated results."""

import random
from datetime import datetime

import pytest

from tapewick.operators import candles, filters, pairs, quality
from tapewick.operators.records import with_calendar
from tapewick.plans import audits, bars, dashboard
from tapewick.plans import pairs as pair_plans
from tests.builders import NOON, at, make_dataframe, products, make_trade
from tests.comparing import assert_same_rows, to_tuples

FEBRUARY_START = datetime(2024, 2, 1)
PAIR = pairs.Pair("ETH-USD", "BTC-USD")


def make_january_timestamp(second: int, micros: int = 0, minute: int = 59) -> datetime:
    return datetime(2024, 1, 31, 23, minute, second, micros)


WORKED_EXAMPLE = [
    make_trade(2, make_january_timestamp(10), 102.0, size=0.25, side="sell"),
    make_trade(1, make_january_timestamp(0), 100.0, size=0.5),
    make_trade(3, make_january_timestamp(29, 999999), 99.0),
    make_trade(4, make_january_timestamp(30), 101.0, size=0.25, side="sell"),
    make_trade(5, make_january_timestamp(59, 900000), 105.0, size=0.5),
    make_trade(6, make_january_timestamp(59, 900000), 104.0, size=0.25),
    make_trade(6, make_january_timestamp(59, 900000), 104.0, size=0.25),
    make_trade(7, FEBRUARY_START, 106.0, size=2.0),
    make_trade(1, make_january_timestamp(0, 500000), 10.0, symbol="ETH-USD"),
    make_trade(2, make_january_timestamp(0, 750000), 11.0, symbol="ETH-USD"),
    make_trade(3, make_january_timestamp(45), 12.0, symbol="ETH-USD"),
    make_trade(4, datetime(2024, 3, 1), 13.0, symbol="ETH-USD"),
]


@pytest.fixture
def trades(spark):
    return make_dataframe(spark, WORKED_EXAMPLE)


def test_dashboard_candles_are_sorted_newest_first(trades):
    assert to_tuples(
        candles.recent_candles(trades, "BTC-USD", 30, 1, FEBRUARY_START).drop("symbol")
    ) == [
        (FEBRUARY_START, FEBRUARY_START, 106, 106, 106, 106, 2.0, 1),
        (
            make_january_timestamp(30),
            make_january_timestamp(59, 900000),
            101,
            105,
            101,
            104,
            1.25,
            4,
        ),
        (
            make_january_timestamp(0),
            make_january_timestamp(29, 999999),
            100,
            102,
            99,
            99,
            1.75,
            3,
        ),
    ]


def test_lookback_filters_trades_before_bucketing(trades):
    oldest = candles.recent_candles(
        trades, "BTC-USD", 60, 1, datetime(2024, 2, 1, 0, 59, 30)
    ).collect()[-1]
    assert (oldest.bucket_start, oldest.open, oldest.trades) == (
        make_january_timestamp(0),
        101,
        4,
    )


@pytest.mark.parametrize(
    "settings", [{"bucket_seconds": 45}, {"lookback_hours": 0}, {"lookback_hours": 49}]
)
def test_rejects_unsupported_dashboard_settings(trades, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        candles.recent_candles(trades, None, **settings)


def test_duplicate_trade_increases_volume_but_not_distinct_count(trades):
    result_df = candles.distinct_trade_candles(
        filters.filter_by_symbol(trades, "BTC-USD")
    )
    assert to_tuples(result_df)[1] == (
        "BTC-USD",
        make_january_timestamp(59, 900000),
        100,
        105,
        99,
        104,
        3.0,
        6,
    )


def test_side_without_trades_has_null_volume(trades):
    result_df = candles.side_volume_bars(filters.filter_by_symbol(trades, "BTC-USD"))
    assert to_tuples(
        result_df.select(
            "window_start", "trade_count", "volume_buy", "volume_sell", "avg_price"
        )
    ) == [
        (FEBRUARY_START, 1, 2.0, None, 106),
        (make_january_timestamp(0, minute=55), 7, 2.5, 0.5, 715 / 7),
    ]


def test_null_open_price_is_kept_by_candles_and_skipped_by_bars(spark):
    trades_df = make_dataframe(
        spark, [make_trade(1, at(0), None), make_trade(2, at(1), 7.0)]
    )
    assert candles.candles(trades_df, 60).first().open is None
    assert candles.side_volume_bars(trades_df).first().open_price == 7.0


def test_candles_are_independent_of_row_order_and_partitioning(spark, trades):
    shuffled = random.Random(1).sample(WORKED_EXAMPLE, len(WORKED_EXAMPLE))
    first_df, second_df = (
        candles.partial_candles(make_dataframe(spark, batch), 60)
        for batch in (shuffled[:5], shuffled[5:])
    )
    assert_same_rows(
        candles.finish(candles.merge_partials(first_df.union(second_df))),
        candles.candles(trades, 60),
    )


def test_rejects_resolutions_that_are_not_multiples(trades):
    with pytest.raises(ValueError, match="multiple"):
        candles.multi_resolution_candles(trades, [30, 45])


def test_gaps_are_forward_filled_regardless_of_price_age(spark):
    trades_df = make_dataframe(
        spark,
        [
            make_trade(1, datetime(2020, 1, 1), 5.0),
            make_trade(2, at(70), 6.0),
            make_trade(3, at(180), 9.0),
        ],
    )
    filled_df = candles.gap_filled(
        trades_df, products(spark, "BTC-USD", "IDLE-USD"), NOON, at(180)
    )
    expected = [("BTC-USD", 5.0, True), ("BTC-USD", 6.0, False), ("BTC-USD", 6.0, True)]
    expected += [("IDLE-USD", None, True)] * 3
    assert_same_rows(filled_df.select("symbol", "close", "is_filled"), expected)


def test_only_one_trade_count_deduplicates_ids_across_symbols(trades):
    assert to_tuples(quality.trades_per_minute(with_calendar(trades), 31)) == [
        (59, 23, 6, 9)
    ]


def test_closed_hours_exclude_current_hour(spark):
    trades_df = make_dataframe(
        spark, [make_trade(1, at(-1)), make_trade(2, at(0)), make_trade(3, None)]
    )
    assert to_tuples(
        filters.filter_closed_hours(trades_df, at(1800)).select("trade_id")
    ) == [(1,)]


def test_calendar_alignment_ignores_month_unlike_timestamp_alignment(trades):
    calendar_aligned_df = pairs.sort_for_display(
        pairs.align_by_calendar(with_calendar(trades), PAIR)
    )
    assert to_tuples(calendar_aligned_df) == [
        (1, 0, 0, 0, 13, 106),
        (31, 23, 59, 0, 11, 100),
    ]
    assert to_tuples(pairs.align_by_time(trades, PAIR)) == [
        (make_january_timestamp(0), 11, 100, 2, 1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_alignment_matches_equivalent_join(trades, how):
    calendar_df = with_calendar(trades)
    left_df, right_df = (
        pairs.max_price_per_second(calendar_df, symbol).drop("symbol")
        for symbol in (PAIR.left, PAIR.right)
    )
    joined_df = left_df.join(
        right_df.withColumnRenamed("price_max", "other"), pairs.CALENDAR_SECOND, how
    )
    assert_same_rows(pairs.align_by_calendar(calendar_df, PAIR, how), joined_df)


def test_pair_has_distinct_column_labels():
    assert list(pairs.Pair("BTC-USD", "BTC-EUR").labels) == ["left", "right"]
    with pytest.raises(ValueError, match="different"):
        pairs.Pair("BTC-USD", "BTC-USD")


DAY_ASC_TIME_DESC = "exchange_day -exchange_hour -exchange_minute -exchange_second"


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (dashboard.dashboard_candles, "-bucket_start"),
        (dashboard.all_symbol_candles, "-bucket_start"),
        (dashboard.latest_candles, "-bucket_start"),
        (dashboard.chart_series, "bucket_start"),
        (bars.distinct_trade_candles, "-candle_time"),
        (bars.candle_quality_view, "symbol -candle_time"),
        (bars.side_volume_bars, "-window_start symbol"),
        (audits.trades_per_minute, "-exchange_hour -exchange_minute"),
        (pair_plans.pair_prices, DAY_ASC_TIME_DESC),
        (pair_plans.pair_prices_sql, DAY_ASC_TIME_DESC),
        (pair_plans.replay_pair_export, DAY_ASC_TIME_DESC),
    ],
)
def test_query_results_are_sorted(spark, data_folder, query, order):
    sort_keys = [
        (name.lstrip("-"), "descending" if name[0] == "-" else "ascending")
        for name in order.split()
    ]
    actual = (
        query(spark, data_folder("sf0.01"))
        .toArrow()
        .select([name for name, _ in sort_keys])
    )
    assert to_tuples(actual) == to_tuples(
        actual.sort_by(sort_keys, null_placement="at_start")
    )


def test_custom_sql_join_matches_pair_prices(spark, data_folder):
    join_keys = "exchange_day, exchange_hour, exchange_minute, exchange_second"
    sql = f"""
        WITH highs AS (SELECT {join_keys}, symbol, max(price) AS price FROM batch_trades GROUP BY ALL)
        SELECT {join_keys}, one.price AS eth_price_max, other.price AS btc_price_max
        FROM highs AS one JOIN highs AS other USING ({join_keys})
        WHERE one.symbol = :left AND other.symbol = :right
    """
    result_df = pair_plans.pair_prices_sql(spark, data_folder("awkward"), question=sql)
    assert_same_rows(result_df, pair_plans.pair_prices(spark, data_folder("awkward")))


def test_sql_result_columns_are_named_after_bound_symbols(spark, data_folder):
    query_kwargs = {
        "data_dir": data_folder("sf0.01"),
        "left": "BTC-USD",
        "right": "SOL-USD",
    }
    result_df = pair_plans.pair_prices_sql(spark, **query_kwargs)
    assert result_df.columns[-2:] == ["btc_price_max", "sol_price_max"]
    assert_same_rows(result_df, pair_plans.pair_prices(spark, **query_kwargs))
