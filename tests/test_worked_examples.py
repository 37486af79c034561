"""Test reports against hand-computed results, with rows on both sides of each boundary."""

from datetime import datetime, timedelta

from tapewick import schemas
from tapewick.operators import (
    backtest,
    candles,
    filters,
    freshness,
    offsets,
    quality,
    reconcile,
    returns,
)
from tests.builders import (
    NOON,
    at,
    make_dataframe,
    to_utc,
    to_iso_string,
    create_log_df,
    message,
    products,
    make_record,
    make_trade,
)
from tests.comparing import assert_same_rows, to_tuples

SECOND = 1_000_000
ONE_MICROSECOND = timedelta.resolution


def saved(spark, *batches: tuple):
    """Build a saved offsets DataFrame from (batch_id, log_partition, end_offset, seconds after noon, is_committed) tuples."""
    rows = [
        (batch_id, "trades", partition, end, to_utc(at(seconds)), committed)
        for batch_id, partition, end, seconds, committed in batches
    ]
    return make_dataframe(
        spark,
        [dict(zip(schemas.SAVED_OFFSET.names, row, strict=True)) for row in rows],
        schemas.SAVED_OFFSET,
    )


def make_delayed_trade(
    offset: int, ingest_delay: float, log_delay: float, **kwargs
) -> dict:
    """Build a log record for a trade executed at noon, with ingest and log delays in seconds since the trade."""
    return make_record(
        offset,
        make_trade(offset, ingest_time=to_iso_string(at(ingest_delay))),
        at(log_delay),
        **kwargs,
    )


def test_hop_delays_counts_late_only_above_target_and_attributes_ties_to_feed(spark):
    log_df = create_log_df(
        spark,
        [
            make_delayed_trade(0, 5, 15),
            make_delayed_trade(1, 8, 16),
            make_delayed_trade(2, 2, 17),
            make_record(3, b"{x"),
        ],
    )
    expected = (
        "trades",
        to_utc(NOON),
        3,
        5.0 * SECOND,
        8 * SECOND,
        11.0 * SECOND,
        15 * SECOND,
        1,
        1,
    )
    assert_same_rows(freshness.hop_delays(log_df), [expected])


def test_end_to_end_delays_assigns_record_to_first_batch_past_its_offset(spark):
    log_df = create_log_df(
        spark,
        [
            make_delayed_trade(0, 1, 2),
            make_delayed_trade(1, -1, 3),
            make_delayed_trade(2, 10, 20),
            make_delayed_trade(3, 1, 16),
        ],
    )
    batches_df = saved(
        spark,
        (0, 0, 1, 15, True),
        (1, 0, 3, 30, False),
        (2, 0, 2, 5, True),
        (0, 1, 9, 0, True),
    )
    percentiles = [seconds * SECOND for seconds in (1, 10, 4, 15, 13, 27)]
    assert_same_rows(
        freshness.end_to_end_delays(log_df, batches_df),
        [("trades", NOON, 4, 1, *percentiles, 3, 1, 1, 1)],
    )


def test_ticker_24h_window_excludes_start_and_includes_end(spark):
    window_start = NOON - timedelta(hours=24)
    stale_time = datetime(2015, 1, 1)
    times = [
        window_start - ONE_MICROSECOND,
        window_start,
        window_start + ONE_MICROSECOND,
        NOON,
        NOON + ONE_MICROSECOND,
    ]
    rows = [make_trade(n, time, 10.0 * n) for n, time in enumerate(times, 1)] + [
        make_trade(1, stale_time, 7.0, symbol="OLD")
    ]
    assert_same_rows(
        candles.ticker(
            make_dataframe(spark, rows), products(spark, "BTC-USD", "OLD", "NEW"), NOON
        ),
        [
            ("BTC-USD", 40.0, NOON, 20.0, 2.0, 40.0, 30.0, 2.0, 2),
            ("OLD", 7.0, stale_time, 7.0, 1.0, None, None, 0.0, 0),
            ("NEW", None, None, None, None, None, None, 0.0, 0),
        ],
    )


def test_batch_metrics_includes_start_offset_and_excludes_end_offset(spark):
    records = [make_record(n, make_trade(n, at(n))) for n in (0, 2, 4)] + [
        make_record(1, b" "),
        make_record(0, make_trade(), log_partition=1),
    ]
    batches_df = saved(
        spark,
        (0, 0, 2, 5, True),
        (1, 0, 2, 6, True),
        (2, 0, 4, 7, False),
        (2, 1, 1, 7, False),
    )
    assert_same_rows(
        offsets.batch_metrics(batches_df, create_log_df(spark, records)).drop(
            "topic", "planned_at"
        ),
        [
            (0, True, 2, 1, 1, to_utc(NOON)),
            (1, True, 0, 0, 0, None),
            (2, False, 2, 2, 2, to_utc(at(2))),
        ],
    )


def test_batch_metrics_counts_records_within_and_across_64_offset_buckets(spark):
    log_df = create_log_df(
        spark, [make_record(n, make_trade(n)) for n in range(300) if n != 65]
    )
    batches_df = saved(
        spark,
        *[
            (n, 0, end, n, True)
            for n, end in enumerate((0, 1, 63, 64, 65, 67, 128, 290))
        ],
    )
    result_df = offsets.batch_metrics(batches_df, log_df).select("batch_id", "records")
    assert_same_rows(result_df, enumerate((0, 1, 62, 1, 1, 1, 61, 162)))


def test_missing_record_is_lost_below_committed_offset_and_pending_otherwise(spark):
    log_df = create_log_df(spark, [make_record(n, make_trade(n)) for n in range(1, 6)])
    stored_df = make_dataframe(
        spark,
        [
            make_trade(1),
            make_trade(1),
            make_trade(1),
            make_trade(1),
            make_trade(5),
            make_trade(9),
        ],
    )
    result_df = reconcile.reconcile_log_records(
        log_df, stored_df, saved(spark, (0, 0, 3, 0, True), (1, 0, 6, 1, False))
    )
    assert result_df.first().asDict() == dict(
        log_key="BTC-USD", stored=2, lost=1, pending=2, table_only=1, extra_rows=3
    )


def test_feed_message_is_reported_missing_only_within_log_time_range(spark):
    log_df = create_log_df(
        spark,
        [
            make_record(0, make_trade(50), at(0)),
            make_record(1, make_trade(3, symbol="ETH-USD"), at(10)),
        ],
    )
    times = [at(0) - ONE_MICROSECOND, at(0), at(10), at(10) + ONE_MICROSECOND]
    feed_messages = [message(n, received=time) for n, time in enumerate(times, 1)]
    feed_messages += [
        message(5, received=at(4), trade_id=3),
        message(50, received=at(5)),
        message(6, type="heartbeat"),
    ]
    result_df = reconcile.feed_missing_from_log(
        make_dataframe(spark, feed_messages, schemas.FEED_MESSAGE), log_df
    )
    assert_same_rows(
        result_df, [("BTC-USD", 2, to_utc(at(0)), 1), ("BTC-USD", 3, to_utc(at(4)), 2)]
    )


def test_beta_equals_exponent_when_price_is_power_of_benchmark(spark):
    benchmark_prices = [100.0, 110.0, 99.0, 120.0, 118.0, 130.0, 90.0]
    exponents = {"BTC-USD": 1, "TWICE": 2, "AGAINST": -1}
    rows = [
        make_trade(hour, at(3600 * hour), price**exponent, symbol=symbol)
        for symbol, exponent in exponents.items()
        for hour, price in enumerate(benchmark_prices * 2)
    ]
    result_df = returns.betas(make_dataframe(spark, rows), "BTC-USD").filter(
        "symbol != 'BTC-USD'"
    )
    assert_same_rows(
        result_df.select("symbol", "beta"), [("TWICE", 2.0), ("AGAINST", -1.0)]
    )


def test_record_is_late_only_when_lag_behind_earlier_record_in_partition_exceeds_tolerance(
    spark,
):
    times = [at(100), at(70), at(70) - ONE_MICROSECOND, at(200), at(0)]
    records = [make_record(n, make_trade(n, time)) for n, time in enumerate(times)] + [
        make_record(9, make_trade(9), log_partition=1)
    ]
    result_df = freshness.find_late_arrivals(create_log_df(spark, records)).select(
        "log_offset", "newest_before", "behind_micros"
    )
    assert_same_rows(
        result_df, [(2, at(100), 30 * SECOND + 1), (4, at(200), 200 * SECOND)]
    )


def test_id_gaps_are_per_symbol_and_exclude_existing_ids(spark):
    rows = [
        make_trade(n, at(n % 100)) for n in (1, 2, 2, 4, 65_535, 65_536, 131_073)
    ] + [make_trade(3, symbol="ETH-USD")]
    assert_same_rows(
        quality.id_gaps(make_dataframe(spark, rows)).drop("symbol"),
        [
            (3, 3, 1, at(2), at(4)),
            (5, 65_534, 65_530, at(4), at(35)),
            (65_537, 131_072, 65_536, at(36), at(73)),
        ],
    )


def test_crossover_backtest_trades_at_next_open_and_charges_fee_per_position_change(
    spark,
):
    opens_and_closes = [
        (50.0, 100.0),
        (100.0, 110.0),
        (120.0, 150.0),
        (140.0, 20.0),
        (30.0, 400.0),
    ]
    rows = [
        make_trade(n, at(300 * bar + n), prices[n])
        for bar, prices in enumerate(opens_and_closes)
        for n in (0, 1)
    ]
    assert_same_rows(
        backtest.backtest_crossover(make_dataframe(spark, rows)),
        [("BTC-USD", 5, 2, 0.999**2 * 30 / 120, 8.0, 20 / 150)],
    )


def test_covering_range_predicate_includes_all_ranges_and_excludes_widest_gaps(spark):
    ranges = [(0, 30), (5, 6), *((n * n, n * n + 1) for n in range(100))]
    matched_ids = {
        row_id
        for (row_id,) in to_tuples(
            spark.range(10_000).filter(filters.covering_range_predicate("id", ranges))
        )
    }
    assert matched_ids >= {
        row_id for low, high in ranges for row_id in range(low, high + 1)
    }
    assert not matched_ids & set(range(98 * 98 + 2, 99 * 99))
