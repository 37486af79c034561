"""Test approximate aggregations against exact values and models against held-out data."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, log, when

from tapewick.functions.times import local_literal
from tapewick.models import anomalies, load, regimes, sides
from tapewick.plans import audits, estimates
from tapewick.plans.audits_sql import DELAYS
from tapewick.plans.common_sql import USABLE, bucket, candles
from tapewick.plans.defaults import FORECAST_END, TRAINING_END
from tapewick.sources.dataset import read_input
from tests.builders import at, make_dataframe, products, make_trade
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples

DATASETS = ["sf0.1", "awkward"]


def assert_quantiles_within(result_df, values_by_symbol, probabilities, tolerance):
    stats_by_symbol = {symbol: stats for symbol, *stats in to_tuples(result_df)}
    assert stats_by_symbol.keys() == values_by_symbol.keys()
    for symbol, (count, max_value, *quantiles) in stats_by_symbol.items():
        values = np.array(values_by_symbol[symbol])
        assert (count, max_value) == (len(values), values.max())
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(probabilities, quantiles, strict=True):
            assert estimate in values
            assert (values <= estimate).mean() >= probability - tolerance
            assert (values < estimate).mean() <= probability + tolerance


@pytest.mark.parametrize("data", DATASETS)
def test_approx_distinct_trades_is_within_five_percent(spark, data_folder, duck, data):
    exact_counts = duck(data).sql(f"""
        SELECT symbol, {bucket(86400)}, count(*), count(DISTINCT trade_id) FROM trades
        WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND exchange_time_ts IS NOT NULL GROUP BY ALL
    """)
    approx_counts = sorted(
        to_tuples(estimates.approx_distinct_trades(spark, data_folder(data)))
    )
    for (*group, estimate), (*expected_group, exact) in zip(
        approx_counts, sorted(exact_counts.fetchall()), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("data", DATASETS)
def test_approx_delay_quantiles_are_within_rank_tolerance(
    spark, data_folder, duck, data
):
    delays = dict(
        duck(data)
        .sql(f"SELECT symbol, list(delay) FROM {DELAYS} GROUP BY 1")
        .fetchall()
    )
    assert_quantiles_within(
        estimates.approx_delay_quantiles(spark, data_folder(data)),
        delays,
        [0.5, 0.95],
        0.02,
    )


@pytest.mark.parametrize("data", DATASETS)
def test_approx_size_quantiles_are_within_rank_tolerance(
    spark, data_folder, duck, data
):
    valid_size_filter = "symbol IS NOT NULL AND isfinite(size) AND size > 0"
    statement = (
        f"SELECT symbol, list(size) FROM trades WHERE {valid_size_filter} GROUP BY 1"
    )
    sizes = dict(duck(data).sql(statement).fetchall())
    assert_quantiles_within(
        estimates.approx_size_quantiles(spark, data_folder(data)),
        sizes,
        [0.5, 0.9, 0.99],
        0.002,
    )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", *DATASETS])
def test_regimes_have_low_within_cluster_variance(spark, data_folder, duck, data):
    result_df = estimates.candle_regime_clusters(spark, data_folder(data))
    select_list = "symbol, bucket_start, ln(close / open) AS log_return, ln(high / low) AS log_range, trades"
    assert_matches_sql(
        result_df.drop("regime"),
        duck(data),
        f"SELECT {select_list} FROM ({candles(USABLE, 300)})",
    )

    samples = np.array(
        to_tuples(result_df.select("log_return", "log_range", log("trades"), "regime"))
    )
    features = (samples[:, :3] - samples[:, :3].mean(0)) / samples[:, :3].std(0)
    labels = samples[:, 3].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == cluster_id].mean(0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * (features**2).sum()


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_identical_candles_are_assigned_same_regime(spark, shapes):
    rows = [
        make_trade(n, at(300 * candle_index))
        for candle_index in range(12)
        for n in range(1 + candle_index % shapes)
    ]
    assignments = to_tuples(
        regimes.cluster_regimes(make_dataframe(spark, rows))
        .select("trades", "regime")
        .distinct()
    )
    assert len(assignments) == len({regime for _, regime in assignments}) == shapes


def test_single_near_duplicate_candle_forms_fourth_cluster(spark):
    closes = [100.0, 101.0, 200.0] * 200 + [100.01]
    rows = [
        make_trade(tick, at(300 * n + tick), (100.0, close)[tick])
        for n, close in enumerate(closes)
        for tick in (0, 1)
    ]
    cluster_sizes_df = (
        regimes.cluster_regimes(make_dataframe(spark, rows)).groupBy("regime").count()
    )
    assert sorted(regime for regime, _ in to_tuples(cluster_sizes_df)) == [0, 1, 2, 3]
    assert sorted(size for _, size in to_tuples(cluster_sizes_df)) == [1, 200, 200, 200]


def test_side_classifier_predicts_holdout_without_label_leakage(
    spark, data_folder, duck
):
    trades_df = read_input(spark, data_folder("sf0.01"), "trades")
    predictions_df = estimates.trade_side_classifier(spark, data_folder("sf0.01"))
    passthrough_columns = "symbol, trade_id, exchange_time_ts, price, side"
    holdout_sql = f"SELECT {passthrough_columns} FROM {USABLE} WHERE exchange_time_ts >= '2024-03-01'"
    assert_matches_sql(
        predictions_df.drop("buy_probability", "predicted_side"),
        duck("sf0.01"),
        holdout_sql,
    )

    rows = predictions_df.collect()
    assert all(0 <= row.buy_probability <= 1 for row in rows)
    assert all(
        (row.predicted_side == "buy") == (row.buy_probability >= 0.5) for row in rows
    )
    assert (
        np.mean(
            [
                row.side == row.predicted_side
                for row in rows
                if row.side in ("buy", "sell")
            ]
        )
        >= 0.7
    )

    masked_df = trades_df.withColumn(
        "side", when(col("exchange_time_ts") < local_literal(TRAINING_END), col("side"))
    )
    assert_same_rows(
        sides.classify_sides(masked_df, TRAINING_END).drop("side"),
        predictions_df.drop("side"),
    )


def test_side_classifier_predicts_equal_probabilities_with_single_training_class(spark):
    trades_df = make_dataframe(
        spark,
        [
            make_trade(1, at(0)),
            make_trade(2, at(1), side="BUY"),
            *[make_trade(None, at(9), side=None)] * 2,
        ],
    )
    assert (
        to_tuples(
            sides.classify_sides(trades_df, at(5)).select(
                "buy_probability", "predicted_side"
            )
        )
        == [(0.5, "buy")] * 2
    )


def test_load_forecast_outperforms_constant_baseline(spark, data_folder, duck):
    forecast_df = estimates.trade_load_forecast(spark, data_folder("sf0.1"))
    expected_counts_sql = f"""
        SELECT product_id AS symbol, bucket_start, count(log_offset) AS actual_trades
        FROM (
            SELECT *, unnest(range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-01 07:00', INTERVAL 30 MINUTE))
                AS bucket_start
            FROM products
        ) LEFT JOIN trades ON symbol = product_id AND {bucket(1800)} = bucket_start GROUP BY ALL
    """
    assert_matches_sql(
        forecast_df.drop("predicted_trades"), duck("sf0.1"), expected_counts_sql
    )
    actual, predicted = np.log1p(
        to_tuples(forecast_df.select("actual_trades", "predicted_trades"))
    ).T
    assert ((actual - predicted) ** 2).mean() <= 0.7 * actual.var()


def test_load_forecast_is_deterministic_and_has_no_lookahead(spark, data_folder):
    trades_df, products_df = (
        read_input(spark, data_folder("awkward"), name)
        for name in ("trades", "products")
    )
    cutoff = local_literal(TRAINING_END + timedelta(hours=3))

    def forecast_until_cutoff(history_df):
        forecast_df = load.forecast_load(
            history_df, products_df, TRAINING_END, FORECAST_END
        )
        return sorted(
            to_tuples(
                forecast_df.filter(col("bucket_start") <= cutoff).drop("actual_trades")
            )
        )

    forecasts = forecast_until_cutoff(trades_df)
    assert forecasts == forecast_until_cutoff(
        trades_df.filter(col("exchange_time_ts") < cutoff).repartition(5)
    )
    assert all(0 <= predicted < np.inf for _, _, predicted in forecasts)


def test_load_forecast_uses_full_history_and_outlier_timestamp_adds_one_bucket(spark):
    timestamps = [
        TRAINING_END - timedelta(days=10, minutes=-5 * n) for n in range(576)
    ] + [datetime(1970, 1, 1)]
    input_dfs = make_dataframe(
        spark, [make_trade(n, ts) for n, ts in enumerate(timestamps)]
    ), products(spark, "BTC-USD")
    assert (
        load.build_load_features(*input_dfs, TRAINING_END, FORECAST_END, 1800).count()
        == 1 + 96 + 14
    )
    forecasts = load.forecast_load(*input_dfs, TRAINING_END, FORECAST_END).collect()
    assert [row.predicted_trades for row in forecasts] == pytest.approx([6] * 14)


def test_injected_anomalies_are_flagged_with_reason(spark):
    def make_candle_trades(
        candle_index, count=3, spike=1.0, size=1.0, symbol="BTC-USD"
    ):
        prices = [100.0, 100.1 * spike, *[100.05] * (count - 2)]
        return [
            make_trade(n, at(300 * candle_index + n), price, size=size, symbol=symbol)
            for n, price in enumerate(prices)
        ]

    historical_trades = [
        row
        for i in range(-60, 0)
        for row in make_candle_trades(i, 3 + i % 2, 9 if i == -7 else 1)
    ]
    new_trades = (
        make_candle_trades(0)
        + make_candle_trades(1, spike=3)
        + make_candle_trades(2, count=90)
        + make_candle_trades(3, size=1e4)
        + make_candle_trades(4, symbol="NEW-USD")
    )
    scored_rows = (
        anomalies.score_candles(
            make_dataframe(spark, historical_trades + new_trades), at(0)
        )
        .orderBy("bucket_start")
        .collect()
    )
    assert [row.is_anomaly and row.reason for row in scored_rows] == [
        False,
        "range",
        "trades",
        "trade_value",
        False,
    ]
    assert [row.baseline for row in scored_rows] == ["symbol"] * 4 + ["market"]


def test_bad_ticks_are_flagged_with_low_overall_anomaly_rate(spark, data_folder):
    scored_rows = estimates.candle_anomaly_scores(spark, data_folder("sf0.1")).collect()
    spike_flags = [row.is_anomaly for row in scored_rows if row.log_range > 0.5]
    assert spike_flags and all(spike_flags)
    assert np.mean([row.is_anomaly for row in scored_rows]) < 0.03


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_preview_returns_source_rows_and_total_count(spark, data_folder, duck, data):
    source_row_counts = Counter(
        map(repr, duck(data).sql("SELECT * FROM trades").fetchall())
    )
    preview_rows = to_tuples(audits.preview_trades(spark, data_folder(data)))
    assert [row[-1] for row in preview_rows] == [source_row_counts.total()] * 20
    assert Counter(repr(row[:-1]) for row in preview_rows) <= source_row_counts


def test_scan_profile_covers_all_partitions_and_rows(spark, data_folder, duck):
    profile = audits.scan_partition_profile(spark, data_folder("awkward")).collect()
    for source in ("trade_log", "trades"):
        partitions = [row for row in profile if row.source == source]
        assert sorted(row.piece for row in partitions) == list(
            range(partitions[0].pieces)
        )
        [(total_rows,)] = (
            duck("awkward").sql(f"SELECT count(*) FROM {source}").fetchall()
        )
        assert sum(row.row_count for row in partitions) == total_rows
        assert np.mean([row.load_ratio for row in partitions]) == pytest.approx(1)
