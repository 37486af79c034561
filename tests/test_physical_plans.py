"""Test the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from tapewick import schemas
from tapewick.maintenance import candle_store
from tapewick.operators import candles, offsets, records
from tapewick.plans import audits, bars, dashboard, indicators, inventory, log, pairs
from tapewick.sources import scratch
from tapewick.sources.dataset import read_input
from tapewick.sources.table import ParquetTable
from tests.builders import NOON, make_dataframe, make_trade
from tests.comparing import get_physical_plan


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def session(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return verbose_session


def test_dashboard_pushes_down_filters_and_shuffles_partial_aggregates_once(
    session, data_folder
):
    plan = get_physical_plan(
        dashboard.dashboard_candles(session, data_folder("sf0.001"))
    )
    assert (
        "EqualTo(symbol,BTC-USD)" in plan
        and "GreaterThanOrEqual(exchange_time_ts" in plan
    )
    assert "ingest_time" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_min" in plan


def test_lookback_prunes_hour_partitions(session, tmp_path):
    table = ParquetTable(session, str(tmp_path), schemas.NARROW_TRADE)
    table.append(make_dataframe(session, [make_trade()]))
    plan = get_physical_plan(
        candles.recent_candles(table.read(), None, clock=NOON, prune_hours=True)
    )
    assert re.search(r"PartitionFilters: \[[^]]*hour_id#\d+ >= 2024030106", plan)


def test_filters_on_parsed_fields_do_not_repeat_parsing(session, data_folder):
    trades_df = records.parse_trades(
        read_input(session, data_folder("sf0.001"), "trade_log"),
        "symbol",
        "price",
        "size",
    )
    base_plan = get_physical_plan(trades_df)
    filtered_plan = get_physical_plan(
        trades_df.filter("price > 0 AND size > 0 AND exchange_time_ts IS NOT NULL")
    )
    assert base_plan.count("from_json") == filtered_plan.count("from_json") > 0
    assert base_plan.count("RLIKE") == filtered_plan.count("RLIKE") > 0


@pytest.mark.parametrize(
    "query",
    [
        pairs.pair_prices,
        pairs.pair_prices_sql,
        indicators.candle_ema,
        indicators.candle_rsi,
        indicators.moving_price_bands,
        indicators.running_vwap,
        audits.trade_id_gaps,
        audits.market_silences,
        audits.ingest_delay_report,
    ],
)
def test_trades_are_scanned_at_most_once(session, data_folder, query):
    plan = get_executed_plan(query(session, data_folder("sf0.01")))
    assert len(re.findall(r"FileScan.*trades\.parquet", plan)) <= 1


def test_batch_metrics_scan_large_log_once(session, data_folder, monkeypatch):
    plans = []
    original_materialize = scratch.materialize

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(scratch, "materialize", capture_plan_and_materialize)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 100)
    plans.append(
        get_physical_plan(log.micro_batch_metrics(session, data_folder("sf0.001")))
    )
    assert len(re.findall(r"FileScan.*trade_log\.parquet", "".join(plans))) == 1


@pytest.mark.parametrize(
    "query",
    [
        bars.tick_bars,
        indicators.running_vwap,
        audits.trade_id_gaps,
        log.late_arrivals,
        inventory.table_history,
    ],
)
def test_only_chunk_summaries_are_windowed_by_key_alone(session, data_folder, query):
    plan = get_physical_plan(query(session, data_folder("sf0.001")))
    window_specs = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan
    )
    assert window_specs and all("_chunk_" in spec for spec in window_specs)


@pytest.mark.parametrize(("threshold", "is_broadcast"), [(5_000, True), (100, False)])
def test_summary_broadcast_depends_on_actual_size(
    session, data_folder, threshold, is_broadcast
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    log_df, saved_offsets_df = (
        read_input(session, data_folder("sf0.1"), name)
        for name in ("trade_log", "saved_offsets")
    )
    plan = get_physical_plan(
        offsets.with_position(log_df, offsets.committed_positions(saved_offsets_df))
    )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def get_pushed_filters(plan: str, table_name: str) -> list[str]:
    return re.findall(
        rf"FileScan.*{table_name}\.parquet.*PushedFilters: (.*), ReadSchema", plan
    )


def test_replay_pushes_down_offset_bounds(session, data_folder):
    session.conf.set("spark.sql.maxMetadataStringLength", "20000")
    [pushed_filters] = get_pushed_filters(
        get_physical_plan(log.replay_offset_range(session, data_folder("sf0.01"))),
        "trade_log",
    )
    assert (
        "GreaterThanOrEqual(log_offset" in pushed_filters
        and "LessThan(log_offset" in pushed_filters
    )


@pytest.mark.parametrize("query", [dashboard.ticker_24h, dashboard.gap_filled_candles])
def test_historical_trades_are_scanned_only_for_products_without_recent_price(
    session, data_folder, query
):
    recent_filters, historical_filters = get_pushed_filters(
        get_physical_plan(query(session, data_folder("sf0.1"))), "trades"
    )
    assert re.search(r"GreaterThan(OrEqual)?\(exchange_time_ts", recent_filters)
    assert "In(symbol" in historical_filters and "BTC-USD" not in historical_filters


def test_candle_refresh_scans_only_affected_time_ranges(
    session, data_folder, tmp_path, monkeypatch
):
    plans = []
    trades_df = read_input(session, data_folder("sf0.001"), "trades")
    monkeypatch.setattr(
        candle_store,
        "upsert",
        lambda table, df, keys: plans.append(get_physical_plan(df)),
    )
    candle_table = ParquetTable(session, str(tmp_path), candle_store.REFRESHED_CANDLE)
    candle_store.recompute_affected_candles(
        candle_table, trades_df, make_dataframe(session, [make_trade()])
    )
    [pushed_filters] = get_pushed_filters(plans[0], "trades")
    assert (
        "GreaterThanOrEqual(exchange_time_ts,2024-03-01T12:00)" in pushed_filters
        and "LessThanOrEqual(exchange" in pushed_filters
    )
