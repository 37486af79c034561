import threading
import uuid
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tapewick.maintenance import inspection
from tapewick.streaming import service
from tapewick.streaming.runner import BatchReport
from tapewick.streaming.service import Settings, TableMaintenance, run_service
from tests.builders import (
    at,
    list_data_files,
    deliver,
    make_dataframe,
    to_utc,
    make_record,
    make_trade,
)

REQUIRED_ENV = {
    "TAPEWICK_SOURCE": "log",
    "TAPEWICK_TABLE": "market.trades",
    "TAPEWICK_CHECKPOINT": "checkpoint",
}


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return settings for three micro-batches, each with a closed-hour trade, an open-hour trade and a malformed record."""
    for batch_id in range(3):
        payloads = [make_trade(batch_id, at(-3600)), make_trade(batch_id, at(0)), b"{x"]
        deliver(
            tmp_path / "log",
            [
                make_record(3 * batch_id + i, payload)
                for i, payload in enumerate(payloads)
            ],
        )
    table_name = f"market_{uuid.uuid4().hex}.trades"
    overrides = {"trigger_seconds": None, "batch_limit": 1, "compaction_seconds": 0}
    return Settings(
        str(tmp_path / "log"), table_name, str(tmp_path / "checkpoint"), **overrides
    )


def half_past_noon():
    return to_utc(at(1800))


def count_files_per_partition(table) -> list[int]:
    return [
        len(files)
        for _, files in sorted(
            list_data_files(table.location.removeprefix("file:")).items()
        )
    ]


def test_default_settings():
    config = Settings.from_environment(REQUIRED_ENV)
    assert (
        config.trigger_seconds,
        config.compaction_seconds,
        config.retention_minutes,
    ) == (30, 600, 90)
    assert (config.starting_offsets, config.time_zone) == ("earliest", "Asia/Bangkok")


@pytest.mark.parametrize(
    "wrong", [{"TAPEWICK_TABLE": ""}, {"TAPEWICK_TRIGGER_SECONDS": "soon"}]
)
def test_invalid_setting_error_includes_variable_name(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings.from_environment(REQUIRED_ENV | wrong)


def test_late_rows_are_preserved_in_already_compacted_partitions(spark, settings):
    table = run_service(spark, settings, half_past_noon)
    assert spark.table(settings.table).count() == 9
    assert count_files_per_partition(table) == [1, 3, 3]
    deliver(Path(settings.source), [make_record(9, make_trade(9, at(-3600)))])
    run_service(spark, settings, half_past_noon)
    assert spark.table(settings.table).count() == 10
    assert count_files_per_partition(table) == [1, 3, 3]


def test_micro_batch_is_written_during_compaction_preparation(
    spark, settings, monkeypatch
):
    row_counts = []

    def ingest_late_trade(step) -> None:
        for query in spark.streams.active:
            deliver(Path(settings.source), [make_record(9, make_trade(9, at(-3600)))])
            for _ in range(2):
                query.processAllAvailable()
            row_counts.append(spark.table(settings.table).count())
            query.stop()

    monkeypatch.setattr(service, "UPKEEP_CHECK_SECONDS", 1)
    monkeypatch.setattr(
        service, "compact", partial(service.compact, on_prepared=ingest_late_trade)
    )
    table = run_service(spark, replace(settings, trigger_seconds=0.1), half_past_noon)
    assert row_counts == [10] == [table.read().count()]
    assert count_files_per_partition(table) == [1, 3, 3]


def test_maintenance_respects_interval_and_runs_on_shutdown(
    spark, settings, monkeypatch
):
    cutoff_hours = []
    monkeypatch.setattr(
        service,
        "compact",
        lambda table, before_hour, **kwargs: cutoff_hours.append(before_hour) or [],
    )
    run_service(spark, replace(settings, compaction_seconds=600), half_past_noon)
    assert cutoff_hours == ["2024030112"]


def test_compaction_failure_is_logged_and_does_not_stop_ingest_or_expiry(
    spark, settings, monkeypatch, caplog
):
    def fail_compaction(*args, **kwargs):
        raise OSError("made-up failure")

    monkeypatch.setattr(service, "compact", fail_compaction)
    table = run_service(spark, replace(settings, retention_minutes=0))
    assert table.read().count() == 9
    assert "made-up failure" in caplog.text
    assert [row.table_version for row in inspection.history(table).collect()] == [2]


def test_subsequent_maintenance_checks_only_newly_written_partitions(
    spark, settings, monkeypatch
):
    requested_partitions = []
    table = settings.open_table(spark)
    monkeypatch.setattr(
        service,
        "compact",
        lambda table, before_hour, among, write_lock: requested_partitions.append(among)
        or [],
    )
    table.append(make_dataframe(spark, [make_trade(7, at(-7200))]))
    timestamps = iter([half_past_noon(), half_past_noon(), to_utc(at(3600))])
    maintenance = TableMaintenance(table, settings, lambda: next(timestamps))
    for batch_id in range(3):
        maintenance.after_batch(
            BatchReport(
                batch_id,
                half_past_noon(),
                3,
                frozenset({"2024030111", "2024030112", None}),
            )
        )
        maintenance.run_if_due()
    assert requested_partitions == [
        {"2024030110", "2024030111"},
        {"2024030111"},
        {"2024030111", "2024030112"},
    ]


def test_hour_partition_is_compacted_when_it_closes_while_source_is_idle(
    spark, settings, monkeypatch
):
    def fake_clock() -> datetime:
        if (
            threading.current_thread() is not threading.main_thread()
            or spark.table(settings.table).count() < 9
        ):
            return half_past_noon()
        spark.streams.active[0].stop()
        return to_utc(at(3600))

    monkeypatch.setattr(service, "UPKEEP_CHECK_SECONDS", 1)
    table = run_service(spark, replace(settings, trigger_seconds=0.1), fake_clock)
    assert count_files_per_partition(table)[:2] == [1, 1]


def test_iceberg_warehouse_is_configured_for_catalog_in_table_name():
    iceberg_env = {
        "TABLE": "lake.market.trades",
        "TABLE_FORMAT": "iceberg",
        "ICEBERG_WAREHOUSE": "/lake",
    }
    config = Settings.from_environment(
        REQUIRED_ENV
        | {f"TAPEWICK_{name}": value for name, value in iceberg_env.items()}
    )
    assert config.session_settings()["spark.sql.catalog.lake.warehouse"] == "/lake"
    assert Settings.from_environment(REQUIRED_ENV).session_settings() == {}
