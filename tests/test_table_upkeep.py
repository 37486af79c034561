"""Test table archiving, append rollback, version expiry and catalog lookup."""

from datetime import timedelta
from pathlib import Path

import pytest

from tapewick import schemas
from tapewick.functions.times import utc_now
from tapewick.maintenance import inspection
from tapewick.maintenance.archive import open_archive_table, archive_old_hours
from tapewick.maintenance.retention import DEFAULT_RETENTION, expire_table_versions
from tapewick.maintenance.undo import find_commit_by_note, undo_append
from tapewick.sources.commits import Commit, WriteResult
from tapewick.sources.named_catalogs import NamedCatalog, open_table, session_settings
from tapewick.sources.table import ParquetTable, VersionExpired
from tapewick.sources.warehouse import Warehouse
from tests.builders import NOON, at, list_data_files, make_dataframe, make_trade
from tests.comparing import assert_same_rows, to_tuples

OLD = make_trade(1, at(-60 * 3600))
LAST_OLD = make_trade(2, at(-48 * 3600 - 1))
FIRST_KEPT = make_trade(3, at(-48 * 3600))
UNTIMED = make_trade(4, None)


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "trades"), schemas.NARROW_TRADE)


@pytest.fixture
def archive(table, tmp_path) -> ParquetTable:
    return open_archive_table(table, str(tmp_path / "archive"))


def crash(*arguments):
    raise OSError("made-up crash")


def test_archiving_is_idempotent_and_moves_late_duplicates(spark, table, archive):
    table.append(make_dataframe(spark, [OLD, OLD, LAST_OLD, FIRST_KEPT, UNTIMED]))
    retained_files = list_data_files(table.location)[FIRST_KEPT["hour_id"]]
    assert [archive_old_hours(table, archive, NOON) for _ in range(2)] == [3, 0]
    table.append(make_dataframe(spark, [OLD]))
    assert archive_old_hours(table, archive, at(60)) == 1
    assert_same_rows(table.read(), make_dataframe(spark, [FIRST_KEPT, UNTIMED]))
    assert_same_rows(
        archive.read().select("trade_id", "archived_at"),
        [(1, NOON), (1, NOON), (2, NOON), (1, at(60))],
    )
    assert list_data_files(table.location)[FIRST_KEPT["hour_id"]] == retained_files


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    spark, table, archive, monkeypatch
):
    make_dataframe(spark, [OLD, OLD, LAST_OLD]).write.partitionBy("hour_id").parquet(
        table.location
    )
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up crash"
    ):
        patched.setattr(ParquetTable, "empty_partitions", crash)
        archive_old_hours(table, archive, NOON)
    for file in Path(archive.location, f"hour_id={LAST_OLD['hour_id']}").iterdir():
        file.unlink()
    table.append(make_dataframe(spark, [OLD]))
    assert archive_old_hours(table, archive, NOON) == 2
    assert table.read().isEmpty()
    assert_same_rows(archive.read().select("trade_id"), [(1,), (1,), (1,), (2,)])


def test_source_rows_are_not_deleted_unless_archived(
    spark, table, archive, monkeypatch
):
    table.append(make_dataframe(spark, [OLD]))
    monkeypatch.setattr(ParquetTable, "append", lambda *arguments: WriteResult(1))
    with pytest.raises(RuntimeError, match="lacks rows"):
        archive_old_hours(table, archive, NOON)
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="own archive"):
        open_archive_table(table, f"file:{table.location}")


def test_undo_recovers_from_crash_and_preserves_other_commits_and_partitions(
    spark, table, monkeypatch
):
    table.append(make_dataframe(spark, [OLD, FIRST_KEPT]))
    table.append(make_dataframe(spark, [OLD, LAST_OLD, UNTIMED]), Commit("mistake"))
    table.append(make_dataframe(spark, [UNTIMED]))
    retained_files = list_data_files(table.location)[FIRST_KEPT["hour_id"]]
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="made-up crash"
    ):
        patched.setattr(ParquetTable, "empty_partitions", crash)
        undo_append(table, find_commit_by_note(table, "mistake"))
    undo_append(table, find_commit_by_note(table, "mistake"))
    assert_same_rows(table.read(), make_dataframe(spark, [OLD, FIRST_KEPT, UNTIMED]))
    files_after_undo = list_data_files(table.location)
    assert undo_append(table, find_commit_by_note(table, "mistake")) == []
    assert (
        list_data_files(table.location) == files_after_undo
        and files_after_undo[FIRST_KEPT["hour_id"]] == retained_files
    )


def test_undo_rejects_ambiguous_notes_and_non_append_commits(spark, table):
    table.replace(make_dataframe(spark, [OLD]), Commit("load", id="first"))
    table.append(make_dataframe(spark, [OLD]), Commit("load"))
    with pytest.raises(ValueError, match="several commits"):
        find_commit_by_note(table, "load")
    with pytest.raises(ValueError, match="only an append"):
        undo_append(table, "first")


def test_versions_past_retention_expire_except_latest(spark, table):
    for _ in range(2):
        table.append(make_dataframe(spark, [OLD]))
    (first_commit_ts,), (latest_commit_ts,) = to_tuples(
        inspection.history(table).select("committed_at")
    )
    expire_table_versions(table, first_commit_ts + DEFAULT_RETENTION)
    assert table.read_as_of(first_commit_ts).count() == 1
    for now in (
        first_commit_ts + DEFAULT_RETENTION + timedelta.resolution,
        utc_now() + timedelta(days=9),
    ):
        expire_table_versions(table, now)
        with pytest.raises(VersionExpired):
            ParquetTable.open(spark, table.location).read_as_of(
                latest_commit_ts - timedelta.resolution
            )
        assert table.read_as_of(latest_commit_ts).count() == 2


def test_catalogs_isolate_tables_and_reject_unknown_names(spark, tmp_path):
    catalogs = [
        NamedCatalog.parse(f"{name}=parquet:{tmp_path / name}")
        for name in ("lake", "mirror")
    ]
    make_dataframe(spark, [OLD, UNTIMED]).write.partitionBy("hour_id").parquet(
        str(tmp_path / "lake/market/trades")
    )
    Warehouse(spark, catalogs[1].location).table(
        "market.trades", schemas.PRODUCT, None
    ).create()
    (tmp_path / "lake/market/notes").mkdir()
    paths_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        inspection.describe_catalogs(spark, catalogs).drop("location", "size_in_bytes"),
        [
            ("lake", "market", "trades", 11, "hour_id", 2, OLD["exchange_time_ts"], 2),
            ("mirror", "market", "trades", 2, None, 0, None, 0),
        ],
    )
    assert sorted(tmp_path.rglob("*")) == paths_before
    expected_errors = {
        "pond.market.trades": "no catalog",
        "lake.market.notes": "no table",
        "a.b": "expected",
    }
    for table_name, error_message in expected_errors.items():
        with pytest.raises(ValueError, match=error_message):
            open_table(spark, catalogs, table_name)


def test_session_settings_configure_catalog_connectors():
    settings = session_settings(
        [NamedCatalog.parse("lake=iceberg:gs://bucket/lake")], ["delta"]
    )
    assert settings["spark.sql.catalog.lake.warehouse"] == "gs://bucket/lake"
    assert (
        "Iceberg" in settings["spark.sql.extensions"]
        and "Delta" in settings["spark.sql.extensions"]
    )
    assert session_settings([NamedCatalog("lake", "/lake")], ["parquet"]) == {}
