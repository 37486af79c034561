from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit, xxhash64

from tapewick import schemas
from tapewick.functions.times import utc_now
from tapewick.maintenance import inspection
from tapewick.sources import catalog
from tapewick.sources.commits import Commit
from tapewick.sources.lakehouse import read_path
from tapewick.sources.table import ParquetTable, VersionExpired
from tapewick.sources.warehouse import Warehouse
from tests.builders import at, list_data_files, make_dataframe, make_trade
from tests.comparing import assert_same_rows, to_tuples

ROWS = [
    make_trade(1),
    make_trade(1),
    make_trade(2, at(3600)),
    make_trade(3, None, symbol=None),
]


@pytest.fixture(params=["by location", "by name"])
def table(request, spark, tmp_path) -> ParquetTable:
    if request.param == "by name":
        return (
            Warehouse(spark, str(tmp_path / "a b"))
            .table("market.trades", schemas.NARROW_TRADE)
            .create()
        )
    return ParquetTable(spark, str(tmp_path / "a b"), schemas.NARROW_TRADE).create()


def ids(df) -> list[int]:
    return sorted(trade_id for (trade_id,) in to_tuples(df.select("trade_id")))


def test_appended_rows_round_trip_and_are_readable_by_other_engines(spark, table):
    assert table.append(make_dataframe(spark, ROWS)).row_count == 4
    assert_same_rows(table.create().read(), make_dataframe(spark, ROWS))
    assert_same_rows(
        ParquetTable.open(spark, table.location).read(), make_dataframe(spark, ROWS)
    )
    assert duckdb.sql(
        f"SELECT count(*) FROM '{table.location}/**/*.parquet'"
    ).fetchall() == [(4,)]


def test_empty_append_is_noop(spark, table):
    assert table.append(make_dataframe(spark, [])).row_count == 0
    assert table.is_empty()
    assert inspection.history(table).isEmpty()
    assert to_tuples(
        inspection.detail(table).select("commits", "row_count", "file_count")
    ) == [(0, 0, 0)]


def test_retry_appends_only_missing_rows(spark, table):
    table.append(make_dataframe(spark, ROWS[:1]), Commit(id="another write"))
    table.append(make_dataframe(spark, [ROWS[0], ROWS[3]]), Commit(id="batch"))
    assert (
        table.append(
            make_dataframe(spark, ROWS), Commit(id="batch", is_retry=True)
        ).row_count
        == 2
    )
    assert (
        table.append(
            make_dataframe(spark, ROWS), Commit(id="batch", is_retry=True)
        ).row_count
        == 0
    )
    assert ids(table.read()) == [1, 1, 1, 2, 3]


def test_uncommitted_files_from_killed_write_are_never_visible(spark, table):
    table.append(make_dataframe(spark, ROWS), Commit(id="batch"))
    # Move the files back to the staging directory to simulate a task commit without a job commit.
    staging_dir = Path(table.location, "_temporary/0/task_202403010000_0001_m_000000")
    staging_dir.mkdir(parents=True)
    for partition_dir in Path(table.location).glob("hour_id=*"):
        partition_dir.rename(staging_dir / partition_dir.name)
    table.append(make_dataframe(spark, ROWS), Commit(id="batch", is_retry=True))
    assert ids(table.read()) == [1, 1, 2, 3]


def test_retry_registers_partitions_missing_from_catalog(spark, table):
    replace(table, name=None).append(make_dataframe(spark, ROWS), Commit(id="batch"))
    table.append(make_dataframe(spark, ROWS), Commit(id="batch", is_retry=True))
    assert ids(table.read()) == [1, 1, 2, 3]


def test_partition_discovery_handles_edge_case_values(spark, table):
    hours = ["0001010100", "a/b=c", "50% *{x,y}?", "é", "", None]
    table.append(
        make_dataframe(
            spark, [make_trade(n, hour_id=hour) for n, hour in enumerate(hours)]
        )
    )
    assert set(table.partitions()) == set(hours)
    for hour in hours:
        assert to_tuples(
            table.read_with_lineage([hour, "absent"]).select("hour_id")
        ) == [(hour,)]


def test_read_from_prunes_older_partitions(spark, table):
    write_result = table.append(make_dataframe(spark, ROWS))
    assert write_result.partitions == {"2024030112", "2024030113", None}
    recent_df = table.read_from("2024030113")
    assert ids(recent_df) == [2] and len(recent_df.inputFiles()) == 1


def test_replace_removes_existing_rows_and_partitions(spark, table):
    table.append(make_dataframe(spark, ROWS))
    before_replace = utc_now()
    table.replace(make_dataframe(spark, [make_trade(9, at(7200))]))
    assert ids(table.read()) == [9]
    assert list(list_data_files(table.location)) == ["2024030114"]
    with pytest.raises(VersionExpired):
        table.read_as_of(before_replace)


def test_time_travel_reads_versions_until_they_expire(spark, table):
    timestamps = [utc_now()]
    for version in range(3):
        table.append(
            make_dataframe(spark, [make_trade(version)] * (version + 1)),
            Commit(f"load {version}"),
        )
        timestamps.append(utc_now())
    assert [table.read_as_of(timestamp).count() for timestamp in timestamps] == [
        0,
        1,
        3,
        6,
    ]
    history_columns = ["table_version", "operation", "row_count", "commit_note"]
    assert to_tuples(inspection.history(table).select(*history_columns)) == [
        (n, "append", n + 1, f"load {n}") for n in range(3)
    ]

    table.expire_versions(timestamps[3])
    table.expire_versions(timestamps[0])
    assert to_tuples(inspection.history(table).select("table_version")) == [(2,)]
    assert table.read().count() == table.read_as_of(timestamps[3]).count() == 6
    with pytest.raises(VersionExpired):
        table.read_as_of(timestamps[2])


def test_table_detail_matches_files_on_disk(spark, table):
    table.append(make_dataframe(spark, ROWS))
    table.append(make_dataframe(spark, ROWS[:1]))
    detail = inspection.detail(table).first()
    file_sizes = [
        file.stat().st_size for file in Path(detail.location).rglob("*.parquet")
    ]
    assert (
        detail.partition_columns,
        detail.commits,
        detail.row_count,
        detail.partition_count,
    ) == ("hour_id", 2, 5, 3)
    assert (detail.file_count, detail.size_in_bytes, detail.max_mb) == (
        len(file_sizes),
        sum(file_sizes),
        max(file_sizes) / 2**20,
    )


def test_rewrite_can_move_rows_to_new_partition(spark, table):
    table.append(make_dataframe(spark, ROWS))
    moved_df = table.read_with_lineage([None]).withColumn("hour_id", lit("2024030120"))
    table.rewrite_partitions(moved_df, [None, "2024030120"])
    assert_same_rows(
        table.read().filter("trade_id = 3").select("hour_id"), [("2024030120",)]
    )
    assert ids(table.read()) == [1, 1, 2, 3]
    assert not list(Path(table.location, "_rewrites").iterdir())


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), alias="Lake")
    assert warehouse.namespaces() == []
    catalog_table = warehouse.table("market.trades", schemas.NARROW_TRADE)
    catalog_table.append(make_dataframe(spark, ROWS))
    spark.sql("DROP NAMESPACE lake_market CASCADE")
    assert ids(catalog_table.create().read()) == [1, 1, 2, 3]
    spark.sql("DROP NAMESPACE lake_market CASCADE")
    assert ids(warehouse.read("market.trades")) == [1, 1, 2, 3]
    assert warehouse.namespaces() == ["market"]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    range_df = session.range(0, 100_000, numPartitions=8)
    skewed_df = range_df.select(xxhash64("id").alias("id"), lit("hot").alias("hour_id"))
    ParquetTable(session, str(tmp_path), skewed_df.schema).append(skewed_df)
    assert len(list_data_files(tmp_path)["hot"]) > 1


def test_table_name_registered_at_another_location_is_rejected(spark, tmp_path):
    catalog_table = (
        Warehouse(spark, str(tmp_path))
        .table("market.trades", schemas.NARROW_TRADE)
        .create()
    )
    with pytest.raises(ValueError, match="lies at"):
        replace(catalog_table, location=str(tmp_path / "elsewhere")).append(
            make_dataframe(spark, ROWS)
        )


def test_writes_to_file_sink_directory_are_rejected(spark, table):
    table.append(make_dataframe(spark, ROWS))
    files_before = list_data_files(table.location)
    null_partition_df = table.read_with_lineage([None])
    Path(table.location, "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        table.append(make_dataframe(spark, ROWS))
    with pytest.raises(ValueError, match="file sink"):
        table.rewrite_partitions(null_partition_df, [None])
    assert list_data_files(table.location) == files_before


def test_externally_written_rows_are_visible_in_every_version(spark, tmp_path):
    make_dataframe(spark, ROWS).write.partitionBy("hour_id").parquet(
        str(tmp_path / "trades")
    )
    existing_table = ParquetTable.open(spark, str(tmp_path / "trades"))
    before_append = utc_now()
    existing_table.append(make_dataframe(spark, [make_trade(9)]))
    assert (
        ids(existing_table.read_as_of(before_append)),
        ids(existing_table.read()),
    ) == ([1, 1, 2, 3], [1, 1, 2, 3, 9])


def test_append_with_mismatched_partition_column_is_rejected(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), schemas.NARROW_TRADE)
    table.append(make_dataframe(spark, ROWS))
    with pytest.raises(ValueError, match="not partitioned by symbol"):
        replace(table, partition_column="symbol").append(make_dataframe(spark, ROWS))


def test_rewrites_and_retries_register_only_affected_partitions(
    spark, table, monkeypatch
):
    table.append(make_dataframe(spark, ROWS), Commit(id="batch"))
    monkeypatch.setattr(
        catalog,
        "refresh_table",
        lambda *_, **__: pytest.fail("every partition was listed"),
    )
    table.append(make_dataframe(spark, ROWS), Commit(id="batch", is_retry=True))
    table.rewrite_partitions(table.read_with_lineage([None]), [None])
    assert ids(table.read()) == [1, 1, 2, 3]


def test_read_path_preserves_hour_id_as_string(spark, table):
    trades_df = make_dataframe(
        spark, [make_trade(1, hour_id="0001010100"), make_trade(2, None)]
    )
    table.append(trades_df)
    assert_same_rows(
        read_path(spark, table.location, "parquet").select(trades_df.columns), trades_df
    )
