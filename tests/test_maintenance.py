import math
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    count,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tapewick import schemas
from tapewick.functions.times import utc_now
from tapewick.maintenance import (
    backfill,
    candle_store,
    compaction,
    inspection,
    replication,
)
from tapewick.maintenance.compaction import compact
from tapewick.maintenance.upsert import upsert
from tapewick.operators import candles
from tapewick.plans import bars, inventory, pairs, tables
from tapewick.sources.dataset import read_input
from tapewick.sources.table import ParquetTable
from tapewick.sources.warehouse import Warehouse
from tests.builders import (
    at,
    list_data_files,
    deliver,
    make_dataframe,
    create_log_df,
    make_record,
    make_trade,
)
from tests.comparing import assert_same_rows, to_tuples

TEN, ELEVEN, TWELVE, THIRTEEN = (f"20240301{hour}" for hour in range(10, 14))
NULL_HOUR_PARTITION = "__HIVE_DEFAULT_PARTITION__"
HOURLY_TRADES = [
    make_trade(1, at(-7200)),
    make_trade(2, at(-3600)),
    make_trade(3, at(0)),
    make_trade(4, at(3600)),
    make_trade(5, None),
]


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "trades"), schemas.NARROW_TRADE)


@pytest.fixture
def fragmented(spark, table) -> ParquetTable:
    for _ in range(3):
        table.append(make_dataframe(spark, HOURLY_TRADES))
    return table


def get_changed_partitions(files_before: dict, table: ParquetTable) -> set[str]:
    files_after = list_data_files(table.location)
    return {
        hour
        for hour in files_before.keys() | files_after.keys()
        if files_before.get(hour) != files_after.get(hour)
    }


def test_compaction_rewrites_only_closed_partitions_and_is_idempotent(
    spark, fragmented
):
    files_before = list_data_files(fragmented.location)
    commits = to_tuples(inspection.history(fragmented))
    snapshot_time = utc_now()
    assert compact(fragmented, TWELVE, min_input_files=4) == []
    assert compact(fragmented, TWELVE) == [TEN, ELEVEN]
    assert get_changed_partitions(files_before, fragmented) == {TEN, ELEVEN}
    file_counts = {
        hour: len(files) for hour, files in list_data_files(fragmented.location).items()
    }
    assert file_counts == {
        TEN: 1,
        ELEVEN: 1,
        TWELVE: 3,
        THIRTEEN: 3,
        NULL_HOUR_PARTITION: 3,
    }
    assert_same_rows(
        fragmented.read_as_of(snapshot_time), make_dataframe(spark, HOURLY_TRADES * 3)
    )
    assert to_tuples(inspection.history(fragmented)) == commits
    assert compact(fragmented, TWELVE) == []


def test_compaction_supports_partition_filter_and_batching(spark, fragmented):
    files_before = list_data_files(fragmented.location)
    assert compact(
        fragmented, THIRTEEN, among=[TEN, TWELVE, THIRTEEN], files_per_step=1
    ) == [TEN, TWELVE]
    assert get_changed_partitions(files_before, fragmented) == {TEN, TWELVE}
    assert_same_rows(fragmented.read(), make_dataframe(spark, HOURLY_TRADES * 3))


def test_compaction_splits_large_partition_to_target_file_size(
    spark, table, data_folder
):
    trades_df = read_input(spark, data_folder("sf0.01"), "trades").withColumn(
        "hour_id", lit(TEN)
    )
    table.append(trades_df)
    target_bytes = 100_000
    assert compact(table, TWELVE, target_bytes, min_input_files=1) == [TEN]
    partition_stats = inspection.files_per_partition(table).first()
    assert partition_stats.largest_file_bytes <= 2 * target_bytes
    assert (
        1
        < partition_stats.file_count
        < 2 * math.ceil(partition_stats.size_in_bytes / target_bytes)
    )
    assert_same_rows(table.read(), trades_df)
    assert compact(table, TWELVE, target_bytes, min_input_files=1) == []
    files = Path(table.location).rglob("*.parquet")
    symbols = sum(
        sorted(pq.read_table(file)["symbol"].drop_null().to_pylist() for file in files),
        [],
    )
    assert symbols == sorted(symbols)


def test_compaction_splits_skewed_partition_evenly(spark, table):
    large_trades = [
        make_trade(
            n, at(-7200), symbol="A", ingest_time=random.Random(n).randbytes(500).hex()
        )
        for n in range(400)
    ]
    table.append(make_dataframe(spark, large_trades + [HOURLY_TRADES[0]] * 4000))
    compact(table, TWELVE, target_file_bytes=100_000, min_input_files=1)
    assert inspection.files_per_partition(table).first().largest_file_bytes < 180_000
    assert table.read().count() == 4400


def test_small_file_overhead_does_not_inflate_output_file_count(spark, table):
    for trade_id in range(12):
        table.append(make_dataframe(spark, [make_trade(trade_id, at(-7200))]))
    compact(table, TWELVE, target_file_bytes=15_000)
    assert len(list_data_files(table.location)[TEN]) == 1


def test_compaction_limits_input_bytes_per_shuffle_task(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    # Simulate a large table, where the core count does not reduce the input split size.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    noise_cols = [xxhash64("id", lit(n)).alias(f"noise_{n}") for n in range(8)]
    source_df = session.range(640_000, numPartitions=40).select(
        *noise_cols, lit(TEN).alias("hour_id")
    )
    split_col = struct(
        spark_partition_id(), "_metadata.file_name", "_metadata.file_block_length"
    )
    splits_metric = collect_set("split").alias("splits")
    original_repartition = compaction._one_task_per_file
    checksum_exprs = count("*"), bit_xor(xxhash64(*source_df.columns))

    def measure_mib_per_task(max_partition_bytes: str) -> list[float]:
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        table = ParquetTable(
            session, str(tmp_path / max_partition_bytes), source_df.schema
        )
        observation = Observation()
        mib_by_task = Counter()
        source_df.write.partitionBy("hour_id").parquet(table.location)

        def observe_and_repartition(df, *args):
            return original_repartition(
                df.withColumn("split", split_col)
                .observe(observation, splits_metric)
                .drop("split"),
                *args,
            )

        monkeypatch.setattr(compaction, "_one_task_per_file", observe_and_repartition)
        assert compact(table, TWELVE) == [TEN]
        assert len(list_data_files(table.location)[TEN]) == 1
        assert to_tuples(table.read().agg(*checksum_exprs)) == to_tuples(
            source_df.agg(*checksum_exprs)
        )
        assert (
            session.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes
        )
        for task_id, _, split_bytes in observation.get["splits"]:
            mib_by_task[task_id] += split_bytes / 2**20
        return list(mib_by_task.values())

    assert 8 < max(measure_mib_per_task("128m")) <= 16
    assert max(measure_mib_per_task("4m")) <= 4


def test_compaction_rejects_schema_that_would_drop_columns(spark, fragmented):
    partial_schema_table = ParquetTable(
        spark,
        fragmented.location,
        schemas.select_fields(schemas.NARROW_TRADE, "symbol", "hour_id"),
    )
    with pytest.raises(ValueError, match="price"):
        compact(partial_schema_table, TWELVE)


def test_compaction_recovers_from_crash_between_delete_and_move(
    spark, fragmented, monkeypatch
):
    def delete_files_and_fail(*args):
        for file in Path(fragmented.location, f"hour_id={TEN}").iterdir():
            file.unlink()
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(ParquetTable, "overwrite_partitions", delete_files_and_fail)
        compact(fragmented, TWELVE)

    late_trades = [make_trade(9, at(-7200))]
    for _ in range(2):
        fragmented.append(make_dataframe(spark, late_trades))
    assert compact(fragmented, TWELVE) == [TEN]
    assert_same_rows(
        fragmented.read(), make_dataframe(spark, HOURLY_TRADES * 3 + late_trades * 2)
    )
    assert not list(Path(fragmented.location, "_rewrites").iterdir())


def test_compaction_preserves_concurrent_appends_exactly_once(spark, fragmented):
    late_trades = [HOURLY_TRADES[0], make_trade(9, at(-7200))]
    assert compact(
        fragmented,
        TWELVE,
        on_prepared=lambda step: fragmented.append(make_dataframe(spark, late_trades)),
    ) == [TEN, ELEVEN]
    assert_same_rows(
        fragmented.read(), make_dataframe(spark, HOURLY_TRADES * 3 + late_trades)
    )
    assert [
        len(list_data_files(fragmented.location)[hour]) for hour in (TEN, ELEVEN)
    ] == [2, 1]


def test_compaction_aborts_on_concurrent_rewrite(spark, fragmented):
    with pytest.raises(RuntimeError, match="another writer"):
        compact(
            fragmented,
            TWELVE,
            on_prepared=lambda step: fragmented.empty_partitions([TEN]),
        )
    assert_same_rows(fragmented.read(), make_dataframe(spark, HOURLY_TRADES[1:] * 3))
    assert not list(Path(fragmented.location, "_rewrites").iterdir())


def test_compaction_raises_when_target_file_size_is_too_small(spark, table):
    table.append(make_dataframe(spark, HOURLY_TRADES[:1]))
    with pytest.raises(ValueError, match="cannot be cut"):
        compact(table, TWELVE, target_file_bytes=1500, min_input_files=1)
    assert_same_rows(table.read(), make_dataframe(spark, HOURLY_TRADES[:1]))


def test_rewrite_after_schema_evolution_preserves_new_column_or_raises(
    spark, fragmented, monkeypatch
):
    evolved_schema = schemas.build_schema(schemas.NARROW_TRADE, venue=schemas.STRING)
    ParquetTable(spark, fragmented.location, evolved_schema).append(
        make_dataframe(spark, [make_trade(9, at(-3600), venue="x")], evolved_schema)
    )
    updates_df = make_dataframe(spark, [make_trade(2, at(-3600), 5.0)])
    for rewrite in (
        lambda: compact(fragmented, TWELVE),
        lambda: backfill.merge_trades(fragmented, updates_df),
        lambda: upsert(fragmented, updates_df, ["trade_id"]),
    ):
        with pytest.raises(ValueError, match="venue"):
            rewrite()
    merged_schema_table = ParquetTable.open(spark, fragmented.location, every_file=True)
    with monkeypatch.context() as patch:
        patch.setattr(ParquetTable, "finish_rewrite", lambda *args: None)
        assert compact(merged_schema_table, TWELVE) == [TEN, ELEVEN]
    fragmented.finish_interrupted_rewrites()
    assert len(list_data_files(merged_schema_table.location)[ELEVEN]) == 1
    assert to_tuples(
        merged_schema_table.read().filter("venue = 'x'").select("trade_id")
    ) == [(9,)]


def test_catch_up_skips_ingested_rows_with_null_key_id_and_hour(spark, table):
    table.append(make_dataframe(spark, [make_trade(1), {"log_offset": 2}]))
    log_df = create_log_df(
        spark,
        [
            make_record(1, make_trade(1)),
            make_record(2, b"{x"),
            make_record(3, make_trade(1)),
            make_record(4, None),
        ],
    )
    assert backfill.catch_up(table, log_df) == 1
    assert backfill.catch_up(table, log_df) == 0
    assert_same_rows(table.read().select("log_offset"), [(1,), (2,), (3,)])


def test_merge_upserts_trades_and_rewrites_only_affected_partitions(spark, table):
    table.append(
        make_dataframe(
            spark,
            [*HOURLY_TRADES, make_trade(2, at(-3600)), make_trade(None, at(-3600))],
        )
    )
    files_before = list_data_files(table.location)
    moved = make_trade(1, at(0))
    corrected = make_trade(2, at(-3600), None, log_offset=9)
    unchanged = HOURLY_TRADES[3]
    inserted = make_trade(8)
    updates_df = make_dataframe(
        spark,
        [
            moved,
            make_trade(2, at(-3600), 5.0),
            corrected,
            unchanged,
            inserted,
            make_trade(None),
        ],
    )

    actions_df = backfill.merge_trades(table, updates_df).select("trade_id", "action")
    assert_same_rows(
        actions_df, [(1, "updated"), (2, "updated"), (4, "updated"), (8, "inserted")]
    )
    expected_df = make_dataframe(
        spark,
        [moved, corrected, inserted, *HOURLY_TRADES[2:], make_trade(None, at(-3600))],
    )
    assert_same_rows(table.read(), expected_df)
    assert get_changed_partitions(files_before, table) == {TEN, ELEVEN, TWELVE}

    files_after_merge = list_data_files(table.location)
    backfill.merge_trades(table, updates_df)
    assert get_changed_partitions(files_after_merge, table) == set()


def test_quarantine_preserves_raw_bytes(spark, tmp_path):
    accepted_table = ParquetTable(
        spark, str(tmp_path / "accepted"), schemas.ADDRESSED_TRADE
    )
    quarantine_table = ParquetTable(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_RECORD, "verdict"
    )
    log_df = create_log_df(
        spark,
        [make_record(1, make_trade(1)), make_record(2, b"\xff{", log_key=b"\xfe")],
    )
    backfill.validate_and_append(log_df, accepted_table, quarantine_table)
    assert to_tuples(
        accepted_table.read().select("log_key", "log_offset", "hour_id")
    ) == [("BTC-USD", 1, TWELVE)]
    assert to_tuples(
        quarantine_table.read().select("log_key", "log_value", "verdict")
    ) == [(b"\xfe", b"\xff{", "malformed")]


def test_validation_deduplicates_overlapping_log_offsets(spark, tmp_path):
    for name, offsets in (("first", (0, 1, 2)), ("rolled", (2, 3, 4))):
        log_records = [make_record(n, make_trade(n)) for n in offsets] + [
            make_record(n, b"{x", log_partition=1) for n in offsets
        ]
        deliver(tmp_path / name / "trade_log.parquet", log_records)
        result_df = tables.validate_and_quarantine(
            spark, str(tmp_path / name), output_dir=tmp_path / "output"
        )
    expected = [
        (offset, verdict)
        for offset in range(5)
        for verdict in ("accepted", "malformed")
    ]
    assert_same_rows(result_df.select("log_offset", "verdict"), expected)


def test_incremental_candle_refresh_matches_full_refresh(spark, tmp_path):
    data_dir, trade_1, trade_2, trade_3, trade_4 = tmp_path / "data", *(
        make_trade(n, at(4000 * n)) for n in range(1, 5)
    )
    deliver(data_dir / "trades.parquet", [trade_1], schemas.NARROW_TRADE)
    deliver(data_dir / "trade_log.parquet", [make_record(2, trade_2)])
    bars.refresh_stored_candles(spark, str(data_dir), output_dir=tmp_path / "kept")
    files_before = list_data_files(tmp_path / "kept/minute_candles")[THIRTEEN]
    # Between the two refreshes, trade 4 was ingested into the table and then expired from the log.
    deliver(
        data_dir / "trades.parquet", [trade_2, trade_3, trade_4], schemas.NARROW_TRADE
    )
    deliver(
        data_dir / "trade_log.parquet",
        [
            make_record(1, trade_1),
            make_record(3, trade_3),
            make_record(5, make_trade(5, at(12_001), 7.0)),
        ],
    )
    refreshed_rows = to_tuples(
        bars.refresh_stored_candles(spark, str(data_dir), output_dir=tmp_path / "kept")
    )
    assert (
        len(refreshed_rows) == 4
        and list_data_files(tmp_path / "kept/minute_candles")[THIRTEEN] == files_before
    )
    assert_same_rows(
        refreshed_rows,
        bars.refresh_stored_candles(
            spark, str(data_dir), output_dir=tmp_path / "fresh"
        ),
    )


def test_copy_table_distinguishes_empty_string_and_null_partitions(spark, tmp_path):
    source = Warehouse(spark, str(tmp_path / "here"))
    target = Warehouse(spark, str(tmp_path / "there"))
    trades_df = make_dataframe(spark, [make_trade(1, hour_id=""), make_trade(2, None)])
    source_table = source.table("a.b", schemas.NARROW_TRADE)
    for _ in range(2):
        source_table.append(trades_df)
    assert compact(source_table, TWELVE) == [""]
    assert_same_rows(
        replication.copy_table(source, target, "a.b").read(), trades_df.union(trades_df)
    )


def test_candle_refresh_is_idempotent(spark, tmp_path):
    candle_table = ParquetTable(spark, str(tmp_path), candle_store.REFRESHED_CANDLE)
    existing_trades = [
        make_trade(1, at(-7200)),
        make_trade(2, at(10), symbol=None),
        make_trade(3, at(70)),
    ]
    new_trades = [make_trade(4, at(5), 90.0, symbol=None), make_trade(5, at(3600))]
    candle_store.store(candle_table, make_dataframe(spark, existing_trades))
    files_before = list_data_files(tmp_path)
    for batch in (new_trades[:1], new_trades, new_trades):
        candle_store.recompute_affected_candles(
            candle_table,
            make_dataframe(spark, existing_trades),
            make_dataframe(spark, batch),
        )
    assert_same_rows(
        candle_table.read().drop("action", "hour_id"),
        candles.candles(make_dataframe(spark, existing_trades + new_trades), 60),
    )
    actions = to_tuples(candle_table.read().orderBy("bucket_start").select("action"))
    assert actions == [("kept",), ("updated",), ("kept",), ("inserted",)]
    assert get_changed_partitions(files_before, candle_table) == {TWELVE, THIRTEEN}


def test_sync_detects_changed_duplicates_swapped_nulls_and_deleted_partitions(
    spark, table
):
    trade_1 = make_trade(1, at(-7200))
    trade_2 = make_trade(2, at(-7200))
    unchanged_trades = [make_trade(4), make_trade(5)]
    table.append(
        make_dataframe(
            spark,
            [
                trade_1,
                trade_1,
                trade_2,
                make_trade(3, None, None, size=7.0),
                *unchanged_trades,
                make_trade(6, at(3600)),
            ],
        )
    )
    source_df = make_dataframe(
        spark,
        [
            trade_1,
            trade_2,
            trade_2,
            make_trade(3, None, 7.0, size=None),
            *reversed(unchanged_trades),
            make_trade(7, at(-3600)),
        ],
    )
    files_before = list_data_files(table.location)

    expected_actions = {
        TEN: "replaced",
        ELEVEN: "added",
        TWELVE: "skipped",
        THIRTEEN: "emptied",
        None: "replaced",
    }
    assert (
        dict(
            to_tuples(
                replication.sync_hours(source_df, table).select("hour_id", "action")
            )
        )
        == expected_actions
    )
    assert_same_rows(table.read(), source_df)
    assert TWELVE not in get_changed_partitions(files_before, table)
    assert set(
        to_tuples(replication.sync_hours(source_df, table).select("action"))
    ) == {("skipped",)}


@pytest.mark.parametrize("stale_partitioning", [None, "hour_id"])
def test_copy_table_overwrites_target_and_preserves_source(
    spark, tmp_path, stale_partitioning
):
    source = Warehouse(spark, str(tmp_path / "here"))
    target = Warehouse(spark, str(tmp_path / "there"))
    source_table = source.table("market.trades", schemas.NARROW_TRADE)
    source_table.append(make_dataframe(spark, HOURLY_TRADES * 2))
    target.table("market.trades", schemas.NARROW_TRADE, stale_partitioning).append(
        make_dataframe(spark, [make_trade(99)])
    )
    for _ in range(2):
        target_table = replication.copy_table(source, target, "market.trades")
        assert_same_rows(target_table.read(), make_dataframe(spark, HOURLY_TRADES * 2))
    assert list_data_files(target_table.location) == {}
    with pytest.raises(ValueError, match="itself"):
        replication.copy_table(
            source, Warehouse(spark, f"file:{source.location}"), "market.trades"
        )
    assert source_table.read().count() == 10


def test_version_expiry_output_matches_report(spark, data_folder, tmp_path):
    report_df = inventory.expire_old_versions(
        spark, data_folder("awkward"), output_dir=tmp_path
    )
    retained_commits_df, freed_files_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("kept_commits", "freed_files")
    )
    assert to_tuples(report_df.agg(F.sum("versions_kept"), F.sum("files_freed"))) == [
        (retained_commits_df.count(), freed_files_df.count())
    ]
    assert retained_commits_df.columns == schemas.TABLE_COMMIT.names
    files_df = read_input(spark, data_folder("awkward"), "table_files")
    assert (
        files_df.filter("removed_commit_id IS NULL")
        .join(freed_files_df, "file_path")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [
        tables.create_trade_table,
        tables.replay_replace_wide,
        tables.validate_and_quarantine,
        pairs.replay_pair_export,
        bars.store_candles_all_sizes,
    ],
)
def test_rerun_with_same_output_dir_is_idempotent(spark, data_folder, tmp_path, query):
    first_run_rows = to_tuples(
        query(spark, data_folder("sf0.001"), output_dir=tmp_path)
    )
    assert_same_rows(
        query(spark, data_folder("sf0.001"), output_dir=tmp_path), first_run_rows
    )
