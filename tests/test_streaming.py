"""Test streaming queries with incremental input and simulated crashes against batch SQL over the full dataset."""

import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tapewick import schemas
from tapewick.plans import streams, streams_sql
from tapewick.sources.dataset import TABLES
from tapewick.sources.log import FolderLog
from tapewick.sources.table import ParquetTable
from tapewick.streaming import arrivals, final_candles, ingest, preview, takeover
from tapewick.streaming.runner import UNTIL_CAUGHT_UP, await_queries
from tests import awkward_data
from tests.builders import (
    NOON,
    at,
    list_data_files,
    deliver,
    uncommit_last_batch,
    make_dataframe,
    to_utc,
    make_record,
    make_trade,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    to_tuples,
)

TIMESTAMP_SORT_KEYS = ("log_timestamp", "topic", "log_partition", "log_offset")
OFFSET_SORT_KEYS = ("log_offset",)


@pytest.mark.parametrize(
    ("query", "source", "order"),
    [
        (streams.feed_to_candles, "feed_messages", ("message_id",)),
        (streams.stream_ingest_trades, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_ingest_wide, "trade_log", OFFSET_SORT_KEYS),
        (streams.resume_from_saved_offsets, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_candles, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_sliding_vwap, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_pair_prices, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_latest_price, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_price_jump_alerts, "trade_log", OFFSET_SORT_KEYS),
        (streams.stream_closed_candles, "trade_log", TIMESTAMP_SORT_KEYS),
        (streams.stream_deduplicate_trades, "trade_log", TIMESTAMP_SORT_KEYS),
    ],
)
def test_results_are_unaffected_by_batch_boundaries_and_crashes(
    spark, tmp_path, query, source, order
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = awkward_data.tables()
    for name in tables.keys() - {source}:
        deliver(data_dir / f"{name}.parquet", tables[name], TABLES[name])
    source_rows = sorted(
        tables[source], key=lambda row: [row[column] for column in order]
    )
    chunk_size = len(source_rows) // 3

    deliver(data_dir / f"{source}.parquet", source_rows[:chunk_size], TABLES[source])
    query(spark, str(data_dir), output_dir=output_dir)
    deliver(
        data_dir / f"{source}.parquet",
        source_rows[chunk_size:-chunk_size],
        TABLES[source],
    )
    query(spark, str(data_dir), output_dir=output_dir)
    for commits_dir in output_dir.glob("checkpoints/**/commits"):
        uncommit_last_batch(commits_dir.parent)
    deliver(data_dir / f"{source}.parquet", source_rows[-chunk_size:], TABLES[source])
    result_df = query(spark, str(data_dir), output_dir=output_dir)
    assert_matches_sql(
        result_df,
        connect_duckdb(str(data_dir)),
        getattr(streams_sql, query.__name__.upper()),
    )


class Ingest:
    """Test harness that streams records from a file-based log into a trade table."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.reports = []
        self.log = FolderLog(str(base_dir / "log"), files_per_batch=1)
        self.table = ParquetTable(spark, str(base_dir / "trades"), schemas.NARROW_TRADE)

    def deliver(self, *records: dict) -> None:
        deliver(Path(self.log.path), records)

    def start(
        self,
        trigger_seconds=UNTIL_CAUGHT_UP,
        checkpoint_name="checkpoint",
        offsets="earliest",
    ):
        checkpoint_dir = str(self.folder / checkpoint_name)
        stream_df = self.log.read_stream(self.spark, checkpoint_dir, offsets)
        return ingest.start_ingest(
            stream_df, self.table, checkpoint_dir, trigger_seconds, self.reports.append
        )

    def stored_offsets(self) -> list[int]:
        return sorted(row.log_offset for row in self.table.read().collect())


@pytest.fixture
def job(spark, tmp_path) -> Ingest:
    return Ingest(spark, tmp_path)


def test_ingest_reports_each_batch_and_partitions_late_trades_by_event_time(job):
    job.deliver(make_record(0, make_trade(1)), make_record(1, make_trade(1)))
    job.deliver(make_record(2, b" "))
    job.deliver(make_record(3, make_trade(2, datetime(2024, 1, 29, 19)), NOON))
    await_queries(job.start())
    assert [(report.batch_id, report.row_count) for report in job.reports] == [
        (0, 2),
        (1, 0),
        (2, 1),
    ]
    assert {
        hour: len(files) for hour, files in list_data_files(job.table.location).items()
    } == {
        "2024030112": 1,
        "2024012919": 1,
    }


def test_partially_written_batch_is_completed_on_restart(job):
    job.deliver(
        make_record(0, make_trade(1)),
        make_record(0, make_trade(1), log_partition=1),
        make_record(1, b"{x"),
    )
    await_queries(job.start())
    uncommit_last_batch(job.folder / "checkpoint")
    for file in Path(job.table.location, "hour_id=2024030112").iterdir():
        file.unlink()
    await_queries(job.start())
    assert job.stored_offsets() == [0, 0, 1]


def test_latest_starting_offsets_are_resolved_only_on_first_run(job):
    job.deliver(make_record(0, make_trade(1)))
    await_queries(job.start(offsets="latest"))
    job.deliver(
        make_record(1, make_trade(2)), make_record(0, make_trade(3), log_partition=4)
    )
    await_queries(job.start(offsets="latest"))
    assert_same_rows(job.table.read().select("trade_id"), [(2,), (3,)])


def test_running_stream_ingests_new_files(job):
    job.deliver(make_record(0, make_trade(1)))
    query = job.start(trigger_seconds=0.1)
    try:
        query.processAllAvailable()
        FolderLog(job.log.path).write(
            make_dataframe(
                job.spark, [make_record(1, make_trade(2))], schemas.LOG_RECORD
            ).coalesce(1)
        )
        deadline = time.monotonic() + 60
        while len(job.reports) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.stored_offsets() == [0, 1]


def test_resumed_ingest_is_idempotent_even_with_new_checkpoint(spark, job):
    job.deliver(*[make_record(offset, make_trade(offset)) for offset in range(4)])
    job.deliver(make_record(4, make_trade(4)), make_record(0, None, log_partition=1))
    common_fields = {"topic": "trades", "log_partition": 0, "planned_at": to_utc(NOON)}
    batches = [
        {"batch_id": 7, "end_offset": 2, "is_committed": True},
        {"batch_id": 8, "end_offset": 4, "is_committed": False},
    ]
    saved_offsets_df = make_dataframe(
        spark, [{**common_fields, **batch} for batch in batches], schemas.SAVED_OFFSET
    )
    progress_table = ParquetTable(
        spark, str(job.folder / "progress"), schemas.SAVED_OFFSET, None
    )
    for checkpoint_name in ("first", "second"):
        checkpoint_dir = str(job.folder / checkpoint_name)
        stream_df = job.log.read_stream(spark, checkpoint_dir)
        await_queries(
            takeover.start_resumed_ingest(
                stream_df,
                saved_offsets_df,
                job.table,
                progress_table,
                checkpoint_dir,
                UNTIL_CAUGHT_UP,
            )
        )
        assert job.stored_offsets() == [2, 3, 4]
    end_offsets_df = progress_table.read().select(
        "batch_id", "log_partition", "end_offset"
    )
    assert_same_rows(end_offsets_df, [(9, 0, 4), (10, 0, 5), (10, 1, 1)])


def test_final_candles_wait_for_on_time_trades_and_quarantine_late_trades(spark, job):
    job.deliver(
        make_record(0, make_trade(1, at(0))),
        make_record(1, make_trade(2, at(659)), logged=at(359)),
    )
    job.deliver(
        make_record(2, make_trade(3, at(59), 7.0), logged=at(359)),
        make_record(3, make_trade(4, at(58)), logged=at(359)),
    )
    candles_dir, quarantine_dir, checkpoint_dir = (
        str(job.folder / name) for name in ("final", "untimely", "checkpoint")
    )

    def run_and_collect_candles() -> list[tuple]:
        stream_df = job.log.read_stream(spark, checkpoint_dir)
        await_queries(
            *final_candles.start_final_candles(
                stream_df, candles_dir, quarantine_dir, checkpoint_dir, UNTIL_CAUGHT_UP
            )
        )
        candles_df = spark.read.schema(final_candles.FINAL_CANDLE).parquet(candles_dir)
        return to_tuples(candles_df.select("bucket_start", "close", "trades"))

    assert run_and_collect_candles() == []
    job.deliver(make_record(4, make_trade(5, at(660))))
    assert run_and_collect_candles() == [(NOON, 7.0, 2)]
    assert to_tuples(spark.read.parquet(quarantine_dir).select("trade_id")) == [(4,)]


def test_preview_prints_first_rows_of_each_batch_without_truncation(spark, job, capsys):
    symbol = "LONG" * 40
    job.deliver(
        *[
            make_record(offset, make_trade(offset, symbol=symbol))
            for offset in range(30)
        ]
    )
    job.deliver(make_record(30, make_trade(30, symbol=symbol)), make_record(31, None))
    preview_table = ParquetTable(
        spark, str(job.folder / "shown"), preview.PREVIEWED_TRADE, None
    )
    checkpoint_dir = str(job.folder / "checkpoint")
    await_queries(
        preview.start_preview(
            job.log.read_stream(spark, checkpoint_dir),
            checkpoint_dir,
            UNTIL_CAUGHT_UP,
            20,
            preview_table,
        )
    )
    assert sum(symbol in line for line in capsys.readouterr().out.splitlines()) == 21
    assert_same_rows(
        preview_table.read().groupBy("batch_id", "batch_rows").count(),
        [(0, 30, 20), (1, 2, 2)],
    )


def test_backlog_over_file_limit_is_fully_ingested_in_multiple_batches(job):
    for offset in range(3):
        job.deliver(make_record(offset, make_trade(offset)))
    await_queries(job.start())
    assert (len(job.reports), job.stored_offsets()) == (3, [0, 1, 2])


@pytest.mark.parametrize("second_checkpoint", ["first", "second"])
def test_resumed_ingest_loses_no_data_after_crash_with_interleaved_offsets(
    spark, job, monkeypatch, second_checkpoint
):
    for offsets in ((0, 3, 5), (1, 2, 4)):
        job.deliver(*[make_record(offset, make_trade(offset)) for offset in offsets])
    saved_offsets_df = make_dataframe(spark, [], schemas.SAVED_OFFSET)
    original_append = ParquetTable.append
    progress_table = ParquetTable(
        spark, str(job.folder / "progress"), schemas.SAVED_OFFSET, None
    )

    def resume_ingest(checkpoint_name: str) -> None:
        checkpoint_dir = str(job.folder / checkpoint_name)
        stream_df = job.log.read_stream(spark, checkpoint_dir)
        await_queries(
            takeover.start_resumed_ingest(
                stream_df,
                saved_offsets_df,
                job.table,
                progress_table,
                checkpoint_dir,
                UNTIL_CAUGHT_UP,
            )
        )

    def crash_after_saving_progress(table, *args):
        original_append(table, *args)
        if table is progress_table:
            raise OSError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patched.setattr(ParquetTable, "append", crash_after_saving_progress)
        resume_ingest("first")
    resume_ingest(second_checkpoint)
    assert job.stored_offsets() == [0, 1, 2, 3, 4, 5]
    assert to_tuples(progress_table.read().select("end_offset")) == [(6,)]


def test_deduplication_compacts_files_and_cleans_up_scratch_dirs(
    spark, job, monkeypatch
):
    monkeypatch.setattr(arrivals, "FILES_PER_SHELF", 3)
    for trade_id in range(7):
        trades = [
            make_trade(trade_id),
            make_trade(0, price=5.0),
            make_trade(trade_id, symbol="ETH-USD"),
        ]
        job.deliver(
            *[make_record(3 * trade_id + i, trade) for i, trade in enumerate(trades)]
        )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_dir = str(job.folder / "checkpoint")
    table = arrivals.first_delivery_table(spark, str(job.folder / "firsts"))
    paths_before = set(scratch_dir.iterdir())
    await_queries(
        arrivals.start_deduplication(
            job.log.read_stream(spark, checkpoint_dir),
            table,
            checkpoint_dir,
            UNTIL_CAUGHT_UP,
        )
    )
    assert_same_rows(
        table.read().select("trade_id", "price"),
        [(trade_id, 100.0) for trade_id in range(7)] * 2,
    )
    assert [len(files) for files in list_data_files(table.location).values()] == [1, 1]
    assert set(scratch_dir.iterdir()) == paths_before
