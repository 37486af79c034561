import re
import uuid
from datetime import timedelta
from pathlib import Path

import pytest

from tapewick import schemas
from tapewick.cli import COMMANDS, main
from tapewick.functions.times import utc_now
from tapewick.plans import common_sql, streams_sql
from tapewick.sources.commits import Commit
from tapewick.sources.table import ParquetTable, VersionExpired
from tests import awkward_data
from tests.builders import at, deliver, make_dataframe, make_trade
from tests.comparing import assert_matches_sql, to_tuples


def test_feed_to_candles_pipeline_end_to_end(
    spark, data_folder, duck, tmp_path, monkeypatch, capsys
):
    data_dir = data_folder("sf0.001")
    log_path, table_path, replica_path, output_path = (
        str(tmp_path / name) for name in ("log", "trades", "copy", "candles")
    )
    publish_args = [
        "--checkpoint",
        str(tmp_path / "published"),
        "--exchange",
        "venue",
        "--trigger",
        "once",
    ]
    main(
        [
            "publish",
            f"{data_dir}/feed_messages.parquet",
            f"{data_dir}/products.parquet",
            log_path,
            *publish_args,
        ]
    )

    env_vars = {
        "SOURCE": log_path,
        "TABLE": f"market_{uuid.uuid4().hex}.trades",
        "TABLE_LOCATION": table_path,
        "CHECKPOINT": str(tmp_path / "ingested"),
        "TRIGGER_SECONDS": "once",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(f"TAPEWICK_{name}", value)
    main(["ingest"])
    main(["compact", table_path, "--min-input-files", "1", "--rewrite-all"])
    main(["sync", table_path, replica_path])
    main(
        ["candles", replica_path, "--clock", "2024-03-02T18:00", "--save", output_path]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), duck("sf0.001"), streams_sql.FEED_TO_CANDLES
    )

    capsys.readouterr()
    main(["catch-up", log_path, table_path])
    assert capsys.readouterr().out == "added 0 rows\n"
    main(["describe", table_path])
    main(["watch", log_path, "--start", "earliest", "--trigger", "once", "--rows", "1"])
    main(
        [
            "watch",
            log_path,
            "--start",
            "earliest",
            "--trigger",
            "once",
            "--rows",
            "1",
            "--raw",
        ]
    )
    main(
        [
            "sql",
            "SELECT max(symbol) AS asked FROM t WHERE symbol = :s",
            "--view",
            f"t={table_path}",
            "--set",
            "s=BTC-USD",
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout
        for substring in (
            "partition_count",
            "table_version",
            "ingest_time_minute",
            "|BTC-USD|",
        )
    )


def test_wide_table_ingest_replay_and_copy(spark, data_folder, duck, tmp_path, capsys):
    log_path = f"{data_folder('sf0.001')}/trade_log.parquet"
    expected_sql = f"SELECT * FROM {common_sql.WIDE_LOG}"
    table_path = str(tmp_path / "here/market/wide")
    stream_output_path = str(tmp_path / "streamed")
    main(
        [
            "ingest-wide",
            log_path,
            stream_output_path,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
            "--trigger",
            "once",
        ]
    )
    main(["replay", log_path, table_path])
    main(["replay", log_path, table_path, "--replace", "--note", "once more"])
    main(["copy", "market.wide", str(tmp_path / "here"), str(tmp_path / "there")])
    for path in (stream_output_path, str(tmp_path / "there/market/wide")):
        assert_matches_sql(
            spark.read.schema(schemas.WIDE_TRADE).parquet(path),
            duck("sf0.001"),
            expected_sql,
        )

    main(["describe", table_path, "--as-of", utc_now().isoformat()])
    stdout = capsys.readouterr().out
    assert "once more" in stdout and "rows_then" in stdout


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        (["live-candles"], streams_sql.STREAM_CANDLES),
        (["live-vwap"], streams_sql.STREAM_SLIDING_VWAP),
        (
            ["live-pair", "--symbols", "ETH-USD", "BTC-USD"],
            streams_sql.STREAM_PAIR_PRICES,
        ),
        (["live-prices"], streams_sql.STREAM_LATEST_PRICE),
        (
            ["final-candles", "--untimely", "{}/untimely"],
            streams_sql.STREAM_CLOSED_CANDLES,
        ),
        (["deduplicate"], streams_sql.STREAM_DEDUPLICATE_TRADES),
        (["jump-alerts"], streams_sql.STREAM_PRICE_JUMP_ALERTS),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "sql",
)
def test_streaming_command_output_is_readable_as_plain_parquet(
    spark, data_folder, duck, tmp_path, command, statement
):
    name, *options = [arg.format(tmp_path) for arg in command]
    log_path = f"{data_folder('sf0.01')}/trade_log.parquet"
    table_path = str(tmp_path / "table")
    main(
        [
            name,
            log_path,
            table_path,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
            "--trigger",
            "once",
            *options,
        ]
    )
    result_df = spark.read.parquet(table_path)
    if name == "live-pair":
        result_df = result_df.filter("eth_trades > 0 AND btc_trades > 0")
    assert_matches_sql(
        result_df.select(duck("sf0.01").sql(statement).columns),
        duck("sf0.01"),
        statement,
    )


def test_query_parameters_are_cast_to_default_value_types(
    spark, data_folder, duck, tmp_path
):
    output_path = str(tmp_path / "result")
    overrides = [
        "--set",
        "symbol=ETH-USD",
        "--set",
        "bucket_seconds=300",
        "--set",
        "clock=2024-02-29T06:00",
    ]
    main(
        [
            "query",
            "dashboard_candles",
            data_folder("sf0.001"),
            *overrides,
            "--save",
            output_path,
        ]
    )
    expected_sql = common_sql.candles(
        "trades", 300, "symbol = 'ETH-USD' AND exchange_time_ts >= '2024-02-29'"
    )
    assert_matches_sql(spark.read.parquet(output_path), duck("sf0.001"), expected_sql)


def test_list_prints_queries_with_parameters(capsys):
    main(["list"])
    assert (
        "dashboard_candles(symbol, bucket_seconds, lookback_hours, clock)"
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["query", "nothing", "data"], "no query"),
        (["query", "tick_bars", "data", "--set", "n=1"], "trades_per_bar"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        (
            ["final-candles", "--untimely", "{}/untimely"],
            streams_sql.STREAM_CLOSED_CANDLES,
        ),
        (["deduplicate"], streams_sql.STREAM_DEDUPLICATE_TRADES),
        (["jump-alerts"], streams_sql.STREAM_PRICE_JUMP_ALERTS),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "sql",
)
def test_order_sensitive_command_requires_interleaved_files_in_one_batch(
    spark, duck, tmp_path, capsys, command, statement
):
    name, *options = [arg.format(tmp_path) for arg in command]
    for start_index in (2, 0, 1):
        deliver(tmp_path / "log", awkward_data.tables()["trade_log"][start_index::3])
    log_path, table_path, checkpoint_path = (
        str(tmp_path / subdir) for subdir in ("log", "table", "checkpoint")
    )
    arguments = [
        name,
        log_path,
        table_path,
        "--checkpoint",
        checkpoint_path,
        "--trigger",
        "once",
        *options,
    ]
    with pytest.raises(SystemExit):
        main([*arguments, "--batch-limit", "1"])
    assert "order of arrival" in capsys.readouterr().err
    main(arguments)
    result_df = spark.read.parquet(table_path).select(
        duck("awkward").sql(statement).columns
    )
    assert_matches_sql(result_df, duck("awkward"), statement)


def test_catalog_lookup_expire_undo_and_archive(spark, tmp_path, capsys):
    table = ParquetTable(
        spark, str(tmp_path / "lake/market/trades"), schemas.NARROW_TRADE
    )
    table.append(make_dataframe(spark, [make_trade(1, at(-50 * 3600)), make_trade(2)]))
    snapshot_time = utc_now()
    catalog_args = ["--catalog", f"lake=parquet:{tmp_path}/lake"]
    table.append(make_dataframe(spark, [make_trade(3)]), Commit("mistake"))

    main(["tables", *catalog_args])
    main(["describe", "lake.market.trades", *catalog_args])
    main(
        [
            "sql",
            "SELECT DISTINCT typeof(hour_id) AS kind FROM t",
            "--view",
            f"t={table.location}",
        ]
    )
    main(
        [
            "sql",
            "SELECT sum(price) AS total FROM t",
            "--view",
            "t=lake.market.trades",
            *catalog_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout
        for substring in ("namespace_name", "mistake", "|string|", "|300.0|")
    )

    main(["expire", table.location])
    assert table.read_as_of(snapshot_time).count() == 2
    main(
        [
            "expire",
            "lake.market.trades",
            *catalog_args,
            "--clock",
            (snapshot_time + timedelta(minutes=90)).isoformat(),
        ]
    )
    with pytest.raises(VersionExpired):
        table.read_as_of(snapshot_time)

    main(["undo", table.location, "mistake", "--by-note"])
    main(
        [
            "archive",
            table.location,
            str(tmp_path / "archive"),
            "--clock",
            at(0).isoformat(),
        ]
    )
    assert to_tuples(table.read().select("trade_id")) == [(2,)]
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "archive")).select("trade_id")
    ) == [(1,)]


def test_readme_command_table_matches_cli_commands():
    section = (
        (Path(__file__).parents[1] / "README.md")
        .read_text()
        .partition("| Command |")[2]
        .partition("\n\n")[0]
    )
    documented_commands = [
        name
        for line in section.splitlines()[2:]
        for name in re.findall(r"`(.+?)`", line.split("|")[1])
    ]
    assert sorted(documented_commands) == sorted(command.name for command in COMMANDS)
