"""Test log sources, scratch storage, and the options and SQL sent to connectors that cannot be loaded in tests."""

from contextlib import ExitStack
from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest

from tapewick import schemas
from tapewick.session import overridden
from tapewick.sources import catalog, scratch
from tapewick.sources.lakehouse import DeltaFolder, IcebergTable
from tapewick.sources.log import (
    FolderLog,
    KafkaLog,
    from_kafka_columns,
    open_log,
    to_kafka_columns,
)
from tests.builders import make_dataframe, create_log_df, make_record, make_trade
from tests.comparing import assert_same_rows, to_tuples

SAMPLE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=UTC)


def test_folder_log_reads_offset_range(spark, tmp_path):
    log = FolderLog(str(tmp_path))
    log.write(
        create_log_df(
            spark,
            [
                make_record(n, make_trade(n), log_partition=p)
                for p in (0, 1)
                for n in range(3)
            ],
        )
    )
    result_df = log.read(spark, '{"trades": {"0": 1}}', '{"trades": {"0": 2}}')
    assert_same_rows(
        result_df.select("log_partition", "log_offset"),
        [(0, 1), (1, 0), (1, 1), (1, 2)],
    )


@pytest.mark.parametrize(
    "offsets", ["oldest", "[1]", '{"trades": 5}', '{"trades": {"0": -1}}']
)
def test_invalid_offsets_are_rejected(spark, tmp_path, offsets):
    with pytest.raises(ValueError, match="offsets"):
        FolderLog(str(tmp_path)).read(spark, offsets)


def test_kafka_url_is_parsed_into_connector_options():
    log = open_log("kafka://one:9092,two:9092/spot", batch_limit=500)
    assert isinstance(log, KafkaLog)
    assert log.source_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "spot",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "500",
    }
    assert log.sink_options()["kafka.acks"] == "all"


def test_kafka_url_query_parameters_are_passed_to_connector():
    options = open_log(
        "kafka://one:9092,two:9092/spot?kafka.linger.ms=5"
    ).sink_options()
    assert (options["topic"], options["kafka.linger.ms"]) == ("spot", "5")


def test_columns_are_mapped_to_and_from_kafka_schema(spark):
    records_df = create_log_df(spark, [make_record(3, make_trade())])
    assert to_kafka_columns(records_df).columns == ["key", "value", "partition"]
    result_df = from_kafka_columns(
        records_df.toDF("key", "value", "topic", "partition", "offset", "timestamp")
    )
    assert (result_df.schema, to_tuples(result_df)) == (
        records_df.schema,
        to_tuples(records_df),
    )


def test_iceberg_statements_are_valid_spark_sql(spark):
    session = MagicMock()
    table = IcebergTable(session, "lake.market.trades", schemas.NARROW_TRADE).create()
    table.read_as_of(SAMPLE_TIMESTAMP)
    table.files()
    table.history()
    table.compact("2024030107", target_file_bytes=1000, min_input_files=1)
    table.expire_versions(SAMPLE_TIMESTAMP)
    statements = [call.args[0] for call in session.sql.call_args_list]
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    assert statements[1].endswith("USING iceberg PARTITIONED BY (`hour_id`)")
    assert r"where => 'hour_id < \'2024030107\''" in statements[-2]
    assert "older_than => TIMESTAMP '2024-03-01T00:00:00+00:00'" in statements[-1]


def test_delta_table_identifier_uses_escaped_path():
    session = MagicMock()
    DeltaFolder(session, "/lake/a`b").history()
    session.sql.assert_called_once_with("DESCRIBE HISTORY delta.`/lake/a``b`")


def test_sql_parameters_prevent_injection(spark):
    injection_payload = "x' OR '1' = '1"
    views = {
        "some_trades": make_dataframe(
            spark, [make_trade(1), make_trade(2, symbol=injection_payload)]
        )
    }
    query = "SELECT trade_id FROM some_trades WHERE symbol = :symbol"
    result_df = catalog.run_sql(spark, query, views, {"symbol": injection_payload})
    assert to_tuples(result_df) == [(2,)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(session)


def test_config_is_restored_after_overlapping_overrides(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    with ExitStack() as stack:
        with overridden(spark, {config_key: "1t"}):
            stack.enter_context(overridden(spark, {config_key: "1t"}))
        assert spark.conf.get(config_key) == "1t"
    assert spark.conf.get(config_key) == original_value


def test_nested_config_override_restores_outer_value(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    with overridden(spark, {config_key: "16m"}):
        with overridden(spark, {config_key: "1t"}):
            assert spark.conf.get(config_key) == "1t"
        assert spark.conf.get(config_key) == "16m"
    assert spark.conf.get(config_key) == original_value
