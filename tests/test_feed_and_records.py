import json
from datetime import datetime

import pytest

from tapewick import schemas
from tapewick.operators import feed, records
from tapewick.plans import streams
from tapewick.plans.common_sql import PARSED_FEED
from tests.builders import (
    NOON,
    at,
    make_dataframe,
    to_iso_string,
    create_log_df,
    message,
    products,
    make_record,
    make_trade,
)
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples


def messages(spark, *rows):
    return make_dataframe(spark, rows, schemas.FEED_MESSAGE)


def test_normalize_keeps_only_trade_messages_for_subscribed_products(spark):
    messages_df = messages(
        spark,
        message(1),
        message(2, product_id="ETH-USD"),
        message(3, type="Match"),
        message(4, type=None),
        message(5, '{"type": "match", "product_id": "BTC'),
    )
    assert_same_rows(
        feed.normalize(messages_df, "venue").select("message_id"), [(1,), (2,)]
    )
    assert_same_rows(
        feed.normalize(messages_df, "venue", ["ETH-USD"]).select("message_id"), [(2,)]
    )


def test_records_are_partitioned_by_product_with_fallback_to_partition_zero(spark):
    symbols = ["ETH-USD", "eth-usd", None]
    messages_df = messages(
        spark, *[message(n, product_id=symbol) for n, symbol in enumerate(symbols)]
    )
    records_df = feed.to_records(
        messages_df, products(spark, "BTC-USD", "ETH-USD"), "venue", "trades"
    )
    assert_same_rows(
        records_df.select("log_key", "log_partition"),
        [(b"ETH-USD", 1), (b"eth-usd", 0), (None, 0)],
    )


def test_payload_serialization_round_trip_is_lossless(spark):
    messages_df = messages(
        spark,
        message(1, price="0.1", size="1e-300"),
        message(2, price=12345678.123456789, size="n/a", trade_id=2**63 - 1),
        message(3, product_id='odd "}\\ 価格\n', side=None, time="soon"),
    )
    encoded_df = feed.to_records(messages_df, products(spark), "venue", "trades")
    expected_df = (
        feed.normalize(messages_df, "venue")
        .orderBy("message_id")
        .select(*schemas.PAYLOAD.names)
    )
    assert to_tuples(
        records.parse_payloads(encoded_df)
        .orderBy("log_offset")
        .select(*schemas.PAYLOAD.names)
    ) == to_tuples(expected_df)


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_published_records_match_feed_trades(spark, data_folder, duck, data):
    published_df = streams.publish_feed_to_log(spark, data_folder(data))
    expected_sql = f"""
        SELECT symbol AS log_key, coalesce(list_position, 0)::INT AS log_partition, 'demo_venue' AS exchange,
            symbol, trade_id, side, price, size, exchange_time,
            strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingest_time
        FROM {PARSED_FEED} LEFT JOIN products ON symbol = product_id WHERE message_type = 'match'
    """
    assert_matches_sql(published_df.drop("log_value"), duck(data), expected_sql)
    for row in published_df.toArrow().to_pylist():
        assert json.loads(row["log_value"]) == {
            name: row[name] for name in schemas.PAYLOAD.names
        }


def test_narrow_partitions_by_exchange_time_and_wide_by_ingest_time(spark):
    row = make_trade(
        5,
        datetime(2024, 1, 31, 23, 59, 59, 900000),
        ingest_time="2024-01-31T17:00:00.100000+00:00",
    )
    log_df = create_log_df(spark, [make_record(5, row)])
    assert records.to_narrow(log_df).toArrow().to_pylist() == [row]
    assert to_tuples(
        records.to_wide(log_df).select(*schemas.WIDE_TRADE.names[10:])
    ) == [
        (
            datetime(2024, 2, 1, 0, 0, 0, 100000),
            datetime(2024, 2, 1),
            59,
            59,
            23,
            31,
            1,
            "2024020100",
        )
    ]


def test_blank_records_are_kept_only_in_wide_table(spark):
    log_df = create_log_df(
        spark,
        [
            make_record(n, payload)
            for n, payload in enumerate([None, b" \n", b"{x", b"\xff\xfe"])
        ],
    )
    narrow_df = records.to_narrow(log_df).select("log_offset", "symbol", "hour_id")
    assert_same_rows(narrow_df, [(2, None, None), (3, None, None)])
    assert records.to_wide(log_df).count() == 4


def test_verdict_reports_first_failed_validation(spark):
    cases = [
        (b"\t", "blank"),
        (b'{"probe": true}', "malformed"),
        (b'{"exchange": "x"}', "no_symbol"),
        (make_trade(None, price=None), "no_trade_id"),
        (make_trade(price="1.5", size=None), "no_price"),
        (make_trade(size=None, exchange_time="x"), "no_size"),
        (make_trade(exchange_time="x"), "bad_time"),
        (make_trade(price=0.0, size=-1.0, side=None, ingest_time=None), "accepted"),
    ]
    log_df = create_log_df(
        spark, [make_record(n, payload) for n, (payload, _) in enumerate(cases)]
    )
    expected = [(n, verdict) for n, (_, verdict) in enumerate(cases)]
    assert_same_rows(
        records.with_verdict(log_df).select("log_offset", "verdict"), expected
    )


def test_prefilter_keeps_json_escaped_symbols(spark):
    payloads = [
        b'{"symbol": "ETH-USD"}',
        b'{"symbol": "ETH\\u002dUSD"}',
        b'{"symbol": "SOL-USD"}',
        None,
    ]
    log_df = create_log_df(
        spark, [make_record(n, payload) for n, payload in enumerate(payloads)]
    )
    assert_same_rows(
        records.prefilter_by_symbols(log_df, ["ETH-USD"]).select("log_offset"),
        [(0,), (1,)],
    )


def test_conform_to_schema_reorders_columns_and_casts_invalid_values_to_null(spark):
    input_df = make_dataframe(
        spark,
        [{"size": "x", "trade_id": "7"}],
        schemas.build_schema(size=schemas.STRING, trade_id=schemas.STRING),
    )
    assert to_tuples(
        records.conform_to_schema(
            input_df, schemas.select_fields(schemas.NARROW_TRADE, "trade_id", "size")
        )
    ) == [(7, None)]


def test_latest_ingested_sorts_newest_first_and_breaks_ties_by_offset(spark):
    ingest_times = [
        to_iso_string(NOON),
        None,
        to_iso_string(at(5)),
        to_iso_string(at(5)),
    ]
    log_df = create_log_df(
        spark,
        [
            make_record(n, make_trade(n, ingest_time=ts))
            for n, ts in enumerate(ingest_times)
        ],
    )
    assert [row.log_offset for row in records.latest_ingested(log_df, 5).collect()] == [
        2,
        3,
        0,
        1,
    ]
