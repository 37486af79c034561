import json
import random
from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapewick import schemas
from tapewick.functions import text, times
from tests.builders import make_dataframe


def evaluate(spark, column_fn, values, data_type=schemas.STRING):
    df = make_dataframe(
        spark,
        [{"value": value} for value in values],
        schemas.build_schema(value=data_type),
    )
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def test_parse_local_converts_iso_timestamps_and_truncates_to_microseconds(spark):
    cases = {
        "2024-02-29T17:00:00Z": datetime(2024, 3, 1),
        "2024-02-29T17:00:00": datetime(2024, 3, 1),
        "2024-02-29T16:59:59.999999999Z": datetime(2024, 2, 29, 23, 59, 59, 999999),
        "2024-02-29T12:00:00.5-05:00": datetime(2024, 3, 1, 0, 0, 0, 500000),
        "2024-02-29T22:30:00+0530": datetime(2024, 3, 1),
        "2024-03-01T00:00:00+07": datetime(2024, 3, 1),
        "2024-11-03T05:30:00Z": datetime(2024, 11, 3, 12, 30),
        "2024-11-03T06:30:00Z": datetime(2024, 11, 3, 13, 30),
    }
    assert evaluate(spark, times.parse_local, cases) == list(cases.values())


def test_parse_local_returns_null_for_invalid_timestamps(spark):
    invalid_values = [
        None,
        "",
        "2024",
        "2024-03-01",
        "10:15:00",
        "now",
        "1709201700123",
        "29/02/2024 10:15",
    ]
    invalid_values += ["2023-02-29T10:00:00Z", "2024-02-29T25:61:00Z"]
    invalid_values += ["2024-03-01T00:00:00Z\n", "2024-03-01T00:00:00+99:00"]
    assert evaluate(spark, times.parse_local, invalid_values) == [None] * len(
        invalid_values
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    moments=st.lists(
        st.datetimes(datetime(1950, 1, 1), datetime(2035, 1, 1)),
        min_size=20,
        max_size=40,
    ),
    minutes=st.integers(-720, 840),
    zone=st.sampled_from(["Asia/Bangkok", "UTC", "America/Chicago"]),
)
def test_parse_local_matches_python_timezone_conversion(spark, moments, minutes, zone):
    aware_timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=minutes))) for ts in moments
    ]
    actual = evaluate(
        spark,
        lambda column: times.parse_local(column, zone),
        [ts.isoformat() for ts in aware_timestamps],
    )
    assert actual == [
        ts.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for ts in aware_timestamps
    ]


def test_local_time_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_values = [datetime(2024, 3, 10, 2, 30, 15, 7), None]
    midnight = times.local_literal(datetime(2024, 3, 10))

    def evaluate_in_dst_gap(column_fn):
        return evaluate(spark, column_fn, dst_gap_values, schemas.LOCAL_TIME)

    assert evaluate_in_dst_gap(times.hour_id) == ["2024031002", None]
    assert evaluate_in_dst_gap(times.floor_to_minute) == [
        datetime(2024, 3, 10, 2, 30),
        None,
    ]
    assert evaluate_in_dst_gap(
        lambda column: times.micros_between(midnight, column)
    ) == [9_015_000_007, None]


def test_format_utc_uses_microsecond_precision(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 45, 20, micros, UTC) for micros in (0, 503400, 7)
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 250000, UTC))
    expected = [ts.isoformat(timespec="microseconds") for ts in timestamps]
    assert evaluate(spark, times.format_utc, timestamps, schemas.INSTANT) == expected


def test_timestamp_literals_validate_timezone_awareness(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.local_literal(datetime(2024, 1, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="with a zone"):
        times.instant_literal(datetime(2024, 1, 1))


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic payloads, most of them deliberately malformed.
    cases = {
        '{"name": "a", "n": 1}': ("a", 1.0),
        ' {"other": {"x": "}"}, "name": "価格}", "n": 1e-3}\n': ("価格}", 0.001),
        '{"name": "a", "n": "1"}': ("a", None),
        '{"name": "a", "n": "NaN"}': ("a", None),
        '{"n": [1], "name": "a"}': ("a", None),
        '{"name": "a", "n": 1': (None, None),
        '{"name": "a", "other": {"x": 1}': (None, None),
        '{"name": "a"} x': (None, None),
        '{"name": "a"}}': (None, None),
        '{"name": "a"}{"name": "b"}': (None, None),
        '{"name": "a"},"side":"buy"': (None, None),
        '{"name": "a"},"x":{"y":1}': (None, None),
        '{"name": "a"},{"name": "b"}': (None, None),
        '{"name": "a"},"complete":true}': (None, None),
        '{"name": "a"}],"complete":true}': (None, None),
        r'{"n": 1, "name": "\q}': (None, None),
        '{"name": [x], "n": 1}': (None, None),
        '[{"name": "a"}]': (None, None),
        "{'name': 'a'}": (None, None),
        "null": (None, None),
        "": (None, None),
        None: (None, None),
    }
    schema = schemas.build_schema(name=schemas.STRING, n=schemas.DOUBLE)
    actual = evaluate(
        spark, lambda column: text.parse_json_object(column, schema), cases
    )
    assert [
        tuple(fields.values()) if fields else (None, None) for fields in actual
    ] == list(cases.values())


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(seed=st.integers())
def test_parse_json_object_matches_python_on_fuzzed_payloads(spark, seed):
    rng = random.Random(seed)
    # Synthetic payloads and the tokens used to deliberately corrupt them.
    valid_payloads = [
        '{"n":7,"name":"a","m":1.5}',
        '{"n":7,"m":2,"name":"b"}',
        r'{"n":7,"o":{"p":[1,"\n"]},"name":"é"}',
    ]
    fuzz_tokens = [
        *"{}[]\",:\\ \t\n\x01-.0e/'x",
        "",
        "",
        "true",
        "NaN",
        r"\u12",
        ',"name":',
        ',"m":',
        "}]",
    ]

    def make_fuzzed_payload() -> str:
        payload = rng.choice(valid_payloads)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(len('{"n":7,'), len(payload))
            payload = (
                payload[:position]
                + rng.choice(fuzz_tokens)
                + payload[position + rng.choice([0, 0, 1, 2]) :]
            )
        return payload

    def parse_strict(payload: str) -> float | None:
        try:
            return json.loads(payload, parse_constant=int)["n"]
        except ValueError:
            return None

    payloads = [make_fuzzed_payload() for _ in range(10_000)]
    schema = schemas.build_schema(
        n=schemas.BIGINT, name=schemas.STRING, m=schemas.DOUBLE
    )
    actual = evaluate(
        spark, lambda column: text.parse_json_object(column, schema), payloads
    )
    assert [
        payload
        for payload, row in zip(payloads, actual, strict=True)
        if (row and row["n"]) != parse_strict(payload)
    ] == []


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    cases = {"1.50": 1.5, "-.5": -0.5, " 7 ": 7.0, "1.0E-5": 1e-5}
    cases |= dict.fromkeys(
        [None, "", "n/a", "1,204.50", "NaN", "Infinity", "1e999", "1d", "0x1p3"]
    )
    assert evaluate(spark, text.parse_decimal, cases) == list(cases.values())


def test_is_blank_matches_only_null_empty_or_ascii_whitespace(spark):
    cases = {
        None: True,
        b"": True,
        b" \t\r\n": True,
        b"{}": False,
        b"\x00": False,
        b"\xc2\xa0": False,
        b" \xff": False,
    }
    assert evaluate(spark, text.is_blank, cases, schemas.BINARY) == list(cases.values())


def test_invalid_utf8_is_replaced(spark):
    payloads = [b"a\xffb", b"\xe4\xbe", b"\xf0\x9f\x92x", "価".encode(), b""]
    assert evaluate(spark, text.as_text, payloads, schemas.BINARY) == [
        payload.decode(errors="replace") for payload in payloads
    ]
