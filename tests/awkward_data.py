"""A small edge-case dataset. All rows, including the corrupt ones, are synthetic.

It covers NaN and infinite values; timestamps on bucket boundaries, before 1970 and in the session time
zone's DST gap; one duplicated row that makes up a third of its table; sparse and negative IDs; multiple
topics; a consumer whose offsets were rewound; and commit timestamps that are out of version order.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tapewick.sources.dataset import TABLES
from tests.builders import (
    deliver,
    to_utc,
    to_iso_string,
    message,
    make_record,
    make_trade,
)

CLOCK = datetime(2024, 3, 1, 7, 20)
LISTED_SYMBOLS = ["BTC-USD", "ETH-USD", "SOL-USD", "FLAT-USD", "IDLE-USD"]
SYMBOLS = (
    ["BTC-USD"] * 8
    + ["ETH-USD"] * 6
    + ["SOL-USD", "FLAT-USD"] * 3
    + ["btc-usd", "BTC-USD ", "", "𝔹", "ｚ", None]
)
BOUNDARY_TIMES = [
    *[
        CLOCK - timedelta(hours=hours, microseconds=micros)
        for hours in (0, 6, 24, 48)
        for micros in (-1, 0, 1)
    ],
    datetime(2024, 3, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 1, 29, 23, 59, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1, 0, 0, 0, 500000),
    None,
]
INVALID_NUMBERS = [None, 0.0, -1.0, math.nan, math.inf]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "{}",
    "[]",
    "null",
    "ping",
    '{"symbol": "BTC-USD", "price": 1',
    '{"exchange": "x"}',
]
MALFORMED_PAYLOADS += [
    '{"symbol": "BTC-USD", "trade_id": 1} and more',
    '{"symbol": "BTC-USD", "trade_id": "7", "price": "1.5", "size": [1]}',
    '{"symbol": "ETH\\u002dUSD", "trade_id": 1.5, "price": 9, "exchange_time": "2024-03-01T00:20:00.123456789"}',
    '{"symbol": "SOL-USD", "trade_id": 3, "price": 1, "size": 1, "exchange_time": "2024-02-30T10:00:00Z"}',
    '{"symbol": "SOL-USD", "x": {"y": "}"}, "price": 1, "size": 1, "exchange_time": "2024-03-01T02:50:00-05:30"}',
]


def _trades(rng: random.Random, count: int, invalid_numbers: list) -> list[dict]:
    def maybe_edge_case(default, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    rows = []
    for _ in range(count):
        symbol = rng.choice(SYMBOLS)
        age = rng.choice(
            [
                rng.uniform(-600, 50 * 3600),
                rng.uniform(-600, 50 * 3600),
                rng.randrange(1500),
            ]
        )
        time = maybe_edge_case(CLOCK - timedelta(seconds=age), BOUNDARY_TIMES)
        price = (
            5.0
            if symbol == "FLAT-USD"
            else round(100 + 30 * math.sin(age / 5000) + rng.random(), 1)
        )
        rows.append(
            make_trade(
                maybe_edge_case(
                    rng.randrange(400), [None, -3, 65_535, 65_536, 2**41, 2**61]
                ),
                time,
                (
                    price
                    if symbol == "FLAT-USD"
                    else maybe_edge_case(price, [*invalid_numbers, price * 1.15])
                ),
                symbol=symbol,
                log_offset=rng.randrange(65_400, 65_700),
                side=maybe_edge_case(
                    rng.choice(["buy", "sell"]), [None, "BUY", " sell"]
                ),
                size=maybe_edge_case(rng.randrange(1, 64) / 8, invalid_numbers),
                ingest_time=maybe_edge_case(
                    to_iso_string(
                        time and time + timedelta(seconds=rng.randrange(-2, 20))
                    ),
                    [None, "2024"],
                ),
                hour_id=maybe_edge_case(
                    time and time.strftime("%Y%m%d00"), [None, "2024030107"]
                ),
            )
        )
    return rows


def _to_wide_row(row: dict) -> dict:
    time = row["exchange_time_ts"]
    parts = {
        f"exchange_{part}": time and getattr(time, part)
        for part in ("second", "minute", "hour", "day", "month")
    }
    return {**row, **parts, "ingest_time_ts": time, "ingest_time_minute": None}


def _generate_log_records(rng: random.Random, trades: list[dict]) -> list[dict]:
    records = {}
    for content in [
        *trades,
        *[text and text.encode() for text in MALFORMED_PAYLOADS * 3],
    ]:
        is_trade = isinstance(content, dict)
        offset = content["log_offset"] if is_trade else rng.randrange(65_400, 65_700)
        time = (is_trade and content["exchange_time_ts"]) or CLOCK
        logged_at = min(
            time + timedelta(seconds=rng.choice([0, 1, 300, 301, -300, 4000])), CLOCK
        )
        topic_partition = {
            "topic": rng.choice(["spot", "spot.b"]),
            "log_partition": rng.randrange(3),
        }
        records[offset, *topic_partition.values()] = make_record(
            offset, content, logged_at, **topic_partition
        )
    return list(records.values())


def _generate_saved_offsets(rng: random.Random) -> list[dict]:
    return [
        {
            "batch_id": batch * 20_000,
            "topic": topic,
            "log_partition": partition,
            "end_offset": 65_380 + 30 * batch + rng.choice([0, 0, -30, -70]),
            "planned_at": to_utc(
                datetime(2024, 3, 1, 3)
                + timedelta(minutes=30 * batch, seconds=partition)
            ),
            "is_committed": rng.random() < 0.8,
        }
        for topic, partitions in {
            "spot": [0, 1, 2, 9],
            "spot.b": [1],
            "unused": [0],
        }.items()
        for partition in partitions
        for batch in range(4 if partition == 2 else 0, 10)
        if rng.random() < 0.9
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    overrides = [{}] * 10 + [
        {"type": "Match"},
        {"type": None},
        {"price": "1,204.50"},
        {"price": 1e-5},
        {"size": "NaN"},
    ]
    overrides += [{"trade_id": "7"}, {"time": "soon"}, {"side": None}, {"size": ""}]
    return [
        message(
            message_id,
            rng.choice(MALFORMED_PAYLOADS[1:]) if rng.random() < 0.1 else None,
            rng.choice([CLOCK, datetime(2024, 3, 2, 12)])
            + timedelta(seconds=rng.randrange(-4000, 4000)),
            **{
                "product_id": rng.choice(SYMBOLS),
                "trade_id": rng.randrange(30),
                **rng.choice(overrides),
            },
        )
        for message_id in range(400)
    ]


def _generate_inventory(rng: random.Random) -> tuple[list[dict], list[dict]]:
    commit_counts = {"a.b.busy": 30, "a.b.Busy": 6, "a.b.new": 1}
    versions = [
        (name, n * 9000) for name, count in commit_counts.items() for n in range(count)
    ]
    commits = [
        {
            "commit_id": commit_id,
            "table_name": name,
            "table_version": version,
            "committed_at": to_utc(
                CLOCK - timedelta(minutes=rng.choice([90, 91, 200, 300, 400]))
            ),
            "operation": "append",
            "commit_note": rng.choice([None, "backfill"]),
        }
        for commit_id, (name, version) in enumerate(versions)
    ]
    files = []
    for file_index in range(200):
        added_id = rng.randrange(40)
        files.append(
            {
                "file_path": f"data/{file_index}.parquet",
                "table_name": rng.choice(
                    ["a.b.busy", "a.b.busy", "a.b.Busy", "a.b.unknown"]
                ),
                "hour_id": rng.choice([None, "2024030105", "2024030106", "2024030107"]),
                "record_count": rng.randrange(1000),
                "file_size_in_bytes": rng.choice([0, 900, 2**27 - 1, 2**27]),
                "added_commit_id": added_id,
                "removed_commit_id": rng.choice(
                    [None, None, added_id - 1, added_id + 1, added_id + 3, added_id + 9]
                ),
            }
        )
    return commits, files


def tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    logged_trades = _trades(rng, 900, [None, 0.0, -1.0])
    stored_trades = _trades(rng, 1600, INVALID_NUMBERS) + logged_trades[:400]
    commits, files = _generate_inventory(rng)
    return {
        "trades": stored_trades
        + [make_trade(7, CLOCK - timedelta(minutes=3), 101.0)] * 1000,
        "batch_trades": [
            _to_wide_row(row)
            for row in _trades(rng, 900, INVALID_NUMBERS) + stored_trades[:100] * 2
        ],
        "trade_log": _generate_log_records(rng, logged_trades),
        "saved_offsets": _generate_saved_offsets(rng),
        "feed_messages": _generate_messages(rng),
        "products": [
            {"product_id": symbol, "list_position": i}
            for i, symbol in enumerate(LISTED_SYMBOLS)
        ],
        "table_commits": commits,
        "table_files": files,
    }


def write(data_dir: Path, empty: bool = False, seed: int = 11) -> str:
    """Write each table as a directory of three Parquet files, distributing rows round-robin."""
    for name, rows in tables(seed).items():
        for part in range(3):
            deliver(
                data_dir / f"{name}.parquet",
                [] if empty else rows[part::3],
                TABLES[name],
            )
    return str(data_dir)
