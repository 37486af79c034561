"""Builders for small test tables. All trades, payloads and messages are synthetic."""

import json
import os
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewick import schemas

NOON = datetime(2024, 3, 1, 12)
LOCAL_OFFSET = timedelta(hours=7)


def at(seconds: float) -> datetime:
    """Return the local timestamp `seconds` after noon."""
    return NOON + timedelta(seconds=seconds)


def to_utc(local_time: datetime) -> datetime:
    return (local_time - LOCAL_OFFSET).replace(tzinfo=UTC)


def to_iso_string(local_time: datetime | None) -> str | None:
    return local_time and to_utc(local_time).isoformat().replace("+00:00", "Z")


def make_trade(
    trade_id: int | None = 1,
    time: datetime | None = NOON,
    price: float | None = 100.0,
    **overrides,
) -> dict:
    """Build a row of the narrow (11-column) trade table."""
    return {
        "log_key": overrides.get("symbol", "BTC-USD"),
        "log_offset": trade_id or 0,
        "symbol": "BTC-USD",
        "trade_id": trade_id,
        "side": "buy",
        "price": price,
        "size": 1.0,
        "exchange_time": to_iso_string(time),
        "ingest_time": to_iso_string(time),
        "exchange_time_ts": time,
        "hour_id": time and time.strftime("%Y%m%d%H"),
        **overrides,
    }


def make_payload(row: dict) -> bytes:
    return json.dumps(
        {
            "exchange": "demo_venue",
            **{name: row[name] for name in schemas.TRADE_FIELDS.names},
        }
    ).encode()


def make_record(
    offset: int,
    content: dict | bytes | None,
    logged: datetime | None = None,
    **overrides,
) -> dict:
    """Build a log record from a trade or raw bytes. The log timestamp defaults to the trade's exchange time."""
    is_trade = isinstance(content, dict)
    return {
        "log_key": (
            content["symbol"].encode() if is_trade and content["symbol"] else None
        ),
        "log_value": make_payload(content) if is_trade else content,
        "topic": "trades",
        "log_partition": 0,
        "log_offset": offset,
        "log_timestamp": to_utc(
            logged or (is_trade and content["exchange_time_ts"]) or NOON
        ),
        **overrides,
    }


def message(
    message_id: int, content: str | None = None, received: datetime = NOON, **overrides
) -> dict:
    """Build a captured feed message from raw text, or from a default trade message with field overrides."""
    defaults = {
        "type": "match",
        "product_id": "BTC-USD",
        "trade_id": message_id,
        "side": "buy",
    }
    body = {
        **defaults,
        "price": "100.5",
        "size": "2",
        "time": to_iso_string(received),
        **overrides,
    }
    text = json.dumps(body) if content is None else content
    return {"message_id": message_id, "received_at": to_utc(received), "message": text}


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = schemas.NARROW_TRADE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def create_log_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_dataframe(spark, rows, schemas.LOG_RECORD)


def products(spark: SparkSession, *symbols: str) -> DataFrame:
    return make_dataframe(
        spark,
        [{"product_id": s, "list_position": n} for n, s in enumerate(symbols)],
        schemas.PRODUCT,
    )


def deliver(
    directory: Path, rows: Sequence[dict], schema: StructType = schemas.LOG_RECORD
) -> None:
    """Add a Parquet file to a directory, with a later modification time than the existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(rows, schema), path)
    mtime = path.stat().st_mtime + file_index
    os.utime(path, (mtime, mtime))


def list_data_files(location: str | Path) -> dict[str, set[str]]:
    """Return the names of a table's data files on disk, keyed by partition value."""
    partition_dirs = [path for path in Path(location).iterdir() if "=" in path.name]
    return {
        path.name.partition("=")[2]: {file.name for file in path.glob("*.parquet")}
        for path in partition_dirs
    }


def uncommit_last_batch(checkpoint: str | Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash after a batch ran but before it committed."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
