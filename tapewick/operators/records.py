"""Transformations from log records to table rows, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    desc,
    hour,
    least,
    minute,
    month,
    second,
    when,
)
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.functions.text import (
    as_text,
    pushdown_barrier,
    expand_with_pushdown_barrier,
    is_blank,
    parse_json_object,
)
from tapewick.functions.times import LOCAL_ZONE, floor_to_minute, hour_id, parse_local

LOG_PARTITION = ["topic", "log_partition"]
LOG_ADDRESS = [*LOG_PARTITION, "log_offset"]

ACCEPTED = "accepted"


def decode(records: DataFrame) -> DataFrame:
    """Decode each record's key and value to strings."""
    return records.withColumns(
        {name: as_text(col(name)) for name in ("log_key", "log_value")}
    )


def drop_blank(records: DataFrame) -> DataFrame:
    """Drop records with a blank payload. Malformed payloads are kept."""
    return records.filter(~is_blank(col("log_value")))


def prefilter_by_symbols(records: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Keep records whose payload may contain one of `symbols`, without parsing the JSON.

    A symbol can only appear in JSON literally or with backslash escapes, so there are no false negatives.
    """
    payload = col("log_value").cast("string")
    may_match = payload.contains("\\")
    for symbol in symbols:
        may_match = payload.contains(symbol) | may_match
    return records.filter(may_match)


def parse_payloads(
    records: DataFrame, fields: Sequence[str] = schemas.PAYLOAD.names
) -> DataFrame:
    """Parse payload `fields` into columns. Parsing dominates ingestion cost, so request only those needed."""
    payload = parse_json_object(
        col("log_value").cast("string"), schemas.select_fields(schemas.PAYLOAD, *fields)
    )
    return records.select("*", expand_with_pushdown_barrier(payload))


def with_local_time(
    df: DataFrame, text_column: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Parse an ISO-8601 string column into a local timestamp column named `<text_column>_ts`."""
    return df.withColumn(
        f"{text_column}_ts", pushdown_barrier(parse_local(col(text_column), zone))
    )


def with_hour_id(df: DataFrame, time_column: str = "exchange_time_ts") -> DataFrame:
    """Add the `hour_id` partition key, derived from a local timestamp (exchange time by default)."""
    return df.withColumn("hour_id", hour_id(col(time_column)))


def with_calendar(trades: DataFrame) -> DataFrame:
    """Add the second, minute, hour, day of the month and month of the local exchange time."""
    extractors = {
        "second": second,
        "minute": minute,
        "hour": hour,
        "day": dayofmonth,
        "month": month,
    }
    return trades.withColumns(
        {
            f"exchange_{name}": extract("exchange_time_ts")
            for name, extract in extractors.items()
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Values that cannot be cast become null."""
    source_schema = df.schema

    def cast_column(name: str) -> Column:
        target_type = schema[name].dataType
        return (
            col(name)
            if source_schema[name].dataType == target_type
            else col(name).try_cast(target_type).alias(name)
        )

    return df.select(*map(cast_column, schema.names))


def parse_trades(records: DataFrame, *fields: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse each record into a row with its log metadata, decoded key, `fields` and `exchange_time_ts`."""
    parsed = parse_payloads(
        records, list(dict.fromkeys([*fields, "exchange_time"]))
    ).drop("log_value")
    return with_local_time(parsed, "exchange_time", zone).withColumn(
        "log_key", as_text(col("log_key"))
    )


def to_addressed(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert non-blank records to the 11-column narrow schema, plus topic and log partition."""
    trades = parse_trades(drop_blank(records), *schemas.TRADE_FIELDS.names, zone=zone)
    return conform_to_schema(with_hour_id(trades), schemas.ADDRESSED_TRADE)


def to_narrow(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert non-blank records to the 11-column narrow schema, with exchange hour as the partition key."""
    return to_addressed(records, zone).drop(*LOG_PARTITION)


def to_wide(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert all records to the 18-column wide schema, with ingest hour as the partition key."""
    trades = with_local_time(
        parse_trades(records, *schemas.TRADE_FIELDS.names, zone=zone),
        "ingest_time",
        zone,
    )
    trades = with_calendar(trades).withColumn(
        "ingest_time_minute", floor_to_minute(col("ingest_time_ts"))
    )
    return conform_to_schema(with_hour_id(trades, "ingest_time_ts"), schemas.WIDE_TRADE)


def with_verdict(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Parse and validate raw records, setting `verdict` to the first failed check or "accepted"."""
    parsed = with_local_time(parse_payloads(records), "exchange_time", zone)
    all_fields_null = least(*[col(name).isNull() for name in schemas.PAYLOAD.names])
    status = when(is_blank(col("log_value")), "blank").when(
        all_fields_null, "malformed"
    )
    for name in ("symbol", "trade_id", "price", "size"):
        status = status.when(col(name).isNull(), f"no_{name}")
    status = status.when(col("exchange_time_ts").isNull(), "bad_time")
    return parsed.withColumn("verdict", status.otherwise(ACCEPTED))


def latest_ingested(
    records: DataFrame, count: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the latest `count` trades by publisher ingest time. Only those records are fully parsed."""
    newest_first = [desc("ingest_time_ts"), *LOG_ADDRESS]
    timestamped = with_local_time(
        parse_payloads(records, ["ingest_time"]), "ingest_time", zone
    )
    fields = ["symbol", "trade_id", "side", "price", "size"]
    latest_trades = parse_trades(
        timestamped.orderBy(*newest_first).limit(count), *fields, zone=zone
    )
    columns = [*LOG_ADDRESS, *fields, "exchange_time_ts", "ingest_time_ts"]
    return latest_trades.select(*columns).orderBy(*newest_first)
