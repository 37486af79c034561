"""Timestamp parsing, time zone conversion and bucketing.

An *instant* is a TIMESTAMP. A *local time* is the market's wall-clock time, stored as TIMESTAMP_NTZ.
Spark's `date_format`, `date_trunc` and `timestampdiff` convert local times through the session time
zone, which shifts values that fall in a DST gap. Nothing here depends on the session time zone.
"""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    expr,
    floor,
    from_utc_timestamp,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    minute,
    month,
    pmod,
    replace,
    substring,
    translate,
    unix_micros,
    when,
    window,
    year,
)

LOCAL_ZONE = "Asia/Bangkok"

SECONDS_PER_MINUTE = 60
HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# ISO-8601: a date and time with up to nine fractional digits, followed by "Z" or an offset.
_DATE_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def local_literal(moment: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal that supports predicate pushdown."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a local time without a zone, got {moment}")
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def instant_literal(moment: datetime) -> Column:
    """Convert a timezone-aware datetime to a TIMESTAMP_LTZ literal."""
    if moment.tzinfo is None:
        raise ValueError(f"expected a time with a zone, got {moment}")
    return expr(f"TIMESTAMP_LTZ '{moment.isoformat()}'")


def _local_epoch() -> Column:
    return local_literal(datetime(1970, 1, 1))


def seconds(count: Column | int) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL '1' SECOND") * count


def parse_instant(text: Column) -> Column:
    """ISO-8601 text as an instant cut to microseconds: UTC without a zone, null if unreadable.

    The pattern keeps out what Spark's lenient cast would accept, such as a bare year. The cast
    takes half as long for "Z" as for the "+00:00" that the publisher writes.
    """
    has_zone = text.rlike(_DATE_TIME_PATTERN + _ZONE_OFFSET_PATTERN + r"\z")
    lacks_zone = text.rlike(_DATE_TIME_PATTERN + r"\z")
    utc = lit("Z")
    normalized = when(has_zone, replace(text, lit("+00:00"), utc)).when(
        lacks_zone, concat(text, utc)
    )
    return normalized.try_cast("timestamp_ltz")


def to_local(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to local time in `zone`."""
    local_micros = unix_micros(from_utc_timestamp(instant, zone))
    return _local_epoch() + expr("INTERVAL '0.000001' SECOND") * local_micros


def parse_local(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Parse ISO-8601 text and convert it to local time, or null if invalid."""
    return to_local(parse_instant(text), zone)


def format_utc(instant: Column) -> Column:
    """Format an instant as ISO-8601 in UTC, always with six fractional digits."""
    date_time = substring(to_local(instant, "UTC").cast("string"), 1, 19)
    fraction = lpad(
        pmod(unix_micros(instant), lit(MICROS_PER_SECOND)).cast("string"), 6, "0"
    )
    return concat(translate(date_time, " ", "T"), lit("."), fraction, lit("+00:00"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from one local time to another."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_seconds(local: Column) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00 local time."""
    return (local - _local_epoch()).cast("bigint")


def slot_number(local: Column, width_seconds: int) -> Column:
    """Return the fixed-width bucket index of a local time. The index is non-decreasing over time."""
    return floor(epoch_seconds(local) / width_seconds)


def bucket_start(time_col: Column | str, width_seconds: int) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window containing a timestamp.

    Spark drops rows with a null timestamp and allows only one window duration per projection.
    """
    return window(time_col, f"{width_seconds} seconds").start


def floor_to_minute(local: Column) -> Column:
    """Truncate a local time to the minute. Unlike `bucket_start`, this keeps rows with a null timestamp."""
    return make_timestamp_ntz(
        year(local), month(local), dayofmonth(local), hour(local), minute(local), lit(0)
    )


def hour_id(local: Column) -> Column:
    """Return a local time's hourly partition key (yyyyMMddHH), which sorts chronologically as a string."""
    date_key = (year(local).cast("bigint") * 100 + month(local)) * 100 + dayofmonth(
        local
    )
    return lpad((date_key * 100 + hour(local)).cast("string"), 10, "0")


def hour_id_at(local_time: datetime) -> str:
    """Return the hourly partition key for a local datetime."""
    return local_time.strftime("%Y%m%d%H")


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def wall_clock(instant: datetime | None = None, zone: str = LOCAL_ZONE) -> datetime:
    """Convert an instant (default: now) to a naive local datetime in `zone`."""
    return (instant or utc_now()).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
