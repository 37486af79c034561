"""DuckDB SQL fragments shared by the reference queries."""

CLOCK = "TIMESTAMP '2024-03-01 07:20:00'"
MARKET_ORDER = "ORDER BY exchange_time_ts, trade_id NULLS FIRST, price NULLS FIRST"
CALENDAR_SECOND = "exchange_day, exchange_hour, exchange_minute, exchange_second"
TRADE_FIELDS = "symbol, trade_id, side, price, size, exchange_time, ingest_time"
NARROW_COLUMNS = f"log_key, log_offset, {TRADE_FIELDS}, exchange_time_ts, hour_id"
LATEST_FIRST = "ORDER BY " + ", ".join(
    f"{name} DESC NULLS LAST" for name in ["log_offset", *NARROW_COLUMNS.split(", ")]
)

IS_USABLE = """
    symbol IS NOT NULL AND exchange_time_ts IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
"""
USABLE = f"(SELECT * FROM trades WHERE {IS_USABLE})"

OHLCV = f"""
    first(price {MARKET_ORDER}) AS open, max(price) AS high, min(price) AS low,
    last(price {MARKET_ORDER}) AS close, sum(size) AS volume, count(*) AS trades
"""


def bucket(bucket_seconds: int, timestamp: str = "exchange_time_ts") -> str:
    """Build SQL that truncates a timestamp to the start of its time bucket."""
    return f"time_bucket(INTERVAL {bucket_seconds} SECOND, {timestamp})"


def hour_id(timestamp: str) -> str:
    """Build SQL that formats a timestamp as yyyyMMddHH."""
    return f"strftime({timestamp}, '%Y%m%d%H')"


def candles(source: str, bucket_seconds: int, condition: str = "true") -> str:
    """Build SQL that aggregates the rows matching `condition` into OHLCV candles."""
    return f"""
        SELECT symbol, {bucket(bucket_seconds)} AS bucket_start, max(exchange_time_ts) AS exchange_time_max, {OHLCV}
        FROM {source} WHERE exchange_time_ts IS NOT NULL AND {condition} GROUP BY ALL
    """


def local(instant: str) -> str:
    """Build SQL that converts an instant to local time (UTC+7)."""
    return f"make_timestamp(epoch_us({instant})) + INTERVAL 7 HOUR"


def parsed_local(text: str) -> str:
    """Build SQL that parses an ISO-8601 string to local time from its components rather than with a direct cast."""
    pattern = r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):?(\d\d)?)?"
    date_time, fraction, sign, hours, minutes = (
        f"regexp_extract({text}, '^{pattern}$', {n})" for n in range(1, 6)
    )
    offset = f"CAST({sign} || '1' AS INT) * (CAST('0' || {hours} AS INT) * 60 + CAST('0' || {minutes} AS INT))"
    return f"""(
        TRY_CAST({date_time} AS TIMESTAMP) + to_microseconds(CAST(rpad({fraction}, 6, '0') AS INT))
        + to_minutes(7 * 60 - {offset})
    )"""


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_number(field: str, sql_type: str) -> str:
    """Build SQL that extracts a field from `body` if it is an unquoted number compatible with `sql_type`."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return f"CASE WHEN json_type(body, '$.{field}') IN ({json_types}) THEN TRY_CAST(body ->> '$.{field}' AS {sql_type}) END"


def json_decimal(field: str) -> str:
    """Build SQL that extracts a quoted or unquoted field from `body` as a finite double."""
    number = f"TRY_CAST(body ->> '$.{field}' AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


PARSED_LOG = f"""(
    WITH texts AS (
        SELECT * REPLACE (decode(log_key) AS log_key), {json_object("decode(log_value)")} AS body,
            coalesce(regexp_full_match(decode(log_value), '[ \\t\\r\\n]*'), true) AS is_blank
        FROM trade_log
    ), fields AS (
        SELECT topic, log_partition, log_offset, log_timestamp, log_key, is_blank,
            body ->> '$.exchange' AS exchange, body ->> '$.symbol' AS symbol, body ->> '$.side' AS side,
            {json_number("trade_id", "BIGINT")} AS trade_id,
            {json_number("price", "DOUBLE")} AS price, {json_number("size", "DOUBLE")} AS size,
            body ->> '$.exchange_time' AS exchange_time, body ->> '$.ingest_time' AS ingest_time
        FROM texts
    ), times AS (
        SELECT *, {parsed_local("exchange_time")} AS exchange_time_ts, {parsed_local("ingest_time")} AS ingest_time_ts
        FROM fields
    )
    SELECT *, {hour_id("exchange_time_ts")} AS hour_id FROM times
)"""

WIDE_LOG = f"""(
    SELECT log_offset, log_key, {TRADE_FIELDS}, exchange_time_ts, ingest_time_ts,
        date_trunc('minute', ingest_time_ts) AS ingest_time_minute,
        second(exchange_time_ts)::INT AS exchange_second, minute(exchange_time_ts)::INT AS exchange_minute,
        hour(exchange_time_ts)::INT AS exchange_hour, day(exchange_time_ts)::INT AS exchange_day,
        month(exchange_time_ts)::INT AS exchange_month, {hour_id("ingest_time_ts")} AS hour_id
    FROM {PARSED_LOG}
)"""

PARSED_FEED = f"""(
    SELECT message_id, received_at, message, body, body ->> '$.type' AS message_type,
        body ->> '$.product_id' AS symbol, {json_number("trade_id", "BIGINT")} AS trade_id,
        body ->> '$.side' AS side, {json_decimal("price")} AS price, {json_decimal("size")} AS size,
        body ->> '$.time' AS exchange_time
    FROM (SELECT *, {json_object("message")} AS body FROM feed_messages)
)"""

COMMITTED = """(
    SELECT topic, log_partition, arg_max(end_offset, batch_id) AS committed_offset
    FROM saved_offsets WHERE is_committed GROUP BY ALL
)"""

SAME_RECORD = """
    t.log_key IS NOT DISTINCT FROM r.log_key AND t.log_offset = r.log_offset
    AND t.trade_id IS NOT DISTINCT FROM r.trade_id
"""
UNSTORED = f"""(
    SELECT {NARROW_COLUMNS} FROM {PARSED_LOG} r
    WHERE NOT is_blank AND NOT EXISTS (SELECT 1 FROM trades t WHERE {SAME_RECORD})
)"""
