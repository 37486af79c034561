"""The declared layouts of messages, log records and tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()
LOCAL_TIME = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """The columns of `bases`, followed by the named nullable columns."""
    fields = [field for base in bases for field in base]
    return StructType(
        fields + [StructField(name, kind) for name, kind in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """The named columns of a schema, in the order given."""
    return StructType([schema[name] for name in names])


# What the publisher captures from the venue, and the JSON inside a capture.
FEED_MESSAGE = build_schema(message_id=BIGINT, received_at=INSTANT, message=STRING)
FEED_BODY = build_schema(
    type=STRING,
    product_id=STRING,
    trade_id=BIGINT,
    side=STRING,
    price=STRING,
    size=STRING,
    time=STRING,
)
PRODUCT = build_schema(product_id=STRING, list_position=BIGINT)

# A record of the keyed log, the JSON inside it, and a reader's place in the log.
LOG_RECORD = build_schema(
    log_key=BINARY,
    log_value=BINARY,
    topic=STRING,
    log_partition=INT,
    log_offset=BIGINT,
    log_timestamp=INSTANT,
)
TRADE_FIELDS = build_schema(
    symbol=STRING,
    trade_id=BIGINT,
    side=STRING,
    price=DOUBLE,
    size=DOUBLE,
    exchange_time=STRING,
    ingest_time=STRING,
)
PAYLOAD = build_schema(build_schema(exchange=STRING), TRADE_FIELDS)
POSITION = build_schema(topic=STRING, log_partition=INT, position=BIGINT)
SAVED_OFFSET = build_schema(
    batch_id=BIGINT,
    topic=STRING,
    log_partition=INT,
    end_offset=BIGINT,
    planned_at=INSTANT,
    is_committed=BOOLEAN,
)

# The 11-column trade table, partitioned by exchange hour.
NARROW_TRADE = build_schema(
    build_schema(log_key=STRING, log_offset=BIGINT),
    TRADE_FIELDS,
    exchange_time_ts=LOCAL_TIME,
    hour_id=STRING,
)
# The same with the rest of the record's address, for tables that are reconciled with the log.
ADDRESSED_TRADE = build_schema(
    select_fields(LOG_RECORD, "topic", "log_partition"), NARROW_TRADE
)
# The 18-column trade table, partitioned by ingest hour.
WIDE_TRADE = build_schema(
    build_schema(log_offset=BIGINT, log_key=STRING),
    TRADE_FIELDS,
    exchange_time_ts=LOCAL_TIME,
    ingest_time_ts=LOCAL_TIME,
    ingest_time_minute=LOCAL_TIME,
    exchange_second=INT,
    exchange_minute=INT,
    exchange_hour=INT,
    exchange_day=INT,
    exchange_month=INT,
    hour_id=STRING,
)
QUARANTINED_RECORD = build_schema(
    LOG_RECORD, symbol=STRING, trade_id=BIGINT, verdict=STRING
)

# Bookkeeping columns: a Parquet table stamps every row with the write that stored it.
LINEAGE = build_schema(
    commit_id=STRING, committed_at=INSTANT, commit_operation=STRING, commit_note=STRING
)

# A warehouse's inventory of writes and data files.
TABLE_COMMIT = build_schema(
    commit_id=BIGINT,
    table_name=STRING,
    table_version=BIGINT,
    committed_at=INSTANT,
    operation=STRING,
    commit_note=STRING,
)
TABLE_FILE = build_schema(
    file_path=STRING,
    table_name=STRING,
    hour_id=STRING,
    record_count=BIGINT,
    file_size_in_bytes=BIGINT,
    added_commit_id=BIGINT,
    removed_commit_id=BIGINT,
)
