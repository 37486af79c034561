"""Transform exchange feed messages into keyed, partitioned log records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tapewick import schemas
from tapewick.functions.text import (
    expand_with_pushdown_barrier,
    parse_decimal,
    parse_json_object,
)
from tapewick.functions.times import HOUR, bucket_start, format_utc

# The exchange's message type for trades.
TRADE_TYPE = "match"


def parse_messages(
    messages: DataFrame, schema: StructType = schemas.FEED_BODY
) -> DataFrame:
    """Parse the JSON in `message` and add a column for each field in `schema`."""
    return messages.select(
        "*", expand_with_pushdown_barrier(parse_json_object(col("message"), schema))
    )


def filter_trade_messages(
    parsed: DataFrame, product_ids: Sequence[str] | None = None
) -> DataFrame:
    """Keep trade messages, optionally restricted to `product_ids`."""
    trades = parsed.filter(col("type") == TRADE_TYPE)
    return (
        trades
        if product_ids is None
        else trades.filter(col("product_id").isin(list(product_ids)))
    )


def normalize(
    messages: DataFrame, exchange: str, product_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per trade message with `message_id`, `received_at` and the payload fields.

    Missing or malformed fields become null, so a bad message cannot fail the publisher.
    """
    return filter_trade_messages(parse_messages(messages), product_ids).select(
        "message_id",
        "received_at",
        lit(exchange).alias("exchange"),
        col("product_id").alias("symbol"),
        "trade_id",
        "side",
        parse_decimal(col("price")).alias("price"),
        parse_decimal(col("size")).alias("size"),
        col("time").alias("exchange_time"),
        format_utc(col("received_at")).alias("ingest_time"),
    )


def filter_subscribed_trades(trades: DataFrame, products: DataFrame) -> DataFrame:
    """Keep trades whose symbol is in the subscribed products table."""
    return trades.join(products, col("symbol") == col("product_id"), "left_semi")


def with_home_partition(
    df: DataFrame, products: DataFrame, symbol_column: str = "symbol"
) -> DataFrame:
    """Add `home_partition`: the symbol's index in the product list, or 0 if it is not listed."""
    joined = df.join(products, col(symbol_column) == col("product_id"), "left")
    return joined.select(
        *df.columns, zeroifnull("list_position").cast("int").alias("home_partition")
    )


def encode(routed_trades: DataFrame, topic: str) -> DataFrame:
    """Serialize trades with an assigned partition into log records keyed by symbol.

    `message_id` serves as the offset when no broker assigns one: it is unique, increases in
    arrival order, and is stable across micro-batch retries.
    """
    payload = to_json(struct(*schemas.PAYLOAD.names), {"ignoreNullFields": "false"})
    return routed_trades.select(
        col("symbol").cast("binary").alias("log_key"),
        payload.cast("binary").alias("log_value"),
        lit(topic).alias("topic"),
        col("home_partition").alias("log_partition"),
        col("message_id").alias("log_offset"),
        timestamp_millis(unix_millis("received_at")).alias("log_timestamp"),
    )


def to_records(
    messages: DataFrame, products: DataFrame, exchange: str, topic: str
) -> DataFrame:
    """Normalize, route and serialize a batch or stream of messages for the publisher."""
    return encode(with_home_partition(normalize(messages, exchange), products), topic)


def summarize_messages(messages: DataFrame) -> DataFrame:
    """Count messages, bytes and incomplete trades per UTC hour and message type."""
    required_fields = [col(name) for name in ("product_id", "trade_id", "side", "time")]
    required_fields += [parse_decimal(col(name)) for name in ("price", "size")]
    has_missing_field = greatest(*[field.isNull() for field in required_fields])
    return (
        parse_messages(
            messages,
            schemas.build_schema(
                **dict.fromkeys(schemas.FEED_BODY.names, schemas.STRING)
            ),
        )
        .withColumn("hour_start", bucket_start("received_at", HOUR))
        .groupBy("hour_start", col("type").alias("message_type"))
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("message")).alias("total_bytes"),
            count_if((col("type") == TRADE_TYPE) & has_missing_field).alias(
                "incomplete_trades"
            ),
        )
    )
