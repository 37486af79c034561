"""Shared DataFrame and column helpers for the corpus operators."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    translate,
    xxhash64,
)

from tapewick.llm.staging import materialize
from tapewick.operators.ordered import with_running_aggregates, total

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def deduplicate_by_id(df: DataFrame, id_column: str, *tie_breakers: str) -> DataFrame:
    """Return one row per id, dropping rows with a null id.

    Among duplicates, keeps the first row ordered by `tie_breakers` (ascending, nulls last). If
    there are no duplicates, only the ids are shuffled.
    """
    non_null = df.filter(col(id_column).isNotNull())
    if (
        non_null.groupBy(id_column)
        .agg(F.count("*").alias("uses"))
        .filter(col("uses") > 1)
        .count()
        == 0
    ):
        return non_null
    order_by = [col(f"row.{name}").asc_nulls_last() for name in tie_breakers]
    rank = row_number().over(Window.partitionBy(f"row.{id_column}").orderBy(*order_by))
    ranked = non_null.select(struct("*").alias("row")).withColumn("rank", rank)
    return ranked.filter(col("rank") == 1).select("row.*")


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for each non-null id. Duplicate ids keep the text that sorts first."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), col("text").cast("string")),
        "doc_id",
        "text",
    )


def exclude_doc_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `excluded`. The ids are materialized so Spark can broadcast a small set."""
    ids = materialize(excluded.select("doc_id"))
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def block_count(spark: SparkSession, total_size: int, block_size: int) -> int:
    """Return the number of blocks needed for a target `block_size`, with at least one per shuffle partition."""
    return max(
        math.ceil(total_size / block_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def hash_block_id(n_blocks: Column | int, *keys: Column | str) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed block id in [0, `n_blocks`)."""
    return pmod(xxhash64(*keys), lit(n_blocks)).cast("int")


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to `count` - 1. `count` must be at least 1."""
    return explode(sequence(lit(0), lit(count).cast("int") - 1))


def with_cumulative_offset(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add the running sum of `value` over preceding rows with the same `keys`, excluding the current row.

    The first `order_by` column must be a 64-bit hash; its top bits distribute each key across 1,024 tasks.
    """
    return with_running_aggregates(
        df,
        keys,
        order_by,
        [shiftright(order_by[0], 54)],
        {name: total(value)},
        inclusive=False,
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str, separators: str = WHITESPACE_PATTERN) -> Column:
    """Split text on the `separators` regex and drop empty tokens. Null text returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), separators), "")
