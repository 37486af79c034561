"""Null-safe semi and anti joins: null keys match each other, as they do in `groupBy`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, struct, xxhash64

from tapewick.sources.scratch import with_size_stats


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with a match in `right`. Join keys must have the same types on both sides."""
    return _null_safe_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with no match in `right`. Join keys must have the same types on both sides."""
    return _null_safe_join(left, right, keys, "left_anti")


def prefilter_by_key_range(
    left: DataFrame, right: DataFrame, key: str, sequence_column: str
) -> DataFrame:
    """Return rows of `left` that share a `key` and a 65,536-wide bucket of `sequence_column` with `right`.

    IDs and offsets are sequential, so a few hours of trades span few buckets. Joining them with years
    of history then shuffles only the overlapping part of the history.
    """
    bucket = shiftright(sequence_column, 16).alias("_run")
    right_buckets = with_size_stats(right.select(key, bucket).distinct())
    return semi_join(left.select("*", bucket), right_buckets, [key, "_run"]).drop(
        "_run"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on a struct of the keys so nulls compare equal, with a leading hash to make sorting cheap.

    `right` is deduplicated before the one shuffle that the join already needs. Skew from duplicate
    keys in `left` is handled by adaptive query execution.
    """
    join_columns = {"_key_hash": xxhash64(*keys), "_key": struct(*keys)}
    right_keys = right.withColumns(join_columns).select(*join_columns).distinct()
    return (
        left.withColumns(join_columns)
        .join(right_keys, list(join_columns), how)
        .drop(*join_columns)
    )
