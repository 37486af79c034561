"""Upsert rows by key into a derived table, such as the candle table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapewick.functions.times import utc_now
from tapewick.operators.matching import anti_join, semi_join
from tapewick.sources.commits import Commit
from tapewick.sources.scratch import cached
from tapewick.sources.table import ParquetTable


def upsert(
    table: ParquetTable,
    source_df: DataFrame,
    keys: Sequence[str],
    commit: Commit | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Insert or replace rows by key. Keys must be unique in `source_df` and never change partition.

    If given, `combine` merges the existing and incoming rows into one row per key instead. A retried
    commit skips keys it has already written, so nothing is double-counted. Only affected partitions
    are listed, read and rewritten.
    """
    commit = commit or Commit()
    columns = table.schema.names
    table.finish_interrupted_rewrites()
    if table.is_empty():
        table.append(source_df, commit)
        return
    with cached(source_df.select(*columns)) as changes_df:
        partitions = table.partitions_of(changes_df)
        if not partitions:
            return
        existing_df = table.read_with_lineage(partitions)
        if commit.is_retry:
            changes_df = anti_join(
                changes_df, existing_df.filter(col("commit_id") == commit.id), keys
            )
        retained_df = anti_join(existing_df, changes_df, keys)
        if combine:
            changes_df = combine(
                changes_df.unionByName(
                    semi_join(existing_df, changes_df, keys).select(*columns)
                )
            )
        changes_with_lineage = commit.stamp(changes_df.select(*columns), "upsert")
        table.expire_versions(utc_now())
        table.rewrite_partitions(
            retained_df.unionByName(changes_with_lineage), partitions
        )
