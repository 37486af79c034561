"""Reports on a warehouse's inventory of commits (`TABLE_COMMIT`) and data files (`TABLE_FILE`)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tapewick.functions.times import instant_literal
from tapewick.operators import filters, ordered

MIB = 1024 * 1024
TARGET_FILE_BYTES = 128 * MIB


def live(files: DataFrame) -> DataFrame:
    """Return the files that no commit has removed."""
    return files.filter(col("removed_commit_id").isNull())


def file_size_stats(files: DataFrame, *keys: str) -> DataFrame:
    """Compute min, max and mean file size in MiB, file count and total bytes, per `keys` or overall."""
    size_aggregates = {"min_mb": F.min, "max_mb": F.max, "avg_mb": avg}
    return files.groupBy(*keys).agg(
        *[
            (aggregate("file_size_in_bytes") / MIB).alias(name)
            for name, aggregate in size_aggregates.items()
        ],
        count("*").alias("file_count"),
        zeroifnull(F.sum("file_size_in_bytes")).alias("size_in_bytes"),
    )


def compaction_candidates(
    files: DataFrame,
    as_of: datetime,
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_input_files: int = 2,
) -> DataFrame:
    """Return closed hourly partitions with enough small live files to compact, and their target file counts."""
    small_files = filters.filter_closed_hours(live(files), as_of).filter(
        col("file_size_in_bytes") < target_file_bytes
    )
    return (
        small_files.groupBy("table_name", "hour_id")
        .agg(
            count("*").alias("small_files"),
            F.sum("file_size_in_bytes").alias("small_bytes"),
            F.sum("record_count").alias("small_rows"),
        )
        .filter(col("small_files") >= min_input_files)
        .withColumn(
            "target_files",
            greatest(ceil(col("small_bytes") / target_file_bytes), lit(1)),
        )
    )


def history(commits: DataFrame, files: DataFrame) -> DataFrame:
    """Return each commit with its counts of added and removed files and rows, and the resulting table row count."""
    is_added = col("is_removal") == 0
    metrics = {
        "files_added": count_if(is_added),
        "rows_added": F.sum(when(is_added, col("record_count"))),
        "bytes_added": F.sum(when(is_added, col("file_size_in_bytes"))),
        "files_removed": count_if(~is_added),
        "rows_removed": F.sum(when(~is_added, col("record_count"))),
    }
    commit_ids = array("added_commit_id", "removed_commit_id")
    changes = (
        files.select("*", posexplode(commit_ids).alias("is_removal", "commit_id"))
        .groupBy("commit_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    commit_columns = [
        "table_name",
        "table_version",
        "committed_at",
        "operation",
        "commit_note",
    ]
    commit_metrics = commits.join(changes, "commit_id", "left").select(
        *commit_columns, *[zeroifnull(name).alias(name) for name in metrics]
    )
    return _running_aggregates_by_version(
        commit_metrics,
        total_rows=ordered.total(col("rows_added") - col("rows_removed")),
    )


def _running_aggregates_by_version(
    commits: DataFrame, inclusive: bool = True, **aggregates: ordered.RunningAggregate
) -> DataFrame:
    chunks = ordered.number_chunks(col("table_version"))
    return ordered.with_running_aggregates(
        commits, ["table_name"], ["table_version"], chunks, aggregates, inclusive
    )


def kept_commits(commits: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the commits to retain: those at or after `cutoff`, plus each table's current version."""
    current_versions = commits.groupBy("table_name").agg(
        F.max("table_version").alias("table_version")
    )
    is_recent = col("committed_at") >= instant_literal(cutoff)
    old_but_current = commits.filter(~is_recent).join(
        current_versions, ["table_name", "table_version"], "left_semi"
    )
    return commits.filter(is_recent).unionByName(old_but_current)


def freed_files(
    commits: DataFrame, retained_commits: DataFrame, files: DataFrame
) -> DataFrame:
    """Return removed files that no retained version references. Files with an unknown commit are never freed.

    Commit timestamps may be out of order, so retained versions can lie between expired ones. A file is
    unreferenced if the last retained version before its removal, if any, precedes the version that added it.
    """
    version_keys = ["table_name", "table_version"]
    versions = (
        commits.select(*version_keys)
        .unionByName(
            retained_commits.select(*version_keys, col("table_version").alias("kept")),
            allowMissingColumns=True,
        )
        .groupBy(*version_keys)
        .agg(F.max("kept").alias("kept"))
    )
    with_last_retained = _running_aggregates_by_version(
        versions, inclusive=False, last_kept=ordered.running_max(col("kept"))
    )
    add_commits = commits.select(
        "table_name", col("commit_id").alias("added_commit_id"), "table_version"
    )
    remove_commits = commits.join(with_last_retained, version_keys).select(
        "table_name", col("commit_id").alias("removed_commit_id"), "last_kept"
    )
    return (
        files.join(add_commits, ["table_name", "added_commit_id"])
        .join(remove_commits, ["table_name", "removed_commit_id"])
        .filter(col("last_kept").isNull() | (col("last_kept") < col("table_version")))
        .select("table_name", "file_path", "file_size_in_bytes")
    )


def expiry_report(
    commits: DataFrame, retained_commits: DataFrame, unreferenced_files: DataFrame
) -> DataFrame:
    """Report the number of versions expired and retained, and the files and bytes freed, per table."""
    version_counts = commits.groupBy("table_name").agg(count("*").alias("versions"))
    retained_stats = retained_commits.groupBy("table_name").agg(
        count("*").alias("versions_kept"),
        F.min("table_version").alias("oldest_kept_version"),
    )
    freed_stats = unreferenced_files.groupBy("table_name").agg(
        count("*").alias("files"), F.sum("file_size_in_bytes").alias("bytes")
    )
    return (
        version_counts.join(retained_stats, "table_name")
        .join(freed_stats, "table_name", "left")
        .select(
            "table_name",
            (col("versions") - col("versions_kept")).alias("versions_expired"),
            "versions_kept",
            "oldest_kept_version",
            zeroifnull("files").alias("files_freed"),
            zeroifnull("bytes").alias("bytes_freed"),
        )
    )
