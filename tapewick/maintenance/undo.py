"""Roll back a bad append using only the table's own lineage columns."""

from pyspark.sql.functions import col

from tapewick.sources.folders import Partition
from tapewick.sources.table import ParquetTable


def find_commit_by_note(table: ParquetTable, note: str) -> str | None:
    """Return the ID of the unique commit with this note, or None if no rows match."""
    table.finish_interrupted_rewrites()
    matches = (
        table.read_with_lineage()
        .filter(col("commit_note") == note)
        .select("commit_id")
        .distinct()
        .take(2)
    )
    if len(matches) > 1:
        raise ValueError(
            f"several commits of {table.location} are noted {note!r}; name one by its id"
        )
    return matches[0].commit_id if matches else None


def undo_append(table: ParquetTable, commit_id: str | None) -> list[Partition]:
    """Delete the rows added by one append commit, and return the affected partitions.

    Identical rows from other commits are retained, and other partitions are not rewritten. Deleted rows
    also disappear from earlier versions. This is idempotent, and an interrupted run loses no other rows.
    Merge and replace commits are rejected because the rows they overwrote cannot be restored.
    """
    if not table.partition_column:
        raise ValueError(f"{table.location} is not partitioned; replace it instead")
    table.finish_interrupted_rewrites()
    appended_df = table.read_with_lineage().filter(col("commit_id") == commit_id)
    partition_operations = (
        appended_df.select(table.partition_column, "commit_operation")
        .distinct()
        .collect()
    )
    if unsupported_operations := {
        operation for _, operation in partition_operations
    } - {"append"}:
        raise ValueError(
            f"only an append can be undone, but {commit_id} is a {unsupported_operations.pop()}"
        )
    if partitions := [partition for partition, _ in partition_operations]:
        retained_df = table.read_with_lineage(partitions).filter(
            ~col("commit_id").eqNullSafe(commit_id)
        )
        table.rewrite_partitions(retained_df, partitions)
    return partitions
