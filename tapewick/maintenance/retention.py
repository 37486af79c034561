"""Apply a retention period to a stored table or a warehouse inventory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tapewick.functions.times import format_utc, instant_literal
from tapewick.operators import inventory
from tapewick.sources.dataset import export_parquet
from tapewick.sources.lakehouse import IcebergTable
from tapewick.sources.table import ParquetTable

DEFAULT_RETENTION = timedelta(minutes=90)


def expire_table_versions(
    table: ParquetTable | IcebergTable,
    as_of: datetime,
    retention: timedelta = DEFAULT_RETENTION,
) -> None:
    """Expire versions committed before `as_of - retention`, always keeping the latest version.

    Current rows are unaffected, and time travel still works for every retained version.
    """
    if isinstance(table, IcebergTable):
        table.expire_versions(as_of - retention)
        return
    committed_at = col("committed_at")
    oldest_retained = coalesce(
        F.min(when(committed_at >= instant_literal(as_of - retention), committed_at)),
        F.max(committed_at),
    )
    if cutoff := table.read_with_lineage().agg(format_utc(oldest_retained)).first()[0]:
        table.expire_versions(datetime.fromisoformat(cutoff))


def expire_inventory(
    commits: DataFrame,
    files: DataFrame,
    output_dir: str,
    as_of: datetime,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Write `kept_commits` and `freed_files` under `output_dir`, and return a per-table expiry report.

    A file is reclaimable when no retained version references it, never because of its age. This job
    deletes nothing: removing the listed files is left to their owner.
    """
    retained_commits = export_parquet(
        inventory.kept_commits(commits, as_of - retention), f"{output_dir}/kept_commits"
    )
    reclaimable_files = export_parquet(
        inventory.freed_files(commits, retained_commits, files),
        f"{output_dir}/freed_files",
    )
    return inventory.expiry_report(commits, retained_commits, reclaimable_files)
