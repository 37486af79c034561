"""Commit metadata and results for table writes."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapewick.functions.times import instant_literal, utc_now
from tapewick.sources.folders import Partition


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write.

    If `is_retry` is set, an earlier attempt with the same ID and rows may already have written some of them.
    """

    note: str | None = None
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    is_retry: bool = False

    def stamp(self, df: DataFrame, operation: str) -> DataFrame:
        """Add the `schemas.LINEAGE` columns for this commit."""
        return df.withColumns(
            {
                "commit_id": lit(self.id),
                "committed_at": instant_literal(utc_now()),
                "commit_operation": lit(operation),
                "commit_note": lit(self.note).cast("string"),
            }
        )


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written and the partitions they were written to."""

    row_count: int = 0
    partitions: frozenset[Partition] = frozenset()
