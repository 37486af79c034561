"""Recoverable partition overwrites, staged in the table's `_rewrites` directory until applied.

Spark's overwrite deletes a partition before moving the new files in. If the writer crashes in
between, the next writer completes the overwrite from the staged rows.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapewick.session import overridden
from tapewick.sources.folders import Partition, write_options
from tapewick.sources.storage import Location

logger = logging.getLogger(__name__)

# Prefix of the staging directories created by this process, which are the only ones it deletes.
_OWN_PREFIX = uuid.uuid4().hex[:16]
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


@dataclass(frozen=True)
class Rewrite:
    """A staged partition overwrite. As a context manager, it is discarded if the block fails before `seal`."""

    folder: Location

    @classmethod
    def begin(cls, table_dir: Location) -> Rewrite:
        """Start a new rewrite. Other writers ignore it until it is sealed."""
        return cls(table_dir / "_rewrites" / f"{_OWN_PREFIX}-{uuid.uuid4().hex[:16]}")

    @classmethod
    def interrupted(cls, table_dir: Location) -> list[Rewrite]:
        """Return the rewrites that were sealed but never closed."""
        rewrites = [
            cls(table_dir / "_rewrites" / name)
            for name in (table_dir / "_rewrites").child_names()
        ]
        return [
            rewrite
            for rewrite in rewrites
            if rewrite._is_sealed() and not (rewrite.folder / "done").exists()
        ]

    def __enter__(self) -> Rewrite:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type and not self._is_sealed():
            self.close()

    def save(self, df: DataFrame) -> None:
        """Stage rows that already have their lineage columns.

        Each task's rows for a partition become one data file in the table, with row order preserved.
        """
        df.write.options(**write_options()).parquet(
            f"{self.folder}/rows", mode="append"
        )

    def seal(self, partitions: Collection[Partition]) -> None:
        """Mark the staged rows as the full replacement for `partitions`. Once sealed, the rewrite must be applied."""
        (self.folder / "partitions.json").write_text(json.dumps(list(partitions)))
        (self.folder / "ready").write_text("")

    def partitions(self) -> list[Partition]:
        """Return the target partitions recorded by `seal`."""
        return json.loads((self.folder / "partitions.json").read_text())

    def saved(self) -> DataFrame:
        """Read the staged rows, inferring the schema from their files."""
        return self.folder.spark.read.parquet(f"{self.folder}/rows")

    @contextmanager
    def reading(self, schema: StructType) -> Iterator[DataFrame]:
        """Yield the staged rows. Within the context, one task reads each file, so writing them needs no shuffle."""
        with overridden(self.folder.spark, _ONE_TASK_PER_FILE):
            yield self.folder.spark.read.schema(schema).parquet(f"{self.folder}/rows")

    def close(self) -> None:
        """Mark the rewrite as done, and delete its staging directory if this process created it."""
        (self.folder / "done").write_text("")
        if self.folder.hadoop_path.getName().startswith(_OWN_PREFIX):
            self.folder.file_system.delete(self.folder.hadoop_path, True)
        else:
            logger.warning(
                "finished the rewrite of an earlier run; %s can be deleted", self.folder
            )

    def _is_sealed(self) -> bool:
        return (self.folder / "ready").exists()
