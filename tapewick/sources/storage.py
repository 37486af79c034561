"""Path utilities for any file system Spark can access: local, HDFS, S3 or GCS."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child.file_system = self.file_system
        return child

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def child_names(self) -> Iterator[str]:
        """Lazily yield the names of the directory's immediate children."""
        if self.exists():
            listing = self.file_system.listStatusIterator(self.hadoop_path)
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self.file_system.create(self.hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))

    def read_text(self) -> str:
        """Read the entire contents of a small text file."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
