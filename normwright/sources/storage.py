"""Paths on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

PathLike = str | os.PathLike[str]


class Location:
    """A Hadoop file or folder path, with the metadata operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The percent-encoded URI, which tasks can open without Hadoop."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = self.path.rstrip("/") + "/"
        other_prefix = other.path.rstrip("/") + "/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def each_name(self) -> Iterator[str]:
        """Lazily yield the entry names in this folder."""
        if self.is_folder():
            entries = self._system.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def fingerprint(self) -> str:
        """Return a string that changes when the file or folder is replaced, or data is added or removed."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.path} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path).close()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, target: Location) -> None:
        """Move to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete this path recursively. Use only for uniquely named working folders that the caller created."""
        self._system.delete(self._path, True)
