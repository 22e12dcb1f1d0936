"""Paths on any Hadoop-compatible file system (HDFS, an object store or a local disk)."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def touch(self) -> None:
        """Create an empty file at this path, along with any missing parent folders."""
        self._file_system.create(self._hadoop_path, False).close()

    def qualified(self) -> str:
        """Return the fully qualified path, for sessions with a different default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def signature(self) -> str:
        """Return a fingerprint of file count, size and modification time for change detection."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, at {modified_at}"

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def reserve(self) -> Callable[[], None]:
        """Check that this path does not exist yet and return a callback that deletes it.

        This class can only delete paths that were reserved this way.
        """
        if self.exists():
            raise FileExistsError(self.path)

        def cleanup() -> None:
            self._file_system.delete(self._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(self._hadoop_path)

        return cleanup

    def create_temporary(self) -> Callable[[], None]:
        """Create a new folder at this path that is deleted when the application exits.

        Returns a callback that deletes it early.
        """
        cleanup = self.reserve()
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
        return cleanup

    @cached_property
    def _hadoop_path(self):
        return _get_hadoop_handles(self.spark)[0](self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(_get_hadoop_handles(self.spark)[1])


@cache
def _get_hadoop_handles(spark: SparkSession) -> tuple:
    """Return the Hadoop ``Path`` class and Hadoop configuration, cached per session."""
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )
