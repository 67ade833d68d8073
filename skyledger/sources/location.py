"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

_CLAIM_SUFFIX = ".claimed"


class Location:
    """A local, HDFS or object-store path, accessed through the Hadoop FileSystem API.

    Handles only paths and marker files; data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def url_path(self) -> str:
        """The absolute, percent-encoded path, as it appears in Spark's file metadata."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getRawPath()

    @property
    def qualified(self) -> str:
        """The fully qualified path, which resolves to the same location in any session."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_committed(self) -> bool:
        """Return whether this folder has the `_SUCCESS` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def mark_committed(self) -> None:
        """Create the `_SUCCESS` marker, which Spark omits on dynamic partition overwrites."""
        (self / "_SUCCESS").touch()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def child_names(self) -> list[str]:
        """Return sorted child names, excluding claim markers, or [] if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.endswith(_CLAIM_SUFFIX))

    def touch(self) -> None:
        """Create an empty marker file at this path if it does not exist."""
        self._file_system.createNewFile(self._hadoop_path)

    def claim(self) -> None:
        """Mark this folder as owned by the library. Raise if it is unclaimed and not empty.

        Tables are claimed before they are written, so a mistyped root path cannot make Spark
        overwrite unrelated data. The marker is stored next to the folder so it survives overwrites.
        """
        parent = self.path.removesuffix(self.name)
        marker = Location(self.spark, f"{parent}_{self.name}{_CLAIM_SUFFIX}")
        if not marker.exists():
            if self.child_names():
                raise FileExistsError(
                    f"{self} holds files that this library did not write"
                )
            marker.touch()

    def rename(self, target: Location) -> None:
        """Move this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A new, uniquely named folder under `parent`, deleted on `release` or when Spark exits.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, parent: Location) -> None:
        super().__init__(parent.spark, f"{parent}/skyledger-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def release(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
