"""Hadoop file system operations that Spark's readers and writers do not provide. None of them deletes files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as returned by `DataFrame.inputFiles`."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        fs, path = self._resolve()
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def matches(self) -> list[str]:
        """Expand this location as a glob and return the matching paths."""
        fs, path = self._resolve()
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a file by writing to a hidden temp file and renaming it, so readers never see a partial write."""
        temp_file = Location(
            self.spark, f"{self.path.removesuffix(self.name)}.{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        fs, path = self._resolve()
        if not fs.rename(temp_file._resolve()[1], path):
            raise OSError(f"cannot rename {temp_file.path} to {self.path}")

    def modified(self) -> int:
        """Return the modification time in milliseconds. For a directory, it changes when an entry is added."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def set_modified(self, epoch_second: int) -> None:
        """Set the modification time, raising `OSError` if the file system silently ignores the update."""
        fs, path = self._resolve()
        fs.setTimes(path, epoch_second * 1000, -1)
        if self.modified() != epoch_second * 1000:
            raise OSError(
                f"the file system of {self.path} does not keep modification times"
            )

    def move_if_vacant(self, target: Location) -> bool:
        """Atomically rename this directory. If `target` already exists, keep the source and return False."""
        fs, source = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination):
            return False
        if not fs.rename(source, destination):
            if fs.exists(destination):
                return False
            raise OSError(f"cannot rename {self.path} to {target.path}")
        # If a concurrent writer created the target after the check above, Hadoop moves the source *into* it.
        _, nested = (target / self.name)._resolve()
        if not fs.exists(nested):
            return True
        if not fs.rename(nested, source):
            raise OSError(f"cannot take {self.path} back out of {target.path}")
        return False

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
