"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(self / pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def versions(self, pattern: str) -> dict[str, tuple[int, int]]:
        """Map the name of each matching entry to its size and modification time."""
        return {
            st.getPath().getName(): (st.getLen(), st.getModificationTime())
            for st in self._matches(pattern)
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Hadoop's default file system or working directory."""
        return self._fs.makeQualified(self._path(self.location)).toUri().toASCIIString()

    def make(self) -> None:
        self._fs.mkdirs(self._path(self.location))

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._path(self / f"_draft-{uuid4().hex}")
        target_path = self._path(self / name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self / name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        location = self / f"{prefix}-{uuid4().hex}"
        temp_dir = self._path(location)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return location

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the ``with`` block exits."""
        location = self / f"{prefix}-{uuid4().hex}"
        temp_dir = self._path(location)
        self._fs.mkdirs(temp_dir)
        try:
            yield location
        finally:
            self._fs.delete(temp_dir, True)
