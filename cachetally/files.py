"""File operations not covered by the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions Hadoop raises when reading a file truncated by an interrupted write.
_CORRUPT_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


class SharedPath:
    """A file or directory path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, by the file system's clock."""
        entries = self._system.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def listing_digest(self) -> str:
        """Return a short hash of the directory listing, fetching all paths in bulk."""
        if not self.exists():
            return ""
        entries = self._system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sha256(str(sorted(listing[1:-1].split(","))).encode()).hexdigest()[:16]

    @contextmanager
    def marker(self, name: str) -> Iterator[None]:
        """Create an empty marker file here and delete it on exit. Fail if it already exists."""
        path = (self / name)._path
        self._system.create(path, False).close()
        try:
            yield
        finally:
            self._system.delete(path, False)

    def read_text(self) -> str:
        """Return the file's text, or "" if it is missing or corrupted by an interrupted write."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName() in _CORRUPT_FILE_ERRORS:
                return ""
            raise
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`. Raise `OSError` if `target` exists or the rename fails."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
