"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage backend that Spark supports.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path and its file system, resolved from the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.qualified()}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the path as a percent-encoded URI that resolves identically on every machine."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: Folder) -> None:
        """Rename the directory, or move the remaining entries after an interrupted attempt."""
        if target.exists():
            for name in [] if self.is_file() else self.names():
                self.child(name).move_to(target.child(name))
            return
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def remove(self) -> None:
        """Delete recursively. Only use on directories that the caller created in this run."""
        self._fs.delete(self._path, True)
