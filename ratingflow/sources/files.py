"""File utilities for any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession

# Spark ignores files whose names start with an underscore or a dot.
DATA_FILE_GLOB = "[^_.]*"


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including its scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of the entries in this directory that match the glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._fs.globStatus((self / pattern)._path)
        ]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file in this directory that Spark would read, keyed by name."""
        entries = self._fs.globStatus((self / DATA_FILE_GLOB)._path)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def move_once(self, target: "Location") -> None:
        """Move this file idempotently, skipping it if an earlier attempt or another job has already moved it."""
        self._fs.mkdirs(target._path.getParent())
        if (
            self.exists()
            and not target.exists()
            and not self._fs.rename(self._path, target._path)
            and self.exists()
        ):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)


class ManagedFolder(Location):
    """A uniquely named directory owned by this run. It is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
