"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. No method deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._path, name) if name else self._path

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the given path inside it, exists."""
        return self._files.exists(self._child(name))

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children, excluding hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def file_count(self) -> int:
        """Count the files in the directory recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a path inside the directory, raising ``FileExistsError`` if the target exists."""
        destination = self._child(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination):
            raise FileExistsError(destination.toString())
        if not self._files.rename(self._child(source), destination):
            raise OSError(f"Could not move {source} to {destination.toString()}")
