"""File operations needed for commits, on any file system accessible to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``. Never deletes files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, destination: str) -> None:
        """Move a newly written directory to its final location."""
        self._system.mkdirs(self._path(destination).getParent())
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"cannot move {source} to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it.

        If two writers race, one is guaranteed to fail only on file systems where rename never
        overwrites, such as HDFS.
        """
        temp_path = self._path(f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"another writer has created {path}")
