"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """Wrapper around a location's Hadoop file system, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._path(pattern)) or ())

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a new small file, so readers never see a partial write."""
        temp_path = f"{path}.draft"
        self.write_text(temp_path, text)
        if self.exists(path) or not self._files.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(f"another writer created {path} first")

    def remove_folder(self, path: str) -> None:
        """Recursively delete a temporary directory that the caller has just written."""
        self._files.delete(self._path(path), True)


def get_size_in_bytes(spark: SparkSession, path: str | list[str]) -> int:
    """Sum the sizes of the data files at or under ``path`` from the file listing, excluding marker files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(F.sum("length")).first()[0] or 0
