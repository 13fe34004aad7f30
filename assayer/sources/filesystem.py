"""Directory operations on any Hadoop-compatible file system: HDFS, object store or local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through Hadoop using the session's file system configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def entries(self, pattern: str = "*") -> dict[str, float]:
        """Map the names of entries matching the glob to their modification times in seconds.

        The result is empty if the path is not a directory. Filtering happens in the JVM to avoid
        transferring large directory listings to Python.
        """
        if not self._fs.isDirectory(self._path):
            return {}
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(
                self._path, self._hadoop.GlobFilter(pattern)
            )
        }

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file at this path, overwriting any existing file."""
        self._fs.create(self._path, True).close()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
