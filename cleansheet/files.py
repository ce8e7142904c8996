"""Folder utilities for any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def find(self, pattern: str) -> list[str]:
        """Return the fully qualified paths under this folder that match a glob pattern."""
        statuses = self._files.globStatus(self._path_of(self._root, pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def version(self) -> tuple[str, int, int]:
        """Return the fully qualified path, size and modification time. Also works for a single file."""
        status = self._files.getFileStatus(self._root)
        return self.path, status.getLen(), status.getModificationTime()

    def touch(self, name: str) -> None:
        """Create an empty file under this folder."""
        self._files.create(self._path_of(self._root, name), False).close()

    def make_subfolder(self, name: str) -> None:
        """Create a subfolder if it does not already exist."""
        self._files.mkdirs(self._path_of(self._root, name))


class TemporaryFolder(Folder):
    """A new folder that is deleted on application exit. Jobs never delete any other kind of folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
