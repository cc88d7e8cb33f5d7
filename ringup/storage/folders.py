"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, context: SparkContext, path: str) -> None:
        self.path = path
        self._to_path = context._jvm.org.apache.hadoop.fs.Path
        self._folder = self._to_path(path)
        self._files = self._folder.getFileSystem(context._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List the directory's entries in alphabetical order."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._folder)
        )

    def add_marker(self, name: str) -> None:
        """Create a marker file, failing if it exists. The file is empty, so it appears atomically."""
        self._files.create(self._to_path(self._folder, name), False).close()

    def add_folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        subdir = self._add_unique_folder(prefix)
        self._files.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, and delete it when the context exits."""
        subdir = self._add_unique_folder(prefix)
        try:
            yield subdir.toString()
        finally:
            self._files.delete(subdir, True)

    def _add_unique_folder(self, prefix: str) -> JavaObject:
        subdir = self._to_path(self._folder, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(subdir)
        return subdir
