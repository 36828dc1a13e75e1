"""Hadoop file system operations that DataFrame writers do not provide."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop-compatible file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_path = _hadoop_class(spark, "Path")
        self._fs = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority, for use outside Spark."""
        return self._fs.makeQualified(self._entry("")).toUri().toString()

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._entry(""))
        return self

    def names(self, prefix: str | tuple[str, ...]) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if "" not in self:
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(""))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if new_name in self:
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    @contextmanager
    def staging(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        yield self / staging_name
        self.move(staging_name, name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, so readers never see a partial write."""
        staging_path = self._entry(f"_staging-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        if self._fs.isDirectory(target_path):
            raise IsADirectoryError(self / name)
        stream = self._fs.create(staging_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(staging_path, target_path):
            # HDFS requires the OVERWRITE option to rename onto an existing file.
            rename_enum = _hadoop_class(self._spark, "Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            get_context = _hadoop_class(self._spark, "FileContext").getFileContext
            get_context(self._fs.getUri(), self._fs.getConf()).rename(
                staging_path, target_path, options
            )

    def temporary_child(self, label: str) -> str:
        """Create a unique subdirectory that is deleted when the application exits."""
        name = f"{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return self / name

    def removable_child(self, label: str) -> tuple[str, Callable[[], None]]:
        """Return a unique child path and a callback that deletes it recursively."""
        name = f"{label}-{uuid.uuid4().hex}"
        return self / name, lambda: self._fs.delete(self._entry(name), True)

    @contextmanager
    def scoped_child(self, label: str) -> Iterator[str]:
        """Yield a unique subdirectory path and delete it when the block exits."""
        path, cleanup = self.removable_child(label)
        try:
            yield path
        finally:
            cleanup()

    def _entry(self, name: str) -> JavaObject:
        return self._to_path(self / name)


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
