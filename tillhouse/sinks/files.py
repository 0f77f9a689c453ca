"""Minimal file system utilities that work on any storage Spark supports."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import SparkSession

# Write option that omits the _SUCCESS marker, for folders whose completion is tracked another way.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Location:
    """A file or folder path, resolved through the Hadoop FileSystem API as it is in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._path_class(child.path)
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_posix(self) -> bool:
        """Return whether the path is on a local or mounted disk rather than HDFS or an object store."""
        return self._system.getScheme() == "file"

    def names(self) -> list[str]:
        """List the folder's entry names, fetched from the JVM in one call. Empty if the folder doesn't exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.split("\n") if path]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on release or when the application exits.

    These are the only folders the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._made = self._path
        self.make_folder()
        self._system.deleteOnExit(self._made)

    def release(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
