"""Hadoop file system operations that PySpark does not expose."""

from __future__ import annotations

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        """Return the child location ``name``, or the same location if ``name`` is empty."""
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or ``None`` for a directory."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def data_files(self) -> dict[str, int]:
        """Recursively map relative file paths to sizes, skipping entries that Spark treats as hidden.

        If this location is a file, the result has a single entry keyed by the empty string.
        """
        if (size := self.file_size()) is not None:
            return {"": size}
        sizes = {}
        for status in self._fs.listStatus(self._path):
            if (name := status.getPath().getName()).startswith(("_", ".")):
                continue
            if status.isFile():
                sizes[name] = status.getLen()
            else:
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in (self / name).data_files().items()
                }
        return sizes

    def read_bytes(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(content)

    def write_text(self, content: str) -> None:
        self.write_bytes(content.encode())

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths created by the current job."""
        self._fs.delete(self._path, True)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def become(self, target: Location) -> None:
        """Rename this file to ``target``, overwriting it atomically if the file system supports it."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        gateway = self._spark.sparkContext._gateway
        options = gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        paths = [self._fs.makeQualified(location._path) for location in (self, target)]
        hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf()).rename(
            *paths, options
        )
