"""File operations used by the stores, on any file system the Spark session can access."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(sc._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. If writers race to create it, only one succeeds."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self.exists(name) or not self._claim(temp_path, self._at(name)):
                raise FileExistsError(
                    f"another writer has already created {self.path}/{name}"
                )
        finally:
            self._fs.delete(temp_path, False)

    def new_subfolder(self, prefix: str) -> str:
        """Return a unique name starting with ``prefix`` that this instance may ``discard``."""
        name = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._own.add(name)
        return name

    def discard(self, name: str, subpath: str = "") -> None:
        """Delete a subdirectory named by :meth:`new_subfolder`, or only ``subpath`` within it."""
        if name not in self._own:
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._fs.delete(self._at(f"{name}/{subpath}"), True)
        if not subpath:
            self._own.remove(name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _claim(self, temp_path, target_path) -> bool:
        """Publish by rename, or by hard link on POSIX, where Hadoop's rename would overwrite."""
        uri = self._fs.resolvePath(temp_path).toUri()
        if uri.getScheme() != "file":
            return self._fs.rename(temp_path, target_path)
        os.link(
            uri.getPath(),
            os.path.join(os.path.dirname(uri.getPath()), target_path.getName()),
        )
        return True

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
