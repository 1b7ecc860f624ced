"""Small-file I/O and directory listings on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def local_path(self) -> str | None:
        """Return the OS path, or None if the folder is not on a locally mounted file system."""
        uri = self._files.makeQualified(self._at("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        entries = self._files.listStatus(self._at(name))
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(self.path_of(name))
