"""Small-file I/O and directory listings for any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._system.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def changed_at(self, name: str) -> int:
        """Return the modification time of a file or a subfolder's listing, in epoch milliseconds."""
        return self._system.getFileStatus(self._at(name)).getModificationTime()

    def read(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising `OSError` if the target already exists."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise OSError(
                f"could not create {self / new_name}: another run may have written it"
            )

    def _at(self, name: str):
        return self._hadoop_path(self / name)
