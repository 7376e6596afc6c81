"""Small-file operations on whichever file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists(""):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file by writing a temporary file and renaming it. Never overwrites."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.location}/{new_name}")

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named temporary directory. This library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self.make()

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_) -> None:
        self._fs.delete(self._child(""), True)

    def remove_when_application_ends(self) -> None:
        self._fs.deleteOnExit(self._child(""))
