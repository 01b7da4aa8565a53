"""Access to small metadata files on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder whose files can be listed, read, created and renamed, but not edited or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder does not exist."""
        folder = self._at(subfolder)
        if not self._files.exists(folder):
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order matching a glob, without fetching the others."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_path = self._at(f".{name}.{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer created {self.path}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder. Fails if the target already exists."""
        target_path = self._at(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(name), target_path
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")
