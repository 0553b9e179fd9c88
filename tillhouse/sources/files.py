"""Helpers for directories and small JSON files on any file system that Spark can access."""

import json
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = ""):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def create(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_record(self, name: str) -> dict[str, Any]:
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, name: str, record: Mapping[str, Any]) -> None:
        """Atomically write a single-line JSON file, failing if it already exists.

        A race between concurrent writers is detected only where rename does not overwrite, as on HDFS.
        """
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_{uuid4().hex}")
        if file_system.exists(path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record, default=str).encode() + b"\n")
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not write {self.path}/{name}")


class UniqueDirectory(Folder):
    """A subdirectory with a randomly generated name. This is the only kind of `Folder` that can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}_{uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
