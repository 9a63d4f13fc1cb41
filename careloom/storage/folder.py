"""File utilities for any file system that Spark can write to."""

import json
import os
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._location)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def files(self) -> DataFrame:
        """Return the path, length and modification time of each data file at or under this path."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path", "length", "modificationTime")

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet data at this path. The explicit schema avoids a schema inference job."""
        return self.spark.read.schema(schema).parquet(self.path)

    def read_note(self, name: str) -> dict | None:
        """Read a small JSON file from the folder, or return None if it does not exist."""
        json_file = self / name
        if not json_file.exists():
            return None
        stream = self._file_system.open(json_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file in the folder."""
        self.write_file(name, json.dumps(content).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in the folder."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Folder") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
