"""Directory operations on any Hadoop file system that Spark is configured for."""

import json
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet, addressed by any URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, fetched from the JVM in bulk."""
        if not (entries := self._files.globStatus((self / f"{prefix}*")._location)):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            entries
        )
        joined = (
            getattr(self.spark._jvm, "scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined.split("\0")]

    def last_name(self, prefix: str) -> str | None:
        """Return the last matching entry name in sort order, or None, without fetching the rest from the JVM."""
        entries = self._files.globStatus((self / f"{prefix}*")._location)
        return entries[-1].getPath().getName() if entries else None

    def rename_to(self, target: "Folder") -> None:
        """Rename this directory or file. The target must not exist. Object stores move directories file by file."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def finish_move_to(self, target: "Folder") -> None:
        """Move a directory of files, or resume an interrupted move by moving the remaining files."""
        if not target.exists():
            self.rename_to(target)
        for name in self.names():
            if not (target / name).exists():
                (self / name).rename_to(target / name)

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create((self / name)._location, False)) as file:
            file.write(content)

    def publish_json(self, name: str, content: dict) -> None:
        """Write a new JSON file via a temporary file and rename, so readers never see a partial write."""
        temp_name = f"_{uuid4().hex}"
        self.write_bytes(temp_name, json.dumps(content).encode())
        (self / temp_name).rename_to(self / name)

    def read_json(self, name: str) -> dict | None:
        """Read a JSON file, or return None if it does not exist."""
        if not (entry := self / name).exists():
            return None
        with closing(self._files.open(entry._location)) as file:
            return json.loads(bytes(file.readAllBytes()))
