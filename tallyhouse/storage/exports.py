"""Exports for external tools: the current snapshot of each table as plain Parquet at a stable path."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from tallyhouse.functions.times import utc_now
from tallyhouse.session import run_concurrently
from tallyhouse.storage.folders import Folder

_STAGING, _ARCHIVE = "_staging", "_archive"


class ExportStore:
    """A directory with one Parquet subdirectory per table. Previous exports are retained under ``_archive``."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def names(self) -> list[str]:
        return [name for name in self.folder.names() if not name.startswith("_")]

    def read(self, name: str) -> DataFrame:
        """Read an exported table as plain Parquet, as an external consumer would."""
        return self.folder.spark.read.parquet((self.folder / name).path)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage all tables, then swap each into place, so that no path ever mixes files from two builds.

        During the swap a table may be missing or, on an object store, incomplete. If interrupted, publish again.
        """
        attempt_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex}"
        staging_dir = self.folder / _STAGING / attempt_id
        archive_dir = self.folder / _ARCHIVE / attempt_id
        write_tasks = (
            partial(df.write.parquet, (staging_dir / name).path)
            for name, df in tables.items()
        )
        run_concurrently(self.folder.spark, *write_tasks)
        for name in tables:
            if (self.folder / name).exists():
                archive_dir.create()
                (self.folder / name).rename_to(archive_dir / name)
            (staging_dir / name).rename_to(self.folder / name)
