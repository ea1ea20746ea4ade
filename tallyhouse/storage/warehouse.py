"""Warehouse directory layout.

raw/<table>.parquet/   append-only ingested data; usable as the data directory for any report
analytics/<table>/     versioned dimensions, facts, marts and published reports
published/<table>/     the current star schema, mart and extract as plain Parquet, for external tools
quarantine/<table>/    rejected input, retained for repair
state/<table>/         persisted state of incremental and streaming jobs
streams/<job>/         streaming checkpoints (progress and state)
"""

from collections.abc import Sequence
from copy import copy
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import Calendar, timestamp_ntz_literal
from tallyhouse.operators.history import Scd2Spec
from tallyhouse.schemas import LOADED_AT_COL, Feed
from tallyhouse.sources.parquet import stream_raw, table_path
from tallyhouse.storage.exports import ExportStore
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.loads import AppendTable, RawTable
from tallyhouse.storage.scratch import create_scratch_dir
from tallyhouse.storage.tables import Table


class Warehouse:
    """Entry point for the tables stored under ``root``.

    ``earlier_raw`` is a data directory of historical RAW tables that predate this warehouse. They are read in
    place as part of RAW. ``publish_to`` overrides the location of the published tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        earlier_raw: str | None = None,
        publish_to: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.calendar = Calendar.of(spark)
        self.published = ExportStore(
            Folder(spark, publish_to) if publish_to else self.root / "published"
        )
        self._earlier_raw = earlier_raw
        self._is_loaded = F.lit(True)

    @classmethod
    def temporary(
        cls, spark: SparkSession, earlier_raw: str | None = None
    ) -> "Warehouse":
        """Create a warehouse in a shared scratch directory that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark), earlier_raw)

    def as_loaded_before(self, cutoff: datetime) -> "Warehouse":
        """Return a view of this warehouse for rebuilds that exclude RAW rows loaded at or after ``cutoff``."""
        warehouse = copy(self)
        warehouse._is_loaded = F.isnull(LOADED_AT_COL) | (
            F.col(LOADED_AT_COL) < timestamp_ntz_literal(cutoff)
        )
        return warehouse

    def raw(self, feed: Feed) -> RawTable:
        """Return a feed's RAW table. Loaded rows also record their source ``file_name`` and ``line_no``."""
        return RawTable(
            Folder(self.spark, table_path(f"{self.root.path}/raw", feed.raw_table)),
            feed.loaded_schema,
            self._earlier_raw and table_path(self._earlier_raw, feed.raw_table),
        )

    def read_raw(self, feed: Feed) -> DataFrame:
        """Read the declared columns of a feed's RAW table."""
        return self.raw(feed).read().where(self._is_loaded).select(*feed.raw_columns)

    def stream_raw(self, feed: Feed) -> DataFrame:
        """Stream a feed's RAW table: existing rows first, then each new load as it is appended."""
        self.raw(feed).folder.create()
        data_dirs = filter(None, [f"{self.root.path}/raw", self._earlier_raw])
        return reduce(
            DataFrame.union,
            (stream_raw(self.spark, data_dir, feed) for data_dir in data_dirs),
        )

    def table(self, name: str, keys: Sequence[str] = (), **table_options: str) -> Table:
        """Return an analytics table. Only ``name`` is required for reading."""
        return Table(self.root / f"analytics/{name}", keys, **table_options)

    def table_names(self) -> list[str]:
        """List the analytics tables that have been built."""
        return [
            name
            for name in (self.root / "analytics").names()
            if self.table(name).exists()
        ]

    def dimension(self, spec: Scd2Spec) -> Table:
        return self.table(spec.name, [spec.key], bucket_by=spec.id, serial=spec.key)

    def quarantine(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.root / f"quarantine/{name}", schema)

    def state_log(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.root / f"state/{name}", schema)

    def state_table(self, name: str, keys: Sequence[str]) -> Table:
        """Return a job state table, bucketed by its first key column for lookups."""
        return Table(self.root / f"state/{name}", keys, bucket_by=keys[0])

    def stream_progress(self, job_name: str) -> str:
        return f"{self.root.path}/streams/{job_name}"

    def retired_paths(self) -> list[str]:
        """List the paths not referenced by any table's current version. The library never deletes them."""
        layers = (self.root / layer for layer in ("analytics", "state"))
        return [
            path
            for layer in layers
            for name in layer.names()
            for path in Table(layer / name).retired_paths()
        ]
