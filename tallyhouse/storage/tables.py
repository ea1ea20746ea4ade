"""Versioned, partitioned Parquet tables with atomic commits.

Each write goes to a new directory and is committed by a small version file listing the partitions to read.
Data files are never modified, moved or deleted, so a failed job leaves the table unchanged and existing
DataFrames keep reading their snapshot. Each table supports one writer at a time. Data directories are hidden
from plain Parquet readers, which would also pick up old versions; those readers should use ``exports``.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import DELETED_COL, apply_changes
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import checkpoint_with_metrics, observe_metrics

# Target rows per bucket. A table is rebucketed when its buckets average twice this size.
BUCKET_ROWS_SETTING = "spark.tallyhouse.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000

# Commit metadata that a job stores with a version to detect already completed work after a restart.
Label = str | int | dict | None

_WRITE = "write="
_VERSION = "version-"
_BUCKET = "bucket"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    buckets: int = 0
    last_serial: int = 0
    label: Label = None


class Table:
    """A versioned table that can be overwritten in full or by partition.

    It is partitioned by the integer column ``partition_by`` or by hash buckets of ``bucket_by``. ``keys`` are the
    merge keys. ``serial`` names a surrogate key column whose high-water mark is tracked in
    ``version().last_serial``. None of these are required for reading.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        bucket_by: str | None = None,
        serial: str | None = None,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._partition = _BUCKET if bucket_by else partition_by
        self._bucket_by = bucket_by
        self._serial = serial
        self._versions = folder / "_versions"
        self._data = folder / "_data"

    def version(self) -> TableVersion:
        name = self._versions.last_name(_VERSION)
        return (
            TableVersion(**self._versions.read_json(name)) if name else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Other partitions are pruned before file listing."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"{self.folder.path} has not been built yet")
        folders = (
            version.folders
            if partitions is None
            else _filter_partition_dirs(version.folders, partitions)
        )
        schema = StructType.fromJson(version.schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(
            *(f"{self._data.path}/{folder}" for folder in folders)
        ).select(*schema.names)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return rows whose ``bucket_by`` value appears in the batch, reading only the relevant buckets."""
        buckets = batch_df.agg(
            F.collect_set(self._partition_of(self.version()))
        ).first()[0]
        return self.read(buckets).join(
            batch_df.select(self._bucket_by).distinct(), self._bucket_by, "left_semi"
        )

    def replace(self, df: DataFrame, label: Label = None) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        self._commit(df, self.version(), None, label)
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], label: Label = None
    ) -> None:
        """Overwrite the given partitions. Any that have no rows in ``df`` become empty."""
        self._commit(df, self.version(), partitions, label)

    def merge(self, changes: DataFrame, label: Label = None) -> None:
        """Upsert one row per key, or delete the key where the optional ``_deleted`` column is true.

        Only affected partitions are read and rewritten. A row that changes partition needs an explicit delete
        for its old partition.
        """
        if not self.keys or not self._partition:
            raise ValueError(
                f"{self.folder.path} needs keys and partitions to merge on"
            )
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, F.lit(False))
        if not (version := self.version()).number:
            self.replace(changes.where(~F.col(DELETED_COL)).drop(DELETED_COL), label)
            return
        changes, metrics = checkpoint_with_metrics(
            changes, partitions=F.collect_set(self._partition_of(version))
        )
        if partitions := metrics["partitions"]:
            self._commit(
                apply_changes(self.read(partitions), changes, self.keys),
                version,
                partitions,
                label,
            )

    def retired_paths(self) -> list[str]:
        """List stale paths from old versions and failed writes, for an operator to archive or expire."""
        version, stale = self.version(), []
        for write_dir in (
            name
            for name in self._data.names(_WRITE)
            if name < _format_numbered_name(_WRITE, version.number + 1)
        ):
            dirs = {
                f"{write_dir}/{name}"
                for name in (self._data / write_dir).names()
                if "=" in name
            } or {write_dir}
            stale += (
                [write_dir]
                if dirs.isdisjoint(version.folders)
                else sorted(dirs.difference(version.folders))
            )
        files = (
            name
            for name in self._versions.names(_VERSION)
            if name < _format_numbered_name(_VERSION, version.number)
        )
        return [f"{self._data.path}/{name}" for name in stale] + [
            f"{self._versions.path}/{name}" for name in files
        ]

    def _partition_of(self, version: TableVersion) -> Column:
        return (
            F.pmod(F.xxhash64(self._bucket_by), version.buckets)
            if self._bucket_by
            else F.col(self._partition)
        )

    def _commit(
        self,
        df: DataFrame,
        current: TableVersion,
        partitions: Collection[int] | None,
        label: Label,
    ) -> None:
        """Commit the version after ``current``, overwriting the given partitions, or the whole table if None."""
        write_dir = f"{_format_numbered_name(_WRITE, current.number + 1)}-{uuid4().hex}"
        schema = df.schema.jsonValue()
        if self._bucket_by and not current.buckets:
            current = replace(
                current,
                buckets=int(self.folder.spark.conf.get("spark.sql.shuffle.partitions")),
            )
        if self._partition:
            df = df.withColumn(self._partition, self._partition_of(current))
            df = df.hint("rebalance", F.col(self._partition))
        df, observation = observe_metrics(
            df, count=F.count("*"), serial=F.max(self._serial or F.lit(0))
        )
        df.write.parquet(f"{self._data.path}/{write_dir}", partitionBy=self._partition)
        folders = [write_dir]
        if self._partition:
            folders = [
                f"{write_dir}/{name}"
                for name in (self._data / write_dir).names(f"{self._partition}=")
            ]
        avg_partition_rows = observation.get["count"] / max(len(folders), 1)
        if partitions is not None:
            if unexpected_dirs := set(folders).difference(
                _filter_partition_dirs(folders, partitions)
            ):
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected_dirs)}"
                )
            folders += sorted(
                set(current.folders).difference(
                    _filter_partition_dirs(current.folders, partitions)
                )
            )
        last_serial = max(current.last_serial, observation.get["serial"] or 0)
        version = TableVersion(
            current.number + 1, schema, folders, current.buckets, last_serial, label
        )
        self._versions.publish_json(
            f"{_format_numbered_name(_VERSION, version.number)}.json", asdict(version)
        )
        if self._bucket_by:
            self._keep_buckets_small(version, avg_partition_rows)

    def _keep_buckets_small(
        self, version: TableVersion, avg_bucket_rows: float
    ) -> None:
        """Rebucket the table if its buckets are oversized.

        The bucket count at least doubles each time, so the amortized cost is about one rewrite per row.
        """
        target_rows = int(
            self.folder.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        if (
            avg_bucket_rows >= 2 * target_rows
            and (buckets := self.read().count() // target_rows) >= 2 * version.buckets
        ):
            self._commit(
                self.read(), replace(version, buckets=buckets), None, version.label
            )


def _filter_partition_dirs(
    folders: list[str], partitions: Collection[int]
) -> list[str]:
    partition_values = set(map(str, partitions))
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]


def _format_numbered_name(prefix: str, number: int) -> str:
    return f"{prefix}{number:010d}"
