"""Append-only Parquet tables written in atomic, named loads.

A load is committed by its receipt, a small marker file that is written last, so atomic directory renames
are not required. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import utc_now
from tallyhouse.schemas import LOADED_AT_COL
from tallyhouse.sources.parquet import (
    LOAD,
    LOAD_NAME_EXPR,
    RECEIPTS,
    read_committed_loads,
    read_parquet,
)
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import observe_metrics

_STAMP_PREFIX = "stamp-"


class AppendTable:
    """An append-only table. ``historical_path`` points to existing Parquet data to include without copying it."""

    def __init__(self, folder: Folder, schema: str, historical_path: str | None = None):
        self.folder = folder
        self.schema = schema
        self._earlier = [historical_path] if historical_path else []
        self._receipts = folder / RECEIPTS

    def read(self) -> DataFrame:
        """Read a snapshot of the committed rows."""
        self._receipts.create()
        return read_committed_loads(self.folder, self.schema, *self._earlier)

    def read_load(self, load_id: str) -> DataFrame:
        return read_parquet(
            self.folder.spark, self.schema, (self.folder / _load_name(load_id)).path
        )

    def statement(self) -> str:
        """Build a SQL query for the committed rows. Unlike a DataFrame, a view on it re-lists loads on every use."""
        if not self._receipts.last_name(LOAD):
            # SQL on a path cannot specify a schema, so it needs at least one file to infer it from.
            self.append(self.read().limit(0), "empty")
        committed_sql = (
            f"SELECT _metadata.file_name FROM text.`{self._receipts.path}/{LOAD}*`"
        )
        queries = [
            f"SELECT * FROM parquet.`{self.folder.path}/{LOAD}*` WHERE {LOAD_NAME_EXPR} IN ({committed_sql})"
        ]
        for path in self._earlier:
            read_parquet(self.folder.spark, self.schema, path).createTempView(
                view := f"earlier_{uuid4().hex}"
            )
            queries.append(f"SELECT * FROM {view}")
        return " UNION ALL ".join(queries)

    def receipt(self, load_id: str) -> dict | None:
        """Return the load's commit metadata, or None if it has not been committed."""
        return self._receipts.read_json(_load_name(load_id))

    def receipts(self, schema: str) -> DataFrame:
        """Read the fields in ``schema`` from all receipts."""
        self._receipts.create()
        paths = (
            [f"{self._receipts.path}/{LOAD}*"] if self._receipts.last_name(LOAD) else []
        )
        return self.folder.spark.read.schema(schema).json(paths)

    def append(
        self, df: DataFrame, load_id: str, metadata_fn: Callable[[], dict] = dict
    ) -> dict:
        """Append the rows, matching columns by name. Idempotent per ``load_id``.

        Files are staged in a hidden directory so that streams never read output from a failed attempt. A draft
        receipt then records that directory; after that point, a retry completes the move without rewriting data.
        Returns the receipt, including ``rows_written`` and the result of calling ``metadata_fn`` after the write.
        """
        if receipt := self.receipt(load_id):
            return receipt
        load_name = _load_name(load_id)
        if not (receipt := self._receipts.read_json(f"draft-{load_name}")):
            temp_name = f"_pending-{uuid4().hex}"
            receipt = {
                "rows_written": self._write(df, self.folder / temp_name),
                "written_to": temp_name,
            } | metadata_fn()
            self._receipts.publish_json(f"draft-{load_name}", receipt)
        (self.folder / receipt["written_to"]).finish_move_to(self.folder / load_name)
        (self._receipts / f"draft-{load_name}").rename_to(self._receipts / load_name)
        return receipt

    def _write(self, df: DataFrame, folder: Folder) -> int:
        df, observation = observe_metrics(
            df.to(StructType.fromDDL(self.schema)), count=F.count("*")
        )
        df.write.parquet(folder.path)
        return observation.get["count"]


class RawTable(AppendTable):
    """An append-only table that tracks its row count and latest load timestamp in metadata to avoid scans."""

    def row_count(self) -> int:
        loaded_count = (
            self.receipts("rows_written bigint").agg(F.sum("rows_written")).first()[0]
        )
        return self._earlier_count() + (loaded_count or 0)

    def newest_stamp(self) -> datetime | None:
        self._earlier_count()
        return self._recorded_stamp()

    def next_stamp(self, now: datetime | None = None) -> datetime:
        """Return the timestamp for a new load.

        Staging prefers the latest timestamp, so this must exceed all stored ones, even under clock skew.
        """
        return max(
            now or utc_now(),
            (self.newest_stamp() or datetime.min) + timedelta(microseconds=1),
        )

    def _write(self, df: DataFrame, folder: Folder) -> int:
        df, observation = observe_metrics(
            df, newest=F.max(LOADED_AT_COL).cast("string")
        )
        count = super()._write(df, folder)
        self._record_stamp(observation.get["newest"])
        return count

    def _earlier_count(self) -> int:
        """Return the historical row count. A one-time scan records the count and the latest load timestamp."""
        if not self._earlier:
            return 0
        if not (stats := self._receipts.read_json("earlier")):
            historical_df = read_parquet(self.folder.spark, self.schema, *self._earlier)
            count, max_loaded_at = historical_df.agg(
                F.count("*"), F.max(LOADED_AT_COL).cast("string")
            ).first()
            self._record_stamp(max_loaded_at)
            self._receipts.publish_json("earlier", stats := {"rows": count})
        return stats["rows"]

    def _recorded_stamp(self) -> datetime | None:
        name = self._receipts.last_name(_STAMP_PREFIX)
        return name and datetime.fromisoformat(name.removeprefix(_STAMP_PREFIX))

    def _record_stamp(self, loaded_at: str | None) -> None:
        if loaded_at and (ts := datetime.fromisoformat(loaded_at)) > (
            self._recorded_stamp() or datetime.min
        ):
            self._receipts.write_bytes(
                _STAMP_PREFIX + ts.isoformat(timespec="microseconds").replace(":", ""),
                b"",
            )


def _load_name(load_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
        raise ValueError(f"load id {load_id!r} cannot name a folder")
    return f"{LOAD}{load_id}"
