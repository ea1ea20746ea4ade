"""Landing zone readers that return raw text with source file metadata.

Input is either files in one directory per feed or their text archived in ``landing_<feed>`` tables.
Both are read into the same two layouts, so batch and streaming loads can share parsers:
one row per line (CSV, JSON Lines), or one row per file (JSON arrays, which are not splittable).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.schemas import CUSTOMERS, Feed
from tallyhouse.sources.parquet import (
    FILES_PER_BATCH,
    read_parquet,
    stream_table,
    table_path,
)
from tallyhouse.storage.folders import Folder

LINES_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, line_text string"
)
FILES_SCHEMA = "file_name string, landed_at timestamp_ntz, file_text string"

# Make Spark's CSV reader skip each file's header without splitting the remaining lines.
# The delimiters are Unicode noncharacters, which do not occur in the input.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\ufdd0\ufdd1",
    "quote": "\ufdd2",
    "escape": "\ufdd2",
}


@dataclass(frozen=True)
class LandingTables:
    """A landing zone archived in Parquet tables. ``json_arrays`` lists the feeds stored as one row per file.

    To replay an archive, set ``visible`` to a predicate on ``landed_at`` that selects the files to treat as landed.
    """

    spark: SparkSession
    folder: str
    json_arrays: tuple[Feed, ...] = (CUSTOMERS,)
    files_per_batch: int = FILES_PER_BATCH
    visible: Column | None = None

    def file_names(self, feed: Feed) -> list[str]:
        """Return the sorted, distinct names of the landed files."""
        files = (
            self._archive(feed)
            .groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"))
        )
        return sorted(
            name
            for name, _ in (
                files if self.visible is None else files.where(self.visible)
            ).collect()
        )

    def read(self, feed: Feed, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the text of the given files, defaulting to all landed files."""
        if file_names is None and self.visible is not None:
            file_names = self.file_names(feed)
        return _filter_by_file_name(self._archive(feed), file_names)

    def stream(self, feed: Feed) -> DataFrame:
        table_name = f"landing_{feed.name}"
        return stream_table(
            self.spark,
            self.folder,
            table_name,
            self._schema(feed),
            self.files_per_batch,
        )

    def _archive(self, feed: Feed) -> DataFrame:
        return read_parquet(
            self.spark,
            self._schema(feed),
            table_path(self.folder, f"landing_{feed.name}"),
        )

    def _schema(self, feed: Feed) -> str:
        return FILES_SCHEMA if feed in self.json_arrays else LINES_SCHEMA


@dataclass(frozen=True)
class LandingFiles:
    """A landing zone of plain or compressed files in ``orders/``, ``products/``, ``customers/`` and ``events/``.

    For keys duplicated across files, the file whose name sorts last takes precedence.
    JSON feeds are read as JSON Lines unless listed in ``json_arrays``.
    """

    spark: SparkSession
    folder: str
    json_arrays: tuple[Feed, ...] = (CUSTOMERS,)
    files_per_batch: int = FILES_PER_BATCH

    def file_names(self, feed: Feed) -> list[str]:
        """List the landed files, excluding those Spark treats as hidden or partially copied."""
        file_names = Folder(self.spark, f"{self.folder}/{feed.name}").names()
        return [
            name
            for name in file_names
            if not name.startswith(("_", ".")) and not name.endswith("._COPYING_")
        ]

    def read(self, feed: Feed, file_names: Sequence[str] | None = None) -> DataFrame:
        """Read the text of the given files, defaulting to all. Other files are not opened.

        Numbering lines would require a shuffle, so ``line_no`` is null and ``read_order`` gives the ordering.
        CSV headers are dropped. Spark treats a CSV line of only tabs or control characters as blank, and the
        first non-blank line as the header.
        """
        paths = (
            [f"{self.folder}/{feed.name}"] if file_names is None or file_names else []
        )
        if feed.file_format == "csv":
            source_df = self.spark.read.csv(
                paths, "value string", **_WHOLE_LINE_CSV_OPTIONS
            )
        else:
            source_df = self.spark.read.text(paths, wholetext=feed in self.json_arrays)
        text_df = _filter_by_file_name(self._with_places(source_df, feed), file_names)
        if feed in self.json_arrays:
            return text_df
        read_order = F.struct(
            "file_block_start", F.monotonically_increasing_id().alias("row")
        )
        position_cols = {
            "line_no": F.lit(None).cast("bigint"),
            "read_order": read_order,
        }
        return text_df.withColumns(position_cols).drop("file_block_start")

    def stream(self, feed: Feed) -> DataFrame:
        """Stream new files as they land. Callers must apply ``with_line_numbers`` to each micro-batch."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return self._with_places(
            reader.text(
                f"{self.folder}/{feed.name}", wholetext=feed in self.json_arrays
            ),
            feed,
        )

    def _with_places(self, source_df: DataFrame, feed: Feed) -> DataFrame:
        metadata_cols = [
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("file_name"),
            F.convert_timezone(
                None, F.lit("UTC"), "_metadata.file_modification_time"
            ).alias("landed_at"),
        ]
        if feed in self.json_arrays:
            return source_df.select(*metadata_cols, F.col("value").alias("file_text"))
        return source_df.select(
            *metadata_cols,
            "_metadata.file_block_start",
            F.col("value").alias("line_text"),
        )


Landing = LandingTables | LandingFiles


def open_landing(
    spark: SparkSession, folder: str, json_arrays: tuple[Feed, ...] = (CUSTOMERS,)
) -> Landing:
    """Return ``LandingTables`` if the directory contains landing tables, otherwise ``LandingFiles``."""
    landing_cls = (
        LandingTables if Folder(spark, folder).names("landing_") else LandingFiles
    )
    return landing_cls(spark, folder, json_arrays)


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file if the input comes directly from a file scan.

    Lines are numbered within each file split and offset by the line counts of the preceding splits, so
    large files are still processed in parallel.
    """
    if "file_block_start" not in text_df.columns:
        return text_df
    split_keys = ["file_name", "file_block_start"]
    cumsum = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = (
        text_df.groupBy(*split_keys)
        .count()
        .select(*split_keys, (cumsum - F.col("count")).alias("lines_before"))
    )
    line_no = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(*split_keys).orderBy("read_order")
    )
    return (
        text_df.withColumn("read_order", F.monotonically_increasing_id())
        .join(offsets, split_keys)
        .select("file_name", line_no.alias("line_no"), "landed_at", "line_text")
    )


def _filter_by_file_name(
    text_df: DataFrame, file_names: Sequence[str] | None
) -> DataFrame:
    return (
        text_df
        if file_names is None
        else text_df.where(F.col("file_name").isin(list(file_names)))
    )
