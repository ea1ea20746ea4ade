"""Readers for Parquet tables stored in a data directory as ``<name>.parquet``, either a file or a directory."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import Feed
from tallyhouse.storage.folders import Folder

FILES_PER_BATCH = 1000

# In tables loaded by this library, each load is a subdirectory. A receipt (commit marker) with the same
# name is written once the load is complete.
LOAD, RECEIPTS = "load-", "_receipts"
LOAD_NAME_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Recursively read all Parquet files under the paths. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def read_committed_loads(
    table_dir: Folder, schema: str, *extra_paths: str
) -> DataFrame:
    """Read a table and any extra paths, excluding uncommitted loads."""
    # Order matters: listing receipts first and loads last fully excludes any load written concurrently.
    committed = set((table_dir / RECEIPTS).names(LOAD))
    df = read_parquet(table_dir.spark, schema, table_dir.path, *extra_paths)
    uncommitted = set(table_dir.names(LOAD)) - committed
    return df.where(~F.expr(LOAD_NAME_EXPR).isin(uncommitted)) if uncommitted else df


def read_raw(
    spark: SparkSession, data_dir: str, feed: Feed, with_places: bool = False
) -> DataFrame:
    """Read a feed's RAW table. ``with_places`` adds the source file and line number for warehouse-loaded tables."""
    table_dir = Folder(spark, table_path(data_dir, feed.raw_table))
    if (table_dir / RECEIPTS).exists():
        return read_committed_loads(
            table_dir, feed.loaded_schema if with_places else feed.raw_schema
        )
    return read_parquet(spark, feed.raw_schema, table_dir.path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table, reading each file once and at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows appended to a feed's RAW table."""
    return stream_table(
        spark, data_dir, feed.raw_table, feed.raw_schema, files_per_batch
    )


def create_names_df(
    spark: SparkSession, names: Sequence[str], column: str
) -> DataFrame:
    """Create a DataFrame with one row per file name. The list is sent to the JVM as JSON in a single call."""
    names_array = F.from_json(F.lit(json.dumps(list(names))), "array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names_array).alias(column))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, built in the JVM to avoid starting a Python worker."""
    records = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )
