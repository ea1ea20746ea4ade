"""Data quality checks common to all four RAW tables."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sort_prefix_hash, sum_or_zero
from tallyhouse.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_bucket,
)
from tallyhouse.functions.times import day_of
from tallyhouse.operators.tallies import build_summary_rows
from tallyhouse.quality.suite import NOT_NULL_COLUMNS, count_too_long
from tallyhouse.schemas import FEEDS, LOADED_AT_COL, Feed
from tallyhouse.sources.parquet import read_raw

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)


def missing_values(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count nulls per required column, with the first and last load timestamps of the affected rows."""
    load_times = {
        name: F.when(F.isnull(name), F.col(LOADED_AT_COL))
        for name in NOT_NULL_COLUMNS[feed.raw_table]
    }
    row_specs = (
        (name, F.count_if(F.isnull(name)), F.min(ts), F.max(ts))
        for name, ts in load_times.items()
    )
    return build_summary_rows(
        rows,
        ["column_name", "violations", "first_loaded_at", "last_loaded_at"],
        row_specs,
    )


def text_lengths(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count values exceeding each text column's declared length, and report the maximum length in characters."""
    row_specs = (
        (f.name, f.max_length, count_too_long(f), F.max(F.length(f.name)))
        for f in feed.text_fields
    )
    return build_summary_rows(
        rows, ["column_name", "max_allowed", "violations", "longest"], row_specs
    )


def column_profile(rows: DataFrame, feed: Feed) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in a single scan."""
    buckets = rows.groupBy(merge_bucket()).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(F.isnull(name)).alias(f"{name}_nulls")
            for name in feed.raw_columns
        ),
        *(distinct_sketch(name).alias(name) for name in feed.raw_columns),
    )
    row_count = sum_or_zero("rows")
    row_specs = (
        (name, row_count, sum_or_zero(f"{name}_nulls"), distinct_estimate(name))
        for name in feed.raw_columns
    )
    return build_summary_rows(
        buckets,
        ["column_name", "row_count", "null_count", "approx_distinct"],
        row_specs,
    )


def repeated_keys(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate keys. A key is ``ambiguous`` if different versions share its latest load timestamp.

    Both steps use partial aggregation before the shuffle, so no task has to process all rows of a key. The
    first assigns each distinct version an arbitrary unique ID; the latest versions conflict if their minimum
    and maximum IDs differ.
    """
    last_load = F.when(
        F.count(LOADED_AT_COL) == F.count("*"), F.max(LOADED_AT_COL)
    ).alias("last_load")

    def latest_version_id(sign: int) -> Column:
        return F.max_by(
            "content",
            F.struct(F.isnull("last_load"), "last_load", F.col("content") * sign),
        )

    return (
        rows.groupBy(*feed.field_names)
        .agg(F.count("*").alias("rows"), last_load)
        .withColumn("content", F.monotonically_increasing_id())
        .groupBy(
            sort_prefix_hash(feed.key).alias("prefix"),
            F.col(feed.key).alias("key_value"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_versions"),
            (latest_version_id(1) != latest_version_id(-1)).alias("ambiguous"),
        )
        .where(F.col("row_count") > 1)
        .drop("prefix")
    )


def daily_loads(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count rows, distinct keys, new keys and late-arriving rows per load date."""
    late_rows = F.lit(None).cast("bigint")
    if feed.event_time:
        late_rows = F.count_if(
            F.col(LOADED_AT_COL)
            > F.col(feed.event_time) + F.lit(LATE_ARRIVAL_THRESHOLD)
        )
    return (
        rows.groupBy(feed.key, day_of(LOADED_AT_COL).alias("load_date"))
        .agg(F.count("*").alias("rows"), late_rows.alias("late_rows"))
        .withColumn("first_day", F.min("load_date").over(Window.partitionBy(feed.key)))
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count(feed.key).alias("key_count"),
            F.count_if(F.col("load_date") == F.col("first_day")).alias("new_keys"),
            F.sum("late_rows").alias("late_rows"),
        )
    )


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each RAW table to verify a load."""
    counts = _audit_raw_tables(
        spark, data_dir, lambda rows, _: rows.agg(F.count("*").alias("n"))
    )
    return counts.select(F.upper("table_name").alias("tbl"), "n")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the RAW columns that staging requires, and show whether they are still arriving."""
    return _audit_raw_tables(spark, data_dir, missing_values)


def dq_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every RAW text column against its declared maximum length."""
    return _audit_raw_tables(spark, data_dir, text_lengths)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts for every RAW column to detect upstream changes."""
    return _audit_raw_tables(spark, data_dir, column_profile)


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate business keys in RAW, distinguishing harmless duplicates from conflicting versions."""
    return _audit_raw_tables(spark, data_dir, repeated_keys)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volume, new keys and late-arriving rows for each RAW table."""
    return _audit_raw_tables(spark, data_dir, daily_loads)


def _audit_raw_tables(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    results = (
        audit(read_raw(spark, data_dir, feed), feed).select(
            F.lit(feed.raw_table).alias("table_name"), "*"
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, results)
