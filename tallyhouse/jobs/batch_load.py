"""Batch load: parse each feed's landing files, keep the latest valid record per key, and append to RAW."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import sort_prefix_hash, sum_or_zero
from tallyhouse.functions.times import timestamp_ntz_literal, utc_now
from tallyhouse.plans.staging import STAGED_ORDER_COLUMNS, get_valid_orders
from tallyhouse.schemas import (
    CUSTOMERS,
    EVENTS,
    FEEDS,
    LOADED_AT_COL,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Landing, LandingTables
from tallyhouse.sources.parquet import create_names_df, create_literal_df
from tallyhouse.sources.records import delivery_order_columns, parse_records
from tallyhouse.storage.scratch import observe_metrics
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadStats(NamedTuple):
    """Record counts for a feed's load. Each record is either invalid, a superseded duplicate, or loaded."""

    table_name: str
    records_read: int
    records_invalid: int
    records_repeated: int
    rows_loaded: int
    rows_after: int


def is_valid_record(feed: Feed) -> Column:
    """Check that a parsed record has a key and, for orders, positive revenue; never null."""
    has_key = F.isnotnull(feed.key)
    return (
        has_key & (F.col("revenue") > 0).eqNullSafe(True) if feed == ORDERS else has_key
    )


def deduplicate_valid_records(
    text_df: DataFrame, feed: Feed
) -> tuple[DataFrame, Observation]:
    """Return the latest valid record per key, and an Observation of record counts populated by the first action.

    Invalid records are excluded first, so they never supersede an earlier valid record. They are grouped under
    a null key in the same aggregation, so a single pass both deduplicates and counts all records.
    """
    records = parse_records(text_df, feed).withColumn(
        feed.key, F.when(is_valid_record(feed), F.col(feed.key))
    )
    latest_record = F.max(
        F.struct(*delivery_order_columns(records), *feed.field_names[1:])
    ).alias("last")
    grouped_df, observation = observe_metrics(
        records.groupBy(sort_prefix_hash(feed.key), feed.key).agg(
            latest_record, F.count("*").alias("records")
        ),
        records_read=sum_or_zero("records"),
        records_invalid=sum_or_zero(F.when(F.isnull(feed.key), F.col("records"))),
    )
    return (
        grouped_df.where(F.isnotnull(feed.key)).select(feed.key, "last.*"),
        observation,
    )


def load_feed(
    landing: Landing,
    warehouse: Warehouse,
    feed: Feed,
    load_id: str,
    started_at: datetime | None = None,
    new_files_only: bool = False,
) -> dict:
    """Append a feed's landing data to its RAW table and return the load receipt. Idempotent per ``load_id``.

    The receipt lists the ``files`` that were read, so a file is marked as loaded if and only if its rows are in RAW.
    """
    table = warehouse.raw(feed)
    if receipt := table.receipt(load_id):
        return receipt
    loaded_at, files = run_concurrently(
        warehouse.spark,
        partial(table.next_stamp, started_at),
        partial(landing.file_names, feed),
    )
    if new_files_only:
        loaded_files = table.receipts("files array<string>").select(F.explode("files"))
        files = sorted(
            name
            for (name,) in create_names_df(warehouse.spark, files, "name")
            .subtract(loaded_files)
            .collect()
        )
    records, observation = deduplicate_valid_records(
        landing.read(feed, files if new_files_only else None), feed
    )
    records = records.withColumn(LOADED_AT_COL, timestamp_ntz_literal(loaded_at))
    receipt = table.append(records, load_id, lambda: observation.get | {"files": files})
    log.info(
        "load %s: %d rows from %d files are in %s",
        load_id,
        receipt["rows_written"],
        len(files),
        feed.raw_table,
    )
    return receipt


def run_batch_load(
    landing: Landing,
    warehouse: Warehouse,
    load_id: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    new_files_only: bool = False,
) -> DataFrame:
    """Load the feeds concurrently and return their load statistics once all have succeeded.

    To resume an interrupted load, pass the same ``load_id``: completed feeds are skipped. With a new id
    they are appended again and deduplicated in staging. If the landing directory retains old files, use
    ``new_files_only`` to skip those that an earlier batch load has read.
    """
    load_id, started_at = load_id or uuid4().hex, utc_now()

    def load_with_stats(feed: Feed) -> LoadStats:
        receipt = load_feed(
            landing, warehouse, feed, load_id, started_at, new_files_only
        )
        num_read = receipt["records_read"]
        num_invalid = receipt["records_invalid"]
        num_loaded = receipt["rows_written"]
        num_duplicates = num_read - num_invalid - num_loaded
        return LoadStats(
            feed.raw_table,
            num_read,
            num_invalid,
            num_duplicates,
            num_loaded,
            warehouse.raw(feed).row_count(),
        )

    load_stats = run_concurrently(
        warehouse.spark, *(partial(load_with_stats, feed) for feed in feeds)
    )
    log.info("load %s is complete", load_id)
    count_columns_ddl = ", ".join(f"{name} bigint" for name in LoadStats._fields[1:])
    return create_literal_df(
        warehouse.spark, load_stats, f"table_name string, {count_columns_ddl}"
    )


def batch_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all four landed feeds to the existing RAW rows and return the load statistics."""
    return run_batch_load(
        LandingTables(spark, data_dir), Warehouse.temporary(spark, data_dir)
    )


def batch_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted after orders and products, resume it, and return the staged orders."""
    landing = LandingTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark, data_dir)
    load_id = uuid4().hex
    run_batch_load(landing, warehouse, load_id, [ORDERS, PRODUCTS])
    run_batch_load(landing, warehouse, load_id)
    orders = get_valid_orders(warehouse.raw(ORDERS).read())
    return orders.select(
        *STAGED_ORDER_COLUMNS, F.isnotnull("file_name").alias("from_landing")
    ).drop(LOADED_AT_COL)


def ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the latest record with positive revenue for each order from CSV files."""
    return _load_single_feed(spark, data_dir, ORDERS)


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the latest record for each product from CSV files."""
    return _load_single_feed(spark, data_dir, PRODUCTS)


def ingest_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the latest record for each customer from well-formed JSON arrays."""
    return _load_single_feed(spark, data_dir, CUSTOMERS)


def ingest_events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the latest record for each web event from JSON Lines files."""
    return _load_single_feed(spark, data_dir, EVENTS)


def _load_single_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_feed(LandingTables(spark, data_dir), warehouse, feed, uuid4().hex)
    return warehouse.read_raw(feed)
