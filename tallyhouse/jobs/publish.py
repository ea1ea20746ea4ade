"""Publish the warehouse to consumers: materialize reports as tables and register every table as a SQL view."""

import logging
from collections.abc import Iterable

from pyspark import StorageLevel

from tallyhouse.catalog import REPORTS
from tallyhouse.jobs.repairs import quarantined_lines
from tallyhouse.jobs.scheduled_load import load_history
from tallyhouse.jobs.transform import publish_staging
from tallyhouse.plans.staging import read_events, read_orders
from tallyhouse.schemas import FEEDS
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.purchases import purchase_matches

log = logging.getLogger(__name__)


def publish_reports(warehouse: Warehouse, data_dir: str, names: Iterable[str]) -> None:
    """Run reports on a data directory and write each to an analytics table of the same name.

    Staging dominates the cost of a report, so the three common staging DataFrames are cached on first use.
    """
    spark = warehouse.spark
    order_dfs = (
        read_orders(spark, data_dir, last_field)
        for last_field in ("order_status", "shipping_region")
    )
    staging_dfs = [
        df.persist(StorageLevel.DISK_ONLY)
        for df in (*order_dfs, read_events(spark, data_dir))
    ]
    try:
        for name in names:
            warehouse.table(name).replace(REPORTS[name](spark, data_dir))
            log.info("published %s", name)
    finally:
        for df in staging_dfs:
            df.unpersist()


def publish_views(warehouse: Warehouse) -> None:
    """Register every table as a temporary view. RAW and staging views reflect new loads; the rest are snapshots."""
    tables = {name: warehouse.table(name).read() for name in warehouse.table_names()}
    tables |= {
        name: warehouse.published.read(name)
        for name in warehouse.published.names()
        if name not in tables
    }
    tables["quarantined_orders"] = quarantined_lines(warehouse)
    tables["load_history"] = load_history(warehouse).read()
    tables["purchase_matches"] = purchase_matches(warehouse)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for feed in FEEDS:
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {feed.raw_table} AS {warehouse.raw(feed).statement()}"
        )
    publish_staging(warehouse)
