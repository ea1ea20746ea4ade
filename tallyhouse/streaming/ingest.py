"""Streaming ingestion: append each newly landed file to RAW exactly once and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.jobs.batch_load import deduplicate_valid_records
from tallyhouse.jobs.transform import publish_staging
from tallyhouse.plans.staging import get_latest_events
from tallyhouse.schemas import EVENTS, LOADED_AT_COL, ORDERS
from tallyhouse.sources.landing import Landing, LandingTables, with_line_numbers
from tallyhouse.sources.records import FAULT, validate_csv_records
from tallyhouse.storage.loads import AppendTable
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream


def rejected_orders_table(warehouse: Warehouse) -> AppendTable:
    return warehouse.quarantine(
        "orders", f"file_name string, line_no bigint, line_text string, {FAULT} string"
    )


def start_order_ingest(
    landing: Landing,
    warehouse: Warehouse,
    every: str | None = None,
    stamp_with_landing_time: bool = False,
) -> StreamingQuery:
    """Append well-formed order records to RAW and quarantine the rest with their rejection reason.

    Unlike the batch load, this does not filter on revenue or deduplicate, so corrections that void an order
    are still loaded. Use ``stamp_with_landing_time`` when processing a backlog so that files loaded in the
    same batch are still ranked by landing time.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        loaded_at = (
            F.col("landed_at")
            if stamp_with_landing_time
            else timestamp_ntz_literal(warehouse.raw(ORDERS).next_stamp())
        )
        records = validate_csv_records(with_line_numbers(batch_df), ORDERS).persist()
        try:
            warehouse.raw(ORDERS).append(
                records.where(F.isnull(FAULT)).withColumn(LOADED_AT_COL, loaded_at),
                batch_id,
            )
            rejected_orders_table(warehouse).append(
                records.where(F.isnotnull(FAULT)), batch_id
            )
        finally:
            records.unpersist()

    return start_stream(
        landing.stream(ORDERS), warehouse, "order_ingest", write_batch, every
    )


def start_event_ingest(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming web events to RAW, deduplicating within each micro-batch.

    Duplicates across batches are removed on read by both staging and ``read_deduplicated_events``. This needs no
    streaming state, so it works regardless of how far apart the duplicates arrive.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table, (events, metrics) = warehouse.raw(EVENTS), deduplicate_valid_records(
            with_line_numbers(batch_df), EVENTS
        )
        table.append(
            events.withColumn(LOADED_AT_COL, timestamp_ntz_literal(table.next_stamp())),
            batch_id,
            lambda: metrics.get,
        )

    return start_stream(
        landing.stream(EVENTS), warehouse, "event_ingest", write_batch, every
    )


def read_deduplicated_events(warehouse: Warehouse) -> DataFrame:
    """Return one row per RAW event, taken from the most recently delivered file regardless of load order."""
    return get_latest_events(warehouse.raw(EVENTS).read()).select(*EVENTS.field_names)


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed order files into RAW, skipping malformed records, and return the loaded rows."""
    warehouse = Warehouse.temporary(spark)
    start_order_ingest(LandingTables(spark, data_dir), warehouse).awaitTermination()
    return warehouse.read_raw(ORDERS)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed order files into RAW and return rejected lines with their file, line number and reason."""
    warehouse = Warehouse.temporary(spark)
    start_order_ingest(LandingTables(spark, data_dir), warehouse).awaitTermination()
    return rejected_orders_table(warehouse).read()


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed event files into RAW and return the most recently delivered record for each event."""
    warehouse = Warehouse.temporary(spark)
    start_event_ingest(LandingTables(spark, data_dir), warehouse).awaitTermination()
    return read_deduplicated_events(warehouse)


def stream_orders_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views, stream the landed order files into the existing RAW table, and read ``stg_orders``."""
    warehouse = Warehouse.temporary(spark, data_dir)
    publish_staging(warehouse)
    start_order_ingest(
        LandingTables(spark, data_dir), warehouse, stamp_with_landing_time=True
    ).awaitTermination()
    return spark.table("stg_orders")
