"""Count site traffic and purchases per device over sliding event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import week_number
from tallyhouse.plans.staging import clean_events, is_purchase
from tallyhouse.schemas import EVENTS
from tallyhouse.sources.parquet import stream_raw
from tallyhouse.storage.scratch import checkpoint_with_metrics
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import deduplicate_stream, start_stream

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"
WEEK_COL = "week"


def traffic_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live_traffic", partition_by=WEEK_COL)


def start_traffic_windows(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Add deduplicated event and purchase counts to each window's stored totals.

    Counts are additive, so the table records the last committed batch ID and replayed batches are skipped.
    """
    table = traffic_table(warehouse)
    as_purchase = F.col("as_purchase")
    group_cols = ["window_start", "window_end", "device"]

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts = batch_df.groupBy(
            *group_cols, week_number("window_start").alias(WEEK_COL)
        ).agg(
            F.count_if(~as_purchase).alias("event_count"),
            F.count_if(as_purchase).alias("purchases"),
        )
        counts, metrics = checkpoint_with_metrics(counts, weeks=F.collect_set(WEEK_COL))
        if table.version().label == batch_id:
            return
        if table.exists():
            sum_exprs = (
                F.sum(name).alias(name) for name in ("event_count", "purchases")
            )
            counts = (
                counts.unionByName(table.read(metrics["weeks"]))
                .groupBy(*group_cols, WEEK_COL)
                .agg(*sum_exprs)
            )
        table.replace_partitions(counts, metrics["weeks"], batch_id)

    purchase_flags = F.when(is_purchase(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    windowed_events = (
        clean_events(raw_events)
        .select(
            "event_id",
            "device",
            F.window("event_ts", WINDOW_LENGTH, WINDOW_SLIDE),
            purchase_flags.alias("roles"),
        )
        .select("event_id", "window.start", "window.end", "device", F.explode("roles"))
        .toDF("event_id", *group_cols, "as_purchase")
    )
    return start_stream(
        deduplicate_stream(windowed_events),
        warehouse,
        "live_traffic",
        write_batch,
        every,
    )


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and purchases per device in one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse.temporary(spark)
    start_traffic_windows(
        stream_raw(spark, data_dir, EVENTS), warehouse
    ).awaitTermination()
    return traffic_table(warehouse).read().drop(WEEK_COL)
