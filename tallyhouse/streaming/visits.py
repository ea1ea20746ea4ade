"""Incrementally sessionize out-of-order events into customer visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import week_number
from tallyhouse.operators.changes import compute_changes
from tallyhouse.operators.spans import (
    END,
    PERIOD,
    START,
    aggregate_time_spans,
    sessionize_spans,
)
from tallyhouse.reports.journeys import VISIT_TIMEOUT
from tallyhouse.schemas import EVENTS
from tallyhouse.sources.parquet import stream_raw
from tallyhouse.storage.scratch import checkpoint_with_metrics
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import deduplicate_stream, start_stream

# Visits are partitioned by start week. Those that extend past the following week go in the ``_LONG`` partition.
WEEK, _LONG = "week", 1_000_000

_DEDUP_KEYS = ["event_id", "customer_id", "event_ts"]


def visits_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live_visits", ["customer_id", "visit_start", WEEK], partition_by=WEEK
    )


def start_visits(
    raw_events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update each customer's visits from deduplicated events. A late-arriving event can merge two visits.

    Event counts are additive, so the table records the last committed batch ID and replayed batches are skipped.
    """
    table = visits_table(warehouse)
    session_gap = F.lit(VISIT_TIMEOUT)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        partial_visits, week_bounds = checkpoint_with_metrics(
            aggregate_time_spans(
                batch_df,
                ["customer_id"],
                "event_ts",
                VISIT_TIMEOUT,
                F.count("*").alias("event_count"),
            ).drop(PERIOD),
            first=F.collect_set(week_number(F.col(START) - session_gap)),
            last=F.collect_set(week_number(F.col(END) + session_gap)),
        )
        if not table.exists():
            table.replace(_merge_partial_visits(partial_visits), batch_id)
        elif table.version().label != batch_id:
            affected_weeks = {
                _LONG,
                *week_bounds["last"],
                *week_bounds["first"],
                *(week - 1 for week in week_bounds["first"]),
            }
            existing_df = table.read(affected_weeks).join(
                partial_visits.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )
            existing_spans = existing_df.drop(WEEK).withColumnsRenamed(
                {"visit_start": START, "visit_end": END}
            )
            table.merge(
                compute_changes(
                    existing_df,
                    _merge_partial_visits(partial_visits.unionByName(existing_spans)),
                    table.keys,
                ),
                batch_id,
            )

    events = raw_events.select(*_DEDUP_KEYS).dropna(subset=["customer_id", "event_ts"])
    return start_stream(
        deduplicate_stream(events), warehouse, "live_visits", write_batch, every
    )


def stream_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer visits from the event stream, merging visits when a late event closes the gap between them."""
    warehouse = Warehouse.temporary(spark)
    start_visits(stream_raw(spark, data_dir, EVENTS), warehouse).awaitTermination()
    return visits_table(warehouse).read().drop(WEEK)


def _merge_partial_visits(partial_visits: DataFrame) -> DataFrame:
    start_week = week_number("visit_start")
    end_week = week_number("visit_end")
    return (
        sessionize_spans(partial_visits, ["customer_id"], VISIT_TIMEOUT, "visit_no")
        .groupBy("customer_id", "visit_no")
        .agg(
            F.min(START).alias("visit_start"),
            F.max(END).alias("visit_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("visit_no")
        .withColumn(
            WEEK, F.when(end_week <= start_week + 1, start_week).otherwise(_LONG)
        )
    )
