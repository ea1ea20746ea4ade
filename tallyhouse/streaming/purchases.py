"""Join the purchase event and order streams to find checkouts with no matching order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.spans import join_within_interval
from tallyhouse.plans.staging import clean_events, is_purchase
from tallyhouse.schemas import EVENTS, UNKNOWN_PRODUCT_ID, ORDERS
from tallyhouse.sources.parquet import stream_raw
from tallyhouse.storage.loads import AppendTable
from tallyhouse.storage.scratch import checkpoint
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream

MATCH_TOLERANCE = timedelta(minutes=10)

_JOIN_KEYS = ["customer_id", "product_id"]


def start_purchase_matching(
    raw_events: DataFrame,
    raw_orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lanes: int = 4,
) -> StreamingQuery:
    """Store each purchase with the orders for the same customer and product within ``MATCH_TOLERANCE``.

    The stream-stream join keeps state for both sides, so either may arrive first. Hot keys, such as a guest account
    buying a best seller, are salted across ``lanes`` buckets. This count must not change when the stream is resumed.
    """

    def prepare_join_input(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.select(*_JOIN_KEYS, *columns)
            .dropna()
            .where(F.col("product_id") != UNKNOWN_PRODUCT_ID)
            .distinct()
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        _match_results_table(warehouse).append(
            checkpoint(batch_df.distinct()), batch_id
        )

    purchases = clean_events(raw_events).where(is_purchase())
    join_inputs = prepare_join_input(
        raw_orders, "order_id", "order_date"
    ), prepare_join_input(purchases, "event_id", "event_ts")
    matches = join_within_interval(
        *join_inputs, _JOIN_KEYS, ("order_date", "event_ts"), MATCH_TOLERANCE, lanes
    )
    match_results = matches.select("event_id", "order_id").union(
        purchases.select("event_id", F.lit(None))
    )
    return start_stream(
        match_results,
        warehouse,
        "purchase_matching",
        write_batch,
        every,
        output_mode="append",
    )


def purchase_matches(warehouse: Warehouse) -> DataFrame:
    """Return all matches so far, plus one row with a null ``order_id`` for each unmatched purchase."""
    match_results = _match_results_table(warehouse).read()
    is_match = F.isnotnull("order_id")
    matches = match_results.where(is_match).distinct()
    purchases = match_results.where(~is_match).distinct()
    unmatched_df = anti_join(
        purchases, matches.select("event_id").distinct(), ["event_id"]
    )
    return matches.unionByName(unmatched_df).withColumn("matched", is_match)


def stream_purchase_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the purchase event and order streams and return both matched and unmatched purchases."""
    warehouse = Warehouse.temporary(spark)
    events = stream_raw(spark, data_dir, EVENTS)
    orders = stream_raw(spark, data_dir, ORDERS)
    start_purchase_matching(events, orders, warehouse).awaitTermination()
    return purchase_matches(warehouse)


def _match_results_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of matches, which also holds a row with a null ``order_id`` for every purchase."""
    return warehouse.state_log("purchase_findings", "event_id string, order_id string")
