"""Incrementally update the live order fact table and KPI mart from a stream of order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import Calendar
from tallyhouse.jobs.incremental import (
    live_fact,
    live_mart,
    refresh_months,
    fact_partition_month,
    upsert_orders,
)
from tallyhouse.plans.facts import MONTH_KEY_COL
from tallyhouse.plans.marts import MART_SORT_COLUMNS
from tallyhouse.plans.staging import ORDER_RANKING_COLUMNS, clean_orders
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.parquet import stream_raw
from tallyhouse.storage.scratch import checkpoint
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream


def stream_latest_orders(order_versions: DataFrame, calendar: Calendar) -> DataFrame:
    """Emit rows that supersede all earlier versions of their order, with all ``months`` the order has appeared in.

    State holds one entry per order, so each incoming row needs a point lookup rather than a fact table scan.
    State is retained for invalid orders so that a stale version cannot restore them. Ties go to the first row
    to arrive, so duplicates are dropped along with stale versions.
    """
    ranking_cols = [
        expr
        for name in ORDER_RANKING_COLUMNS
        for expr in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    arrival_tiebreaker = -F.unix_micros(F.current_timestamp())
    return (
        clean_orders(
            order_versions.withColumn(
                "version",
                F.struct(*ranking_cols, arrival_tiebreaker.alias("earliness")),
            )
        )
        .groupBy("order_id")
        .agg(
            F.max("version").alias("version"),
            F.collect_set(fact_partition_month(calendar)).alias("months"),
        )
        .where(F.col("version.earliness") == arrival_tiebreaker)
        .select(
            "order_id", *(f"version.{name}" for name in ORDER_RANKING_COLUMNS), "months"
        )
    )


def start_order_stream(
    order_versions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    refresh_mart: bool = True,
) -> StreamingQuery:
    """Upsert orders whose latest version changed into the live fact table and recompute the affected months.

    Both writes are idempotent (they overwrite rather than increment), so a replayed batch is not double-counted.
    """

    def write_batch(batch_df: DataFrame, _: str) -> None:
        batch_df = checkpoint(batch_df)
        affected_months = (
            batch_df.select(F.explode("months").alias("month"))
            .agg(F.collect_set("month"))
            .first()[0]
        )
        if affected_months or not live_fact(warehouse).exists():
            upsert_orders(warehouse, batch_df, affected_months)
        if refresh_mart:
            refresh_months(warehouse, affected_months)

    return start_stream(
        stream_latest_orders(order_versions, warehouse.calendar),
        warehouse,
        "live_orders",
        write_batch,
        every,
    )


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table from the stream of order versions, applying corrections and deletes."""
    warehouse = Warehouse.temporary(spark, data_dir)
    start_order_stream(
        stream_raw(spark, data_dir, ORDERS), warehouse, refresh_mart=False
    ).awaitTermination()
    return live_fact(warehouse).read().drop(MONTH_KEY_COL)


def stream_revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI mart from the stream of order versions, retracting contributions from superseded versions."""
    warehouse = Warehouse.temporary(spark, data_dir)
    start_order_stream(
        stream_raw(spark, data_dir, ORDERS), warehouse
    ).awaitTermination()
    return live_mart(warehouse).read().drop(MONTH_KEY_COL).orderBy(*MART_SORT_COLUMNS)
