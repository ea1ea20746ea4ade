"""Reports on the order version history in RAW: status transitions and restatements of closed months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.money import cents_to_amount, to_cents
from tallyhouse.functions.times import Calendar, month_of, seconds_between
from tallyhouse.operators.history import build_state_transitions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import has_hot_key
from tallyhouse.operators.ranking import exact_median
from tallyhouse.plans.sales import is_sale
from tallyhouse.plans.staging import (
    clean_orders,
    drop_fields_after,
    is_valid_order,
    newest_orders,
)
from tallyhouse.schemas import LOADED_AT_COL, ORDERS
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Count transitions between each pair of order statuses, with the exact mean and median wait in hours."""
    group_keys = ["from_state", "to_state"]
    versions = newest_orders(
        drop_fields_after(raw_orders, "order_status").where(F.isnotnull(LOADED_AT_COL)),
        LOADED_AT_COL,
    )
    skewed = has_hot_key(["order_id"], raw_orders)
    transitions = checkpoint(
        build_state_transitions(
            clean_orders(versions), "order_id", LOADED_AT_COL, "order_status", skewed
        ).select(
            "order_id",
            *group_keys,
            seconds_between("entered_at", "left_at").alias("seconds")
        )
    )
    totals = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("seconds").alias("seconds"),
    )
    return lookup_join(
        totals, exact_median(transitions, group_keys, "seconds", "median"), group_keys
    ).select(
        F.col("from_state").alias("from_status"),
        F.col("to_state").alias("to_status"),
        "transitions",
        "order_count",
        (F.col("seconds").cast("double") / F.col("transitions") / 3600).alias(
            "avg_wait_hours"
        ),
        (F.col("median").cast("double") / 3600).alias("median_wait_hours"),
    )


def restatements(raw_orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare each month's sales as of month-end close with its current sales.

    All months are computed in one pass. Only an order's latest version per load month can be current at a close,
    and it stays valid until the order's next load month, so each window partition holds at most one row per month.
    Rows with a null load timestamp sort last: they are excluded from every close but count as the current version.
    """
    with_load_month = drop_fields_after(raw_orders, "order_status").withColumn(
        "load_month", month_of(LOADED_AT_COL)
    )
    versions = clean_orders(newest_orders(with_load_month, "load_month"))
    version_window = Window.partitionBy("order_id").orderBy(
        F.asc_nulls_last("load_month")
    )
    order_month = month_of("order_date")
    next_load_month = F.lead("load_month").over(version_window)
    is_current_at_close = (F.col("load_month") <= order_month) & (
        next_load_month.isNull() | (next_load_month > order_month)
    )
    is_current = F.lead("order_id").over(version_window).isNull()
    sale_cents = F.when(is_valid_order() & is_sale(calendar), to_cents("revenue"))
    return (
        versions.select(
            "order_id",
            order_month.alias("month_start"),
            F.when(is_current_at_close, sale_cents).alias("at_close"),
            F.when(is_current, sale_cents).alias("now"),
        )
        .dropna(how="all", subset=["at_close", "now"])
        .groupBy("order_id", "month_start")
        .agg(F.max("at_close").alias("at_close"), F.max("now").alias("now"))
        .groupBy("month_start")
        .agg(
            F.count("at_close").alias("orders_at_close"),
            cents_to_amount(sum_or_zero("at_close")).alias("revenue_at_close"),
            F.count("now").alias("orders_now"),
            cents_to_amount(sum_or_zero("now")).alias("revenue_now"),
            F.count_if(F.isnull("at_close")).alias("orders_added"),
            F.count_if(F.isnull("now")).alias("orders_removed"),
        )
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transitions and the time spent in the previous status."""
    return status_transitions(read_raw(spark, data_dir, ORDERS))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows, returns and corrections have changed each month's KPIs since it closed."""
    return restatements(read_raw(spark, data_dir, ORDERS), Calendar.of(spark))
