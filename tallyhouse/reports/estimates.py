"""Approximate metrics from fixed-size sketches, where exact results would shuffle every customer, value or URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequency_sketch,
    frequent_items,
    merge_bucket,
)
from tallyhouse.functions.times import Calendar, day_of, month_of
from tallyhouse.plans.dimensions import build_date_dimension
from tallyhouse.plans.sales import order_count, read_sales
from tallyhouse.plans.staging import read_events
from tallyhouse.schemas import EVENTS, UNKNOWN_PRODUCT_ID
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint_with_metrics
from tallyhouse.storage.warehouse import Warehouse

ACTIVE_WINDOWS_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A value is a heavy hitter if it appears in at least 1 / HEAVY_HITTER_DENOMINATOR of the rows.
HEAVY_HITTER_DENOMINATOR = 1000


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and a mergeable distinct-customer sketch per month and region."""
    grouped_sales = sales.groupBy(month_of("order_date").alias("month_start"), "region")
    return grouped_sales.agg(
        order_count(), distinct_sketch("customer_id").alias("buyers")
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per month, quarter, year and all time, by region and overall."""
    grain = F.col("grain")
    return (
        sketches.withColumn(
            "grain", F.explode(F.lit(["month", "quarter", "year", "all"]))
        )
        .withColumn("all_regions", F.explode(F.lit([False, True])))
        .groupBy(
            grain,
            F.when(
                grain != "all", F.call_function("trunc", F.col("month_start"), grain)
            ).alias("period_start"),
            "all_regions",
            F.when(~F.col("all_regions"), F.col("region")).alias("region"),
        )
        .agg(
            F.sum("total_orders").alias("total_orders"),
            distinct_estimate("buyers").alias("approx_customers"),
        )
    )


def estimate_active_visitors(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimate distinct signed-in customers over rolling 1-, 7- and 30-day windows from daily sketches."""
    daily_sketches, date_range = checkpoint_with_metrics(
        events.where(F.isnotnull("customer_id") & calendar.covers("event_ts"))
        .groupBy(day_of("event_ts").alias("day"))
        .agg(
            F.count("*").alias("events"),
            distinct_sketch("customer_id").alias("visitors"),
        ),
        first=F.min("day"),
        last=F.max("day"),
    )
    age_days = F.col("age")
    active_counts = (
        distinct_estimate(F.when(age_days < window_days, F.col("visitors"))).alias(
            f"active_{window_days}d"
        )
        for window_days in ACTIVE_WINDOWS_DAYS
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(ACTIVE_WINDOWS_DAYS)))))
        )
        .withColumn("full_date", F.date_add("day", age_days))
        .unionByName(
            build_date_dimension(events.sparkSession, calendar).select("full_date"),
            allowMissingColumns=True,
        )
        .where(
            F.col("full_date").between(
                F.lit(date_range["first"]), F.lit(date_range["last"])
            )
        )
        .groupBy("full_date")
        .agg(
            sum_or_zero(F.when(age_days == 0, F.col("events"))).alias("event_count"),
            *active_counts,
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Return the minimum, maximum and approximate quantiles of order value per month and region."""
    approx_quantiles = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sales.groupBy(month_of("order_date").alias("month_start"), "region").agg(
        order_count(),
        F.min("revenue").alias("min_revenue"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("revenue").alias("max_revenue"),
    )


def find_heavy_hitters(raw_events: DataFrame) -> DataFrame:
    """Find frequent customer IDs, product IDs and page URLs across all raw events.

    A single scan builds a frequency sketch per column, so the long tail of rare values is never shuffled.
    """
    product_id = F.nullif("product_id", F.lit(UNKNOWN_PRODUCT_ID)).alias("product_id")
    return (
        raw_events.select(merge_bucket(), "customer_id", product_id, "page_url")
        .unpivot("lane", None, "column_name", "value")
        .where(F.isnotnull("value"))
        .groupBy("column_name", "lane")
        .agg(frequency_sketch("value").alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            frequent_items("sketch").alias("items"), F.sum("rows").alias("total_count")
        )
        .select(
            "column_name",
            F.inline("items").alias("item_value", "approx_count"),
            "total_count",
        )
        .where(F.col("approx_count") * HEAVY_HITTER_DENOMINATOR >= F.col("total_count"))
    )


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly customer sketches and roll them up into approximate distinct counts for longer periods."""
    table = Warehouse.temporary(spark).table("customer_sketches")
    return unique_customers(
        table.replace(
            build_customer_sketches(read_sales(spark, data_dir, geography=True))
        )
    )


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily, weekly and monthly active customers on the site for each day."""
    return estimate_active_visitors(read_events(spark, data_dir), Calendar.of(spark))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper percentiles of order value by month and region."""
    return estimate_order_value_quantiles(read_sales(spark, data_dir, geography=True))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers, products and pages that account for at least 0.1% of web traffic."""
    return find_heavy_hitters(read_raw(spark, data_dir, EVENTS))
