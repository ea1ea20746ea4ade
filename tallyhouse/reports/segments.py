"""Customer segment reports: KPIs, churn risk and transitions between segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents_to_amount, average_amount, percent
from tallyhouse.functions.times import month_of, seconds_between
from tallyhouse.operators.history import (
    join_as_of,
    build_state_transitions,
    build_scd2_versions,
)
from tallyhouse.operators.ordered import has_hot_key
from tallyhouse.plans.dimensions import get_current_customers
from tallyhouse.plans.sales import margin_sum, order_count, read_sales, revenue_sum
from tallyhouse.plans.staging import clean_customers
from tallyhouse.schemas import CUSTOMERS, LOADED_AT_COL
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint_with_metrics

CHURN_THRESHOLD_DAYS = 90


def segment_kpis(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Compute KPIs by both the customer's current segment ('current') and their segment at order time ('at_order').

    Only the as-of join needs individual sales; later steps work on a few aggregated rows per customer.
    """
    customer_records = clean_customers(raw_customers).withColumnRenamed(
        "segment", "at_order"
    )
    segment_history = build_scd2_versions(
        customer_records, "customer_id", LOADED_AT_COL, ["at_order"]
    )
    current_segments = get_current_customers(raw_customers).select(
        "customer_id", F.col("segment").alias("current")
    )
    metrics = ["total_orders", "revenue_cents", "margin_cents"]
    # Unlike ``unpivot``, ``stack`` preserves the partitioning by customer that the distinct count needs.
    stacked_segments = F.expr(
        "stack(2, 'current', current, 'at_order', at_order) AS (basis, segment)"
    )
    return (
        join_as_of(
            sales.select("customer_id", "order_ts", *metrics[1:]),
            segment_history,
            "customer_id",
            "order_ts",
        )
        .groupBy("customer_id", "at_order")
        .agg(order_count(), revenue_sum(), margin_sum())
        .join(current_segments, "customer_id", "left")
        .select("customer_id", *metrics, stacked_segments)
        .groupBy("basis", "segment")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select(
            "basis",
            "segment",
            "total_orders",
            "customers",
            cents_to_amount("revenue_cents").alias("revenue"),
            cents_to_amount("margin_cents").alias("gross_margin"),
            average_amount("revenue_cents", "total_orders").alias("avg_order_value"),
            percent("margin_cents", "revenue_cents").alias("gross_margin_pct"),
        )
    )


def churn_risk(
    sales: DataFrame, customers: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Count customers per segment who have never purchased or whose last sale is over ``threshold_days`` old.

    Recency is measured from the latest sale in the data instead of the current date, so the report is reproducible.
    """
    last_sales, metrics = checkpoint_with_metrics(
        sales.groupBy("customer_id").agg(F.max("order_date").alias("last_sale")),
        day=F.max("last_sale"),
    )
    never_ordered = F.isnull("last_sale")
    is_lapsed = F.datediff(F.lit(metrics["day"]), "last_sale") > threshold_days
    return (
        customers.join(last_sales, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(never_ordered | is_lapsed).alias("at_risk_customers"),
            F.count_if(never_ordered).alias("never_ordered"),
        )
        .withColumn("at_risk_pct", percent("at_risk_customers", "customers"))
    )


def buyer_lifecycle_stages(
    sales: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Aggregate monthly sales by buyer stage: 'new', 'retained', or 'won_back' after a gap over ``threshold_days``."""
    month_window = Window.partitionBy("customer_id").orderBy("month_start")
    gap_days = F.datediff("first_sale", F.lag("last_sale").over(month_window))
    stage = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days > threshold_days, "won_back")
        .otherwise("retained")
    )
    sale_date_bounds = F.min("order_date").alias("first_sale"), F.max(
        "order_date"
    ).alias("last_sale")
    return (
        sales.groupBy("customer_id", month_of("order_date").alias("month_start"))
        .agg(*sale_date_bounds, order_count(), revenue_sum())
        .withColumn("buyer_stage", stage)
        .groupBy("month_start", "buyer_stage")
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            cents_to_amount(F.sum("revenue_cents")).alias("revenue"),
        )
    )


def segment_moves(raw_customers: DataFrame) -> DataFrame:
    """Count segment transitions per month, with the mean number of days spent in the previous segment."""
    skewed = has_hot_key(["customer_id"], raw_customers)
    total_seconds = F.sum(seconds_between("entered_at", "left_at")).cast("double")
    return (
        build_state_transitions(
            clean_customers(raw_customers),
            "customer_id",
            LOADED_AT_COL,
            "segment",
            skewed,
        )
        .groupBy(
            month_of("left_at").alias("month_start"),
            F.col("from_state").alias("from_segment"),
            F.col("to_state").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            (total_seconds / F.count("*") / 86_400).alias("avg_days_before"),
        )
    )


def kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, average order value and margin by customer segment, both current and as of the order."""
    return segment_kpis(
        read_sales(spark, data_dir, products=True), read_raw(spark, data_dir, CUSTOMERS)
    )


def churn_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each segment's customers who have never purchased or have not done so in over 90 days."""
    return churn_risk(
        read_sales(spark, data_dir),
        get_current_customers(read_raw(spark, data_dir, CUSTOMERS)),
    )


def revenue_by_buyer_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue from new, retained and won-back customers."""
    return buyer_lifecycle_stages(read_sales(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer transitions between segments and the time spent in the previous segment."""
    return segment_moves(read_raw(spark, data_dir, CUSTOMERS))
