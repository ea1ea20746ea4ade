"""Customer reports: RFM scores, cohort retention, profiles and identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.money import cents_to_amount, to_cents
from tallyhouse.functions.text import normalise_lower
from tallyhouse.functions.times import Calendar, month_of
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import cumulative_value_counts
from tallyhouse.plans.dimensions import get_current_customers
from tallyhouse.plans.sales import (
    RETURNED,
    is_sale,
    read_sales,
    revenue_sum,
    with_products,
)
from tallyhouse.plans.staging import read_events, read_orders
from tallyhouse.schemas import CUSTOMERS, PRODUCTS
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint_with_metrics

MAX_RFM_SCORE = 5


def compute_rfm_metrics(sales: DataFrame) -> tuple[DataFrame, int]:
    """Return checkpointed ``recency_days``, ``frequency`` and ``monetary`` per buyer, and the buyer count."""
    buyers, metrics = checkpoint_with_metrics(
        sales.groupBy("customer_id").agg(
            F.max("order_date").alias("last_sale"),
            F.count("*").alias("frequency"),
            revenue_sum(),
        ),
        latest=F.max("last_sale"),
        count=F.count("*"),
    )
    recency = F.datediff(F.lit(metrics["latest"]), "last_sale").alias("recency_days")
    monetary = cents_to_amount("revenue_cents").alias("monetary")
    return (
        buyers.select("customer_id", recency, "frequency", monetary),
        metrics["count"],
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Assign each buyer recency, frequency and monetary scores by quintile. Ties get the same score.

    Only distinct values are ranked. This gives the minimum value for each score, twelve thresholds in
    total, which each buyer is then compared against.
    """
    buyers, buyer_count = compute_rfm_metrics(sales)
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = buyers.select(
        *(measure.cast("double").alias(name) for name, measure in measures.items())
    )
    threshold_exprs = (
        F.min(
            F.when(
                F.col("below") * MAX_RFM_SCORE >= quintile * buyer_count, F.col("value")
            )
        )
        for quintile in range(1, MAX_RFM_SCORE)
    )
    ranked = cumulative_value_counts(
        values.unpivot([], list(measures), "score", "value"), ["score"], "value"
    )
    thresholds = dict(
        ranked.groupBy("score")
        .agg(F.array_compact(F.array(*threshold_exprs)))
        .collect()
    )

    def score(name: str) -> Column:
        return sum(
            (
                (measures[name] >= threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return buyers.withColumns({name: score(name) for name in measures})


def cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort, including months with no activity."""
    activity, metrics = checkpoint_with_metrics(
        sales.groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(revenue_sum())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), revenue_sum()),
        month=F.max("month"),
    )
    months = F.sequence(
        "cohort_month", F.lit(metrics["month"]).cast("date"), F.expr("interval 1 month")
    )
    month_spine = activity.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("active_customers").alias("cohort_size"),
        F.posexplode(months).alias("months_since", "month"),
    )
    return (
        lookup_join(month_spine, activity, ["cohort_month", "month"])
        .fillna({"active_customers": 0, "revenue_cents": 0})
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            cents_to_amount("revenue_cents").alias("revenue"),
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def customer_profiles(
    customers: DataFrame, orders: DataFrame, events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one profile per customer from staged events and staged orders enriched with product attributes.

    Both are aggregated to one row per customer before the join, so a guest account causes no skew.
    """
    sale_filter = is_sale(calendar)
    category_sort_key = F.when(
        F.isnotnull("category") & (F.col("sales") > 0),
        F.struct(-F.col("cents"), "category"),
    )
    purchases = (
        orders.groupBy("customer_id", "category")
        .agg(
            F.count_if(sale_filter).alias("sales"),
            sum_or_zero(F.when(sale_filter, to_cents("revenue"))).alias("cents"),
            F.max(F.when(sale_filter, F.col("order_date"))).alias("last_sale"),
            F.count_if(F.col("order_status") == RETURNED).alias("returns"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("sales").alias("total_orders"),
            cents_to_amount(F.sum("cents")).alias("revenue"),
            F.max("last_sale").alias("last_order_date"),
            F.sum("returns").alias("returned_orders"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    web_activity = events.groupBy("customer_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return (
        customers.select("customer_id", "segment")
        .join(purchases, "customer_id", "left")
        .join(web_activity, "customer_id", "left")
        .fillna(
            0,
            [
                "total_orders",
                "revenue",
                "returned_orders",
                "event_count",
                "session_count",
            ],
        )
    )


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared email addresses, current or historical.

    Each account is linked only to the minimum customer ID for each of its addresses. This gives the same
    connected components as linking every pair, with at most one edge per input row.
    """
    emails = raw_customers.select(
        "customer_id", F.expr(normalise_lower("email")).alias("address")
    )
    emails = emails.where(F.col("address").contains("@"))
    shared_emails = (
        emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .where(F.col("first_id") != F.col("last_id"))
    )
    edges = (
        lookup_join(emails, shared_emails, ["address"])
        .where(F.isnotnull("first_id"))
        .select("customer_id", "first_id")
    )
    members = connected_components(edges).toDF("customer_id", "group_id")
    members_with_size = lookup_join(
        members, members.groupBy("group_id").count(), ["group_id"]
    )
    return (
        raw_customers.select("customer_id")
        .distinct()
        .join(members_with_size, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return rfm_scores(read_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly cohort of first-time buyers that purchases again in later months."""
    return cohorts(read_sales(spark, data_dir))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's purchases, returns, top category and web activity."""
    return customer_profiles(
        get_current_customers(read_raw(spark, data_dir, CUSTOMERS)),
        with_products(
            read_orders(spark, data_dir), read_raw(spark, data_dir, PRODUCTS)
        ),
        read_events(spark, data_dir),
        Calendar.of(spark),
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person so that customer counts can be deduplicated."""
    return resolve_identities(read_raw(spark, data_dir, CUSTOMERS))
