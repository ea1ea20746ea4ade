"""Data quality checks on orders: referential integrity, amount validation and RAW-to-mart reconciliation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.money import (
    MAX_AMOUNT,
    MAX_LONG_AMOUNT,
    cents_to_amount,
    to_cents,
    to_decimal_cents,
)
from tallyhouse.functions.times import Calendar, month_of, seconds_between
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.tallies import build_summary_rows
from tallyhouse.plans.dimensions import known_customers, with_geography
from tallyhouse.plans.sales import has_revenue_status, with_products
from tallyhouse.plans.staging import (
    clean_orders,
    drop_fields_after,
    has_ids,
    has_positive_measures,
    newest_orders,
    read_orders,
)
from tallyhouse.schemas import CUSTOMERS, LOADED_AT_COL, ORDERS, PRODUCTS
from tallyhouse.sources.parquet import read_raw

REVENUE_TOLERANCE = Decimal("0.01")


def find_orphan_keys(
    orders: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Return the keys in staged orders that are missing from each dimension, with order count and revenue.

    Orders are aggregated by key before the join, so a hot key contributes only one row.
    """

    def dimension_ref(dimension: str, value: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"), value.alias("missing_value")
        )

    customer = dimension_ref("customer", F.col("customer_id"))
    product = dimension_ref("product", F.col("product_id"))
    orphan_candidates = F.array(
        customer,
        product,
        F.when(
            ~calendar.covers("order_date"),
            dimension_ref("date", F.col("order_date").cast("string")),
        ),
        F.when(
            F.isnull("geography_key"),
            dimension_ref("geography", F.col("shipping_region")),
        ),
    )
    known_keys = (
        known_customers(raw_customers)
        .select(customer.alias("link"))
        .union(raw_products.select(product))
    )
    return (
        with_geography(orders)
        .select(F.explode(orphan_candidates).alias("link"), "revenue")
        .where(F.isnotnull("link"))
        .groupBy("link.dimension", "link.missing_value")
        .agg(
            F.count("*").alias("order_count"),
            cents_to_amount(F.sum(to_cents("revenue"))).alias("revenue"),
        )
        .join(
            known_keys.select("link.*").distinct(),
            ["dimension", "missing_value"],
            "left_anti",
        )
    )


def find_early_arriving_orders(
    orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Summarise staged orders that predate the first version of their customer or product, by dimension and month."""
    for dimension, versions in {
        "customer": raw_customers.where(F.isnotnull("email")),
        "product": raw_products,
    }.items():
        join_key = f"{dimension}_id"
        orders = lookup_join(
            orders,
            versions.groupBy(join_key).agg(F.min(LOADED_AT_COL).alias(dimension)),
            [join_key],
        )
    return (
        orders.unpivot(
            ["order_ts", "revenue"], ["customer", "product"], "dimension", "known_from"
        )
        .where(F.col("order_ts") < F.col("known_from"))
        .groupBy("dimension", month_of("order_ts").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            cents_to_amount(F.sum(to_cents("revenue"))).alias("revenue"),
            (
                F.max(seconds_between("order_ts", "known_from")).cast("double") / 3600
            ).alias("longest_wait_hours"),
        )
    )


def find_revenue_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose revenue differs from price * quantity * (1 - discount) by more than a cent.

    Uses exact decimal arithmetic. Orders with an amount of 10^16 or more fall back to doubles, which cannot
    represent cents at that magnitude.
    """

    def compare_as(data_type: str) -> tuple[Column, Column]:
        price, discount, revenue = (
            F.col(name).try_cast(data_type)
            for name in ("unit_price", "discount_pct", "revenue")
        )
        expected = price * F.col("quantity") * (1 - discount)
        return F.abs(revenue - expected) > F.lit(REVENUE_TOLERANCE), expected.cast(
            "double"
        )

    is_mismatch, expected = map(
        F.coalesce, compare_as("decimal(18,2)"), compare_as("double")
    )
    return orders.where(is_mismatch).select(
        "order_id", "revenue", expected.alias("expected_revenue")
    )


def find_oversized_amounts(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return orders large enough to lose cent precision in reports, flagging those that stored totals may exclude."""
    gross_amount, list_amount = (
        F.abs(price) * F.col("quantity") for price in ("unit_price", "list_price")
    )
    max_stored = F.greatest("revenue", list_amount)
    oversized = with_products(orders, raw_products).where(
        F.greatest(max_stored, gross_amount) >= MAX_LONG_AMOUNT
    )
    exceeds_limit = (max_stored >= MAX_AMOUNT).alias("beyond_stored_totals")
    return oversized.select(
        "order_id", "revenue", "unit_price", "list_price", "quantity", exceeds_limit
    )


def reconcile(raw_orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Total RAW rows and revenue by the first rule that excludes them from the mart, or 'counted' if none does.

    Superseded totals are all rows minus the latest ones, which avoids ranking every version of an order.
    Revenue is summed as in the mart, so the difference stays exact even with very large amounts.
    """
    rules = {
        "missing_id": ~has_ids(),
        "not_positive": ~has_positive_measures(),
        "excluded_status": ~has_revenue_status(),
        "outside_calendar": ~calendar.covers("order_date"),
        "counted": F.lit(True),
    }

    def build_row(outcome: str, condition: Column, sign: int = 1) -> tuple:
        return (
            outcome,
            sign * F.count_if(condition),
            sign * sum_or_zero(F.when(condition, to_decimal_cents("revenue"))),
        )

    first_rule = F.coalesce(
        *(F.when(condition, outcome) for outcome, condition in rules.items())
    )
    latest = clean_orders(
        newest_orders(drop_fields_after(raw_orders, "order_status"))
    ).withColumn("rule", first_rule)
    by_rule = [build_row(outcome, F.col("rule") == outcome) for outcome in rules]
    columns = ["outcome", "rows", "cents"]
    return (
        build_summary_rows(
            latest, columns, [*by_rule, build_row("superseded", F.lit(True), sign=-1)]
        )
        .unionByName(
            build_summary_rows(
                raw_orders, columns, [build_row("superseded", F.lit(True))]
            )
        )
        .groupBy("outcome")
        .agg(
            F.sum("rows").alias("row_count"),
            cents_to_amount(F.sum("cents")).alias("revenue"),
        )
    )


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products, dates and regions in staged orders that have no matching dimension row."""
    customers = read_raw(spark, data_dir, CUSTOMERS)
    products = read_raw(spark, data_dir, PRODUCTS)
    return find_orphan_keys(
        read_orders(spark, data_dir, up_to="shipping_region"),
        customers,
        products,
        Calendar.of(spark),
    )


def late_arriving_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that have no point-in-time attributes because their customer or product was loaded later."""
    customers = read_raw(spark, data_dir, CUSTOMERS)
    products = read_raw(spark, data_dir, PRODUCTS)
    return find_early_arriving_orders(read_orders(spark, data_dir), customers, products)


def dq_revenue_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose revenue is inconsistent with their price, quantity and discount."""
    return find_revenue_mismatches(read_orders(spark, data_dir))


def dq_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with implausibly large amounts that cannot be summed exactly."""
    return find_oversized_amounts(
        read_orders(spark, data_dir), read_raw(spark, data_dir, PRODUCTS)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order row counts and revenue from RAW to the KPI mart."""
    return reconcile(read_raw(spark, data_dir, ORDERS), Calendar.of(spark))
