"""Sales: the staged orders that count as revenue. This is the base dataset for most reports.

The dimensions are added in separate steps, so that a report joins only those that it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents, margin_cents
from tallyhouse.functions.times import Calendar
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import (
    get_current_customers,
    get_current_products,
    with_geography,
)
from tallyhouse.plans.staging import read_orders
from tallyhouse.schemas import PRODUCTS
from tallyhouse.sources.parquet import read_raw

# Order statuses excluded from revenue.
RETURNED, CANCELLED = "RETURNED", "CANCELLED"


def has_revenue_status() -> Column:
    """Return whether a staged order's status counts as revenue. Unrecognised statuses do; null does not."""
    return F.isnotnull("order_status") & ~F.col("order_status").isin(
        RETURNED, CANCELLED
    )


def is_sale(calendar: Calendar) -> Column:
    """Return whether a staged order counts as revenue. The result is never null."""
    return has_revenue_status() & calendar.covers("order_date")


def filter_sales(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter staged orders to sales and add ``revenue_cents``."""
    return orders.where(is_sale(calendar)).withColumn(
        "revenue_cents", to_cents("revenue")
    )


def with_products(sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Add the product's current ``category`` and ``list_price``, and compute ``margin_cents``."""
    products = get_current_products(raw_products).select(
        "product_id", "category", F.col("unit_price").alias("list_price")
    )
    margin = margin_cents("revenue", "quantity", "list_price")
    return lookup_join(sales, products, ["product_id"]).withColumn(
        "margin_cents", margin
    )


def with_segments(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add the customer's current ``segment``."""
    return lookup_join(
        sales,
        get_current_customers(raw_customers).select("customer_id", "segment"),
        ["customer_id"],
    )


def order_count() -> Column:
    return F.count("*").alias("total_orders")


def revenue_sum() -> Column:
    return F.sum("revenue_cents").alias("revenue_cents")


def margin_sum() -> Column:
    return F.sum("margin_cents").alias("margin_cents")


def read_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    geography: bool = False,
    products: bool = False,
    payment: bool = False
) -> DataFrame:
    """Read sales from ``data_dir``, optionally including geography, product and payment method columns."""
    up_to = (
        "payment_method"
        if payment
        else "shipping_region" if geography else "order_status"
    )
    sales = filter_sales(read_orders(spark, data_dir, up_to), Calendar.of(spark))
    sales = with_geography(sales) if geography else sales
    return (
        with_products(sales, read_raw(spark, data_dir, PRODUCTS)) if products else sales
    )
