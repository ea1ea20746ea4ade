"""The order fact table: one row per staged order, with dimension keys and gross margin."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import integer_divide
from tallyhouse.functions.money import COST_PERCENT, margin
from tallyhouse.functions.times import Calendar, date_key
from tallyhouse.operators.history import IS_CURRENT, VALID_FROM, VALID_TO, join_as_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import (
    customer_versions,
    product_versions,
    with_geography,
)
from tallyhouse.plans.staging import read_orders
from tallyhouse.schemas import CUSTOMERS, LOADED_AT_COL, PRODUCTS
from tallyhouse.sources.parquet import read_raw

MONTH_KEY_COL = "month_key"

FACT_COLUMNS = [
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "geography_key",
    "quantity",
    "unit_price",
    "discount_pct",
    "revenue",
    "gross_margin",
    "order_status",
    "payment_method",
    LOADED_AT_COL,
]


def gross_margin(
    cost_basis: str = "list_price", cost_percent: int = COST_PERCENT
) -> Column:
    """Return revenue minus cost of goods, where unit cost is a percentage of the ``cost_basis`` price column."""
    return margin("revenue", "quantity", cost_basis, cost_percent)


def month_key(calendar: Calendar) -> Column:
    """Return the fact table's partition key: the month as yyyyMM, or 0 for dates outside the calendar."""
    in_calendar = F.col("date_key").between(
        date_key(F.lit(calendar.first)), date_key(F.lit(calendar.last))
    )
    return (
        F.when(in_calendar, integer_divide(F.col("date_key"), 100))
        .otherwise(0)
        .cast("int")
    )


def build_order_facts(
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    *,
    cost_basis: str = "list_price",
    cost_percent: int = COST_PERCENT,
    match_case: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join staged orders to the geography dimension and the current customer and product versions.

    Orders with no match in a dimension are kept with a null key. Costs are based on the product's current
    ``list_price``; pass ``cost_basis="unit_price"`` to use the order's price. ``carry`` lists additional
    order columns to pass through.
    """
    orders = with_geography(orders, match_case)
    joined_df = join_current_dimensions(
        orders, dim_customers, dim_products, cost_basis, cost_percent
    )
    return joined_df.select(*FACT_COLUMNS, *carry)


def join_current_dimensions(
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    cost_basis: str = "list_price",
    cost_percent: int = COST_PERCENT,
) -> DataFrame:
    """Add ``customer_key``, ``product_key`` and ``gross_margin`` using the current dimension versions."""
    customers = dim_customers.where(IS_CURRENT).select("customer_id", "customer_key")
    products = dim_products.where(IS_CURRENT).select(
        "product_id", "product_key", _list_price()
    )
    joined_df = lookup_join(
        lookup_join(orders, customers, ["customer_id"]), products, ["product_id"]
    )
    return joined_df.withColumn("gross_margin", gross_margin(cost_basis, cost_percent))


def build_order_facts_by_id(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add geography and margin to staged orders, for facts that use business keys instead of surrogate keys."""
    return with_margin(with_geography(orders), products)


def with_margin(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``gross_margin`` based on list prices. ``products`` must have one row per product."""
    joined_df = lookup_join(
        orders, products.select("product_id", _list_price()), ["product_id"]
    )
    return joined_df.withColumn("gross_margin", gross_margin())


def build_point_in_time_facts(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join orders to the customer and product versions that were valid at their ``order_ts``."""
    customers = customers.select(
        "customer_id",
        VALID_FROM,
        VALID_TO,
        F.col(VALID_FROM).alias("customer_valid_from"),
        "segment",
    )
    products = products.withColumn("product_valid_from", F.col(VALID_FROM)).select(
        "product_id",
        VALID_FROM,
        VALID_TO,
        "product_valid_from",
        "price_tier",
        _list_price(),
    )
    orders = orders.select(
        "order_id", "customer_id", "product_id", "order_ts", "quantity", "revenue"
    )
    joined_df = join_as_of(orders, customers, "customer_id", "order_ts")
    return join_as_of(joined_df, products, "product_id", "order_ts").select(
        "order_id",
        "order_ts",
        "customer_valid_from",
        "segment",
        "product_valid_from",
        "price_tier",
        "list_price",
        "revenue",
        gross_margin().alias("gross_margin"),
    )


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer segment, price tier and list price in effect when it was placed."""
    return build_point_in_time_facts(
        read_orders(spark, data_dir),
        customer_versions(read_raw(spark, data_dir, CUSTOMERS)),
        product_versions(read_raw(spark, data_dir, PRODUCTS)),
    )


def _list_price() -> Column:
    return F.col("unit_price").alias("list_price")
