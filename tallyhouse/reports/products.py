"""Revenue, margin and return reports by category, product and supplier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.money import cents_to_amount, to_cents, margin_cents, percent
from tallyhouse.operators.history import join_as_of, build_scd2_versions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.newest import top_per_key
from tallyhouse.operators.ordered import OrderedRows, running_sum
from tallyhouse.plans.dimensions import get_current_products
from tallyhouse.plans.sales import (
    CANCELLED,
    RETURNED,
    margin_sum,
    order_count,
    read_sales,
    revenue_sum,
)
from tallyhouse.plans.staging import read_orders
from tallyhouse.schemas import LOADED_AT_COL, PRODUCTS
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint

TOP_PRODUCTS_LIMIT = 10

# A product qualifies for a class if the cumulative revenue share of higher-ranked products is below this percentage.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def category_margins(sales: DataFrame) -> DataFrame:
    """Rank current product categories by descending gross margin; ties share a rank."""
    units_sold = F.sum("quantity").alias("units_sold")
    has_margin = F.isnotnull("margin_cents")
    category_totals = sales.groupBy("category").agg(
        order_count(), units_sold, revenue_sum(), margin_sum()
    )
    # The window holds one row per category, regardless of sales volume.
    rank = F.rank().over(Window.partitionBy(has_margin).orderBy(F.desc("margin_cents")))
    return category_totals.select(
        "category",
        "total_orders",
        "units_sold",
        cents_to_amount("revenue_cents").alias("revenue"),
        cents_to_amount("margin_cents").alias("gross_margin"),
        percent("margin_cents", "revenue_cents").alias("gross_margin_pct"),
        F.when(has_margin, rank).alias("margin_rank"),
    )


def tier_margins(sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute margin on three cost bases by year and price tier as of the sale, excluding sales missing any basis."""
    prices = raw_products.withColumnRenamed("unit_price", "historic_price")
    versions = build_scd2_versions(
        prices, "product_id", LOADED_AT_COL, ["price_tier", "historic_price"]
    )
    # Add the current price to each version so that sales are joined only once.
    current_prices = get_current_products(raw_products).select(
        "product_id", F.col("unit_price").alias("current_price")
    )
    versions = lookup_join(versions, current_prices, ["product_id"])
    sales = sales.select(
        "product_id",
        "order_ts",
        "quantity",
        "revenue",
        F.col("unit_price").alias("order_price"),
    )
    cost_bases = ["historic_price", "current_price", "order_price"]
    margins = (
        cents_to_amount(F.sum(margin_cents("revenue", "quantity", basis))).alias(
            f"margin_at_{basis}"
        )
        for basis in cost_bases
    )
    return (
        join_as_of(sales, versions, "product_id", "order_ts")
        .dropna(subset=cost_bases)
        .groupBy(F.year("order_ts").alias("year"), "price_tier")
        .agg(
            order_count(),
            cents_to_amount(F.sum(to_cents("revenue"))).alias("revenue"),
            *margins,
        )
    )


def top_products(sales: DataFrame, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top ``limit`` products by margin per quarter and category, with their share of the group's revenue."""
    group_keys = ["year", "quarter", "category"]
    product_totals = checkpoint(
        sales.where(F.isnotnull("margin_cents"))
        .withColumns({"year": F.year("order_date"), "quarter": F.quarter("order_date")})
        .groupBy(*group_keys, "product_id")
        .agg(revenue_sum(), margin_sum())
    )
    top_ranked = top_per_key(
        product_totals,
        group_keys,
        [F.desc("margin_cents"), "product_id"],
        limit,
        "margin_rank",
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("revenue_cents").alias("group_cents")
    )
    return lookup_join(top_ranked, group_totals, group_keys).select(
        *group_keys,
        "margin_rank",
        "product_id",
        cents_to_amount("revenue_cents").alias("revenue"),
        cents_to_amount("margin_cents").alias("gross_margin"),
        F.try_divide("revenue_cents", "group_cents").alias("revenue_share"),
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank all sold products by descending revenue, with their cumulative revenue share and ABC class."""
    product_totals = (
        sales.groupBy("product_id")
        .agg(revenue_sum())
        .withColumn("descending", -F.col("revenue_cents"))
    )
    ordered_products = OrderedRows.of(product_totals, [], ["descending", "product_id"])
    total_cents = ordered_products.rows.agg(F.sum("revenue_cents")).scalar()
    ranked = ordered_products.add(
        revenue_rank=running_sum(F.lit(1)), so_far=running_sum("revenue_cents")
    ).rows
    # Quotients of integers are correctly rounded, so a share exactly at a class threshold compares equal to it.
    prior_share = F.try_divide(F.col("so_far") - F.col("revenue_cents"), total_cents)
    abc_class = (
        F.when(prior_share < CLASS_A_PERCENT / 100, "A")
        .when(prior_share < CLASS_B_PERCENT / 100, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        cents_to_amount("revenue_cents").alias("revenue"),
        "revenue_rank",
        F.try_divide("so_far", total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def supplier_losses(orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Aggregate returns and cancellations in staged orders by current supplier.

    Orders are pre-aggregated by product, so the join has one row per product and no distinct count is needed.
    """
    is_returned = F.col("order_status") == RETURNED
    is_cancelled = F.col("order_status") == CANCELLED
    product_totals = orders.groupBy("product_id").agg(
        order_count(),
        F.count_if(is_returned).alias("returned_orders"),
        F.count_if(is_cancelled).alias("cancelled_orders"),
        sum_or_zero(F.when(is_returned | is_cancelled, to_cents("revenue"))).alias(
            "lost_cents"
        ),
    )
    non_cancelled_count = F.sum("total_orders") - F.sum("cancelled_orders")
    return (
        lookup_join(
            product_totals,
            get_current_products(raw_products).select("product_id", "supplier_id"),
            ["product_id"],
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.count("*").alias("product_count"),
            F.sum("returned_orders").alias("returned_orders"),
            F.sum("cancelled_orders").alias("cancelled_orders"),
            cents_to_amount(F.sum("lost_cents")).alias("lost_revenue"),
            F.try_divide(F.sum("returned_orders"), non_cancelled_count).alias(
                "return_rate"
            ),
        )
    )


def category_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product categories ranked by gross margin."""
    return category_margins(read_sales(spark, data_dir, products=True))


def margin_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin by the product's price tier at the time of sale, compared across cost bases."""
    return tier_margins(
        read_sales(spark, data_dir), read_raw(spark, data_dir, PRODUCTS)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by gross margin in each category and quarter."""
    return top_products(read_sales(spark, data_dir, products=True))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ABC (Pareto) classification of products by revenue."""
    return abc_classes(read_sales(spark, data_dir))


def supplier_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's returned and cancelled orders, and the associated revenue excluded from the mart."""
    return supplier_losses(
        read_orders(spark, data_dir), read_raw(spark, data_dir, PRODUCTS)
    )
