"""Dashboard datasets: the monthly KPI mart and the denormalised sales extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    cents_to_amount,
    average_amount,
    percent,
    to_decimal_cents,
)
from tallyhouse.functions.times import Calendar
from tallyhouse.plans.dimensions import build_date_dimension
from tallyhouse.plans.facts import gross_margin
from tallyhouse.plans.sales import has_revenue_status

MART_SORT_COLUMNS = ["year", "month", "geography_key"]

_GRAIN_COLUMNS = ["year", "quarter", "month", "month_name", "geography_key"]


def kpi_month_key() -> Column:
    """Return a mart row's month as yyyyMM, which identifies the fact table partition it aggregates."""
    return F.col("year") * 100 + F.col("month")


def build_monthly_kpis(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate orders, customers, revenue, margin and units by month and geography from order-grain facts.

    Revenue from products without a price has no margin, but still counts in the margin percentage's denominator.
    """
    return _roll_up_buyers(
        _aggregate_by_month_and_buyer(facts, "customer_key", calendar)
    )


def build_monthly_kpis_by_id(
    facts: DataFrame, known_customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the monthly KPI mart from facts with business keys, using a known customer's id as ``customer_key``.

    Facts are pre-aggregated by buyer before the customer join, so a guest account adds only a few rows to it.
    """
    customers = known_customers.withColumn("customer_key", F.col("customer_id"))
    return _roll_up_buyers(
        _aggregate_by_month_and_buyer(facts, "customer_id", calendar).join(
            customers, "customer_id", "left"
        )
    )


def build_sales_extract(sales: DataFrame) -> DataFrame:
    """Return one denormalised row per sale. ``sales`` must already include product and segment columns."""
    return sales.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_ts",
        "order_date",
        "region",
        "segment",
        "category",
        "quantity",
        "discount_pct",
        "revenue",
        gross_margin().alias("gross_margin"),
    )


def _aggregate_by_month_and_buyer(
    facts: DataFrame, buyer_col: str, calendar: Calendar
) -> DataFrame:
    dim_date = F.broadcast(build_date_dimension(facts.sparkSession, calendar))
    return (
        facts.where(has_revenue_status())
        .join(dim_date, "date_key")
        .groupBy(*_GRAIN_COLUMNS, buyer_col)
        .agg(
            F.count("*").alias("orders"),
            F.sum(to_decimal_cents("revenue")).alias("revenue_cents"),
            F.sum(to_decimal_cents("gross_margin")).alias("margin_cents"),
            F.sum("quantity").alias("units"),
        )
    )


def _roll_up_buyers(buyer_totals: DataFrame) -> DataFrame:
    orders = F.sum("orders")
    revenue = F.sum("revenue_cents")
    margin = F.sum("margin_cents")
    return buyer_totals.groupBy(*_GRAIN_COLUMNS).agg(
        orders.alias("total_orders"),
        F.count("customer_key").alias("unique_customers"),
        cents_to_amount(revenue).alias("total_revenue"),
        cents_to_amount(margin).alias("total_gross_margin"),
        average_amount(revenue, orders).alias("avg_order_value"),
        percent(margin, revenue).alias("gross_margin_pct"),
        F.sum("units").alias("total_units_sold"),
    )
