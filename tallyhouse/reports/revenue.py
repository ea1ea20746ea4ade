"""Revenue reports for dashboards: headline KPIs, growth, a KPI cube, sales by local hour and payment method mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.money import (
    cents_to_amount,
    average_amount,
    to_cents,
    percent,
)
from tallyhouse.functions.times import Calendar, day_of_week, is_weekend, month_of
from tallyhouse.plans.dimensions import get_current_customers, with_geography
from tallyhouse.plans.sales import (
    CANCELLED,
    RETURNED,
    has_revenue_status,
    margin_sum,
    order_count,
    read_sales,
    revenue_sum,
)
from tallyhouse.plans.staging import read_orders
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.parquet import read_raw


def headline_kpis(sales: DataFrame) -> DataFrame:
    """Compute order count, revenue, average order value and margin percentage per region, plus a grand total row."""
    region_totals = sales.groupBy("region").agg(
        order_count(), revenue_sum(), margin_sum()
    )
    # ``rollup`` would omit the grand total row for empty input. Spark computes the shared aggregate only once.
    grand_total = region_totals.agg(
        sum_or_zero("total_orders").alias("total_orders"), revenue_sum(), margin_sum()
    )
    return (
        region_totals.withColumn("is_total", F.lit(False))
        .unionByName(
            grand_total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            "region",
            "total_orders",
            cents_to_amount("revenue_cents").alias("total_revenue"),
            average_amount("revenue_cents", "total_orders").alias("avg_order_value"),
            percent("margin_cents", "revenue_cents").alias("gross_margin_pct"),
        )
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per region; null if the prior period is missing."""
    month_window = Window.partitionBy("region").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )

    def build_growth_cols(months_back: int, period: str) -> list[Column]:
        prior_cents = F.max("revenue_cents").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        growth = percent(F.col("revenue_cents") - prior_cents, prior_cents)
        return [
            cents_to_amount(prior_cents).alias(f"prev_{period}_revenue"),
            growth.alias(f"{period}_growth_pct"),
        ]

    monthly_totals = sales.groupBy(
        "region", month_of("order_date").alias("month_start")
    ).agg(revenue_sum())
    revenue = cents_to_amount("revenue_cents").alias("revenue")
    return monthly_totals.select(
        "region",
        "month_start",
        revenue,
        *build_growth_cols(1, "month"),
        *build_growth_cols(12, "year"),
    )


def sales_cube(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Compute KPIs with exact customer counts for all 16 grouping sets of year, region, category and segment.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 for year to 1 for segment.
    A distinct count under ``cube`` would shuffle every sale 16 times. Instead, sales are pre-aggregated and
    partitioned by customer, so each customer's rows are exploded into grouping sets and counted within one partition.
    """
    dim_bits = {"year": 8, "region": 4, "category": 2, "segment": 1}
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dim_bits.items()
    }
    total_orders = F.sum("total_orders").alias("total_orders")
    return (
        sales.groupBy(
            "customer_id", F.year("order_date").alias("year"), "region", "category"
        )
        .agg(order_count(), revenue_sum(), margin_sum())
        .repartition("customer_id")
        .join(
            get_current_customers(raw_customers).select("customer_id", "segment"),
            "customer_id",
            "left",
        )
        .withColumn(
            "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(sum(dim_bits.values()))))
        )
        .withColumns(masked_dims)
        .groupBy("customer_id", "rolled_up", *dim_bits)
        .agg(total_orders, revenue_sum(), margin_sum())
        .groupBy("rolled_up", *dim_bits)
        .agg(
            total_orders,
            F.count("*").alias("customers"),
            cents_to_amount(F.sum("revenue_cents")).alias("revenue"),
            cents_to_amount(F.sum("margin_cents")).alias("gross_margin"),
        )
    )


def local_buying_hours(sales: DataFrame) -> DataFrame:
    """Aggregate sales per known region by weekday and hour in its local time zone, accounting for daylight saving."""
    local_ts = F.convert_timezone(F.lit("UTC"), F.col("timezone"), "order_ts")
    region_total = F.sum("revenue_cents").over(Window.partitionBy("region"))
    return (
        sales.where(F.isnotnull("region"))
        .groupBy(
            "region",
            day_of_week(local_ts).alias("day_of_week"),
            F.hour(local_ts).alias("local_hour"),
        )
        .agg(order_count(), revenue_sum())
        .select(
            "region",
            "day_of_week",
            "local_hour",
            is_weekend("day_of_week").alias("is_weekend"),
            "total_orders",
            cents_to_amount("revenue_cents").alias("revenue"),
            F.try_divide("revenue_cents", region_total).alias("revenue_share"),
        )
    )


def payment_mix(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate staged orders by quarter, region group and payment method, with lost order counts and revenue."""
    partition_cols = ["year", "quarter", "region_group"]
    return (
        with_geography(orders.where(calendar.covers("order_date")))
        .withColumns({"year": F.year("order_date"), "quarter": F.quarter("order_date")})
        .groupBy(*partition_cols, "payment_method")
        .agg(
            order_count(),
            F.count_if(F.col("order_status").isin(RETURNED, CANCELLED)).alias(
                "lost_orders"
            ),
            sum_or_zero(F.when(has_revenue_status(), to_cents("revenue"))).alias(
                "cents"
            ),
        )
        .withColumn("revenue", cents_to_amount("cents"))
        .withColumn(
            "revenue_share",
            F.try_divide(
                "cents", F.sum("cents").over(Window.partitionBy(*partition_cols))
            ),
        )
        .drop("cents")
    )


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard's headline KPIs, by region and overall."""
    return headline_kpis(read_sales(spark, data_dir, geography=True, products=True))


def revenue_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per region, with month-over-month and year-over-year growth."""
    return monthly_growth(read_sales(spark, data_dir, geography=True))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs for every combination of year, region, category and segment that a dashboard can filter on."""
    return sales_cube(
        read_sales(spark, data_dir, geography=True, products=True),
        read_raw(spark, data_dir, CUSTOMERS),
    )


def sales_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's sales by weekday and hour in local time."""
    return local_buying_hours(read_sales(spark, data_dir, geography=True))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment method's revenue share and returned or cancelled orders per quarter and region group."""
    return payment_mix(
        read_orders(spark, data_dir, up_to="payment_method"), Calendar.of(spark)
    )
