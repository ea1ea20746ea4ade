"""The date and geography dimensions, and the SCD2 customer and product dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import Calendar, date_key, day_of_week, is_weekend
from tallyhouse.operators.history import Scd2Spec, build_scd2_versions
from tallyhouse.operators.newest import latest_per_key
from tallyhouse.plans.staging import clean_customers
from tallyhouse.schemas import LOADED_AT_COL, PRODUCTS
from tallyhouse.sources.parquet import create_literal_df

# Sales regions: key, name, group and time zone.
GEOGRAPHY_ROWS = (
    (1, "North America", "Americas", "America/New_York"),
    (2, "Latin America", "Americas", "America/Sao_Paulo"),
    (3, "Europe", "EMEA", "Europe/London"),
    (4, "Asia Pacific", "APAC", "Asia/Singapore"),
)

CUSTOMER_SCD2_SPEC = Scd2Spec(
    name="dim_customers",
    id="customer_id",
    key="customer_key",
    tracked=("email", "full_name", "region", "segment", "signup_date", "is_active"),
)
PRODUCT_SCD2_SPEC = Scd2Spec(
    name="dim_products",
    id="product_id",
    key="product_key",
    tracked=tuple(PRODUCTS.field_names[1:]),
)


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Return one row per calendar day. Weeks are ISO weeks; no day is marked as a holiday."""
    day = F.date_add(F.lit(calendar.first), F.col("id").cast("int"))
    return spark.range(
        (calendar.last - calendar.first).days + 1, numPartitions=1
    ).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        day_of_week(day).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        is_weekend(day_of_week(day)).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def build_geography_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per sales region."""
    schema = "geography_key bigint, region string, region_group string, timezone string"
    return create_literal_df(spark, GEOGRAPHY_ROWS, schema)


def with_geography(orders: DataFrame, match_case: bool = False) -> DataFrame:
    """Left join the geography dimension on each order's ``shipping_region``.

    Staged regions are upper case and the dimension's are not, so ``match_case=True`` matches none of them.
    The option exists for reconciliation with systems that compare the two case-sensitively.
    """
    region_name = F.col("region") if match_case else F.upper("region")
    dim_geography = F.broadcast(build_geography_dimension(orders.sparkSession))
    return orders.join(dim_geography, F.col("shipping_region") == region_name, "left")


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Build one SCD2 version per change in a customer's cleaned attributes. Rows without an email are skipped."""
    return build_scd2_versions(
        clean_customers(raw_customers),
        "customer_id",
        LOADED_AT_COL,
        CUSTOMER_SCD2_SPEC.tracked,
    )


def product_versions(raw_products: DataFrame) -> DataFrame:
    """Build one SCD2 version per change in a product's attributes, compared without normalisation."""
    return build_scd2_versions(
        raw_products, "product_id", LOADED_AT_COL, PRODUCT_SCD2_SPEC.tracked
    )


def get_current_customers(raw_customers: DataFrame) -> DataFrame:
    """Return each customer's current attributes without building the SCD2 history."""
    customers_with_email = raw_customers.where(F.isnotnull("email"))
    return clean_customers(
        latest_per_key(customers_with_email, ["customer_id"], [LOADED_AT_COL])
    )


def known_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the distinct ids present in the customer dimension."""
    return raw_customers.where(F.isnotnull("email")).select("customer_id").distinct()


def get_current_products(raw_products: DataFrame) -> DataFrame:
    """Return each product's current attributes without building the SCD2 history."""
    return latest_per_key(raw_products, ["product_id"], [LOADED_AT_COL])
