"""Data quality checks on product and customer attributes from the source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.dimensions import get_current_products
from tallyhouse.plans.staging import stage_customers
from tallyhouse.schemas import CUSTOMERS, PRODUCTS
from tallyhouse.sources.parquet import read_raw

# Minimum list prices for the Mid and Premium tiers; anything cheaper is Budget.
MID_FROM, PREMIUM_FROM = 30, 150

MAX_EMAIL_LENGTH = 200


def find_tier_mismatches(products: DataFrame) -> DataFrame:
    """Return priced products whose tier is null or does not exactly match the tier derived from the price."""
    price = F.col("unit_price")
    expected = (
        F.when(price < MID_FROM, "Budget")
        .when(price < PREMIUM_FROM, "Mid")
        .otherwise("Premium")
    )
    mismatches = products.where(
        price.isNotNull() & ~expected.eqNullSafe(F.col("price_tier"))
    )
    return mismatches.select(
        "product_id", "unit_price", "price_tier", expected.alias("expected_tier")
    )


def find_invalid_emails(customers: DataFrame) -> DataFrame:
    """Return staged customers with an invalid email address, along with the first rule it fails."""
    email = F.col("email")
    domain_labels = F.split(F.substring_index(email, "@", -1), r"\.")
    reason = (
        F.when(email == "", "empty")
        .when(F.length(email) > MAX_EMAIL_LENGTH, "too_long")
        .when(email.rlike(r"\s"), "white_space")
        .when(~email.rlike(r"\A[^@]+@[^@]*\z"), "at_sign")
        .when(
            (F.size(domain_labels) < 2) | F.array_contains(domain_labels, ""), "domain"
        )
    )
    return customers.select("customer_id", "email", reason.alias("reason")).where(
        F.isnotnull("reason")
    )


def dq_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose price tier does not match their current price."""
    return find_tier_mismatches(
        get_current_products(read_raw(spark, data_dir, PRODUCTS))
    )


def dq_invalid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged customers with an invalid email address and the failure reason."""
    return find_invalid_emails(stage_customers(read_raw(spark, data_dir, CUSTOMERS)))
