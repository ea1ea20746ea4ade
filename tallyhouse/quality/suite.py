"""Data quality checks that count violations of constraints Parquet cannot enforce.

To add a check, add its column to one of the mappings below. Checks of the same type share one pass over the data.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.operators.history import IS_CURRENT, Scd2Spec
from tallyhouse.operators.tallies import build_summary_rows
from tallyhouse.schemas import FEEDS, Feed, Field

# Required columns. Staging drops rows where any of them is null.
NOT_NULL_COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "product_id"],
    "raw_products": ["product_id"],
    "raw_customers": ["customer_id", "email"],
    "raw_web_events": ["event_id"],
}

# Business keys. In SCD2 dimensions, uniqueness applies to current versions only.
UNIQUE_KEYS = {
    "raw_orders": "order_id",
    "raw_products": "product_id",
    "raw_customers": "customer_id",
    "raw_web_events": "event_id",
    "fact_orders": "order_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
}

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "customer_key": "dim_customers",
    "product_key": "dim_products",
    "date_key": "dim_date",
    "geography_key": "dim_geography",
}

_RESULT_COLUMNS = ["check_name", "table_name", "column_name", "violations"]


class DataQualityError(Exception):
    """Raised when a data quality violation would make downstream results incorrect."""


def count_too_long(field: Field) -> Column:
    return F.count_if(F.length(field.name) > field.max_length)


def require_one_current_version(dimension: DataFrame, spec: Scd2Spec) -> None:
    """Raise if a business key has multiple current versions, since a join would double-count its revenue."""
    if examples := _find_duplicates(dimension.where(IS_CURRENT).select(spec.id)).take(
        3
    ):
        ids = ", ".join(repr(row[spec.id]) for row in examples)
        raise DataQualityError(
            f"{spec.name} has ids with several current versions, such as {ids}"
        )


def require_current_keys(
    facts: DataFrame, dimension: DataFrame, spec: Scd2Spec
) -> None:
    """Raise if a foreign key matches no current dimension version. Null keys mark orphans and are allowed."""
    keys = facts.select(spec.key).dropna().distinct()
    if examples := keys.join(dimension.where(IS_CURRENT), spec.key, "left_anti").take(
        3
    ):
        stale_keys = ", ".join(str(key) for (key,) in examples)
        raise DataQualityError(
            f"orders point at versions of {spec.name} that aren't current, such as {stale_keys}"
        )


def run_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the RAW and star schema tables, keyed by name, and return one row per check with its ``violations``."""
    results = [
        *(_check_row_constraints(tables[feed.raw_table], feed) for feed in FEEDS),
        _check_uniqueness(tables),
        _check_referential_integrity(tables),
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("violations") == 0
    )


def _check_row_constraints(df: DataFrame, feed: Feed) -> DataFrame:
    table = feed.raw_table
    null_checks = [
        ("not_null", table, name, F.count_if(F.isnull(name)))
        for name in NOT_NULL_COLUMNS[table]
    ]
    length_checks = [
        ("max_length", table, field.name, count_too_long(field))
        for field in feed.text_fields
    ]
    return build_summary_rows(df, _RESULT_COLUMNS, null_checks + length_checks)


def _check_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs, checks = [], []
    for check_id, (table, name) in enumerate(UNIQUE_KEYS.items()):
        df = (
            tables[table].where(IS_CURRENT)
            if IS_CURRENT in tables[table].columns
            else tables[table]
        )
        key_dfs.append(df.select(F.lit(check_id).alias("test"), name))
        checks.append(("unique", table, name, F.count_if(F.col("test") == check_id)))
    return build_summary_rows(
        _find_duplicates(reduce(DataFrame.union, key_dfs)), _RESULT_COLUMNS, checks
    )


def _check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows by aggregating fact and dimension keys together, so a hot key shuffles one row per task."""
    keys = (
        tables["fact_orders"]
        .select(F.posexplode(F.array(*FOREIGN_KEYS)), F.lit(False))
        .toDF("test", "key", "known")
    )
    checks = []
    for check_id, (name, dimension) in enumerate(FOREIGN_KEYS.items()):
        keys = keys.union(
            tables[dimension]
            .where(F.isnotnull(name))
            .select(F.lit(check_id), name, F.lit(True))
        )
        checks.append(
            (
                "relationship",
                "fact_orders",
                name,
                sum_or_zero(F.when(F.col("test") == check_id, F.col("rows"))),
            )
        )
    key_counts = keys.groupBy("test", "key").agg(
        F.count("*").alias("rows"), F.max("known").alias("known")
    )
    return build_summary_rows(
        key_counts.where(~F.col("known")), _RESULT_COLUMNS, checks
    )


def _find_duplicates(df: DataFrame) -> DataFrame:
    return df.dropna().groupBy(*df.columns).count().where(F.col("count") > 1)
