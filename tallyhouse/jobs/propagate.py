"""Propagate customer and product changes to the stored fact and mart without a rebuild from RAW."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.dimension_merge import (
    MERGE_TIME,
    merge_customers,
    merge_products,
    store_dimension_before,
)
from tallyhouse.jobs.transform import analytics_tables, build_fact, build_mart
from tallyhouse.operators.history import VALID_FROM
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import CUSTOMER_SCD2_SPEC, PRODUCT_SCD2_SPEC
from tallyhouse.plans.facts import MONTH_KEY_COL, join_current_dimensions
from tallyhouse.plans.marts import kpi_month_key, build_monthly_kpis
from tallyhouse.quality.suite import require_current_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Landing, LandingTables
from tallyhouse.storage.warehouse import Warehouse

_DIMENSIONS = {"customer": CUSTOMER_SCD2_SPEC, "product": PRODUCT_SCD2_SPEC}
_DIMENSION_DERIVED_COLUMNS = ["customer_key", "product_key", "gross_margin"]


def propagate_delivery(landing: Landing, warehouse: Warehouse, at: datetime) -> None:
    """Merge the landed customers and products, then update the fact and the mart to match.

    Each step compares stored state with expected state and doesn't depend on an earlier step's return value.
    A retry therefore completes any partially applied change, and rerunning after success is a no-op.
    """
    merges = (
        partial(merge, landing, warehouse, at)
        for merge in (merge_customers, merge_products)
    )
    run_concurrently(warehouse.spark, *merges)
    relink_fact(warehouse)
    facts = analytics_tables(warehouse)["fact_orders"].read()
    for spec in _DIMENSIONS.values():
        require_current_keys(facts, warehouse.dimension(spec).read(), spec)
    restate_mart(warehouse)


def relink_fact(warehouse: Warehouse) -> None:
    """Update the fact's foreign keys and margins from the current dimension versions, rewriting only changed months."""
    fact = analytics_tables(warehouse)["fact_orders"]
    dimensions = [warehouse.dimension(spec).read() for spec in _DIMENSIONS.values()]
    derived_values = F.struct(*_DIMENSION_DERIVED_COLUMNS)

    def rejoin_dimensions(facts: DataFrame) -> DataFrame:
        return join_current_dimensions(
            facts.withColumn("stored", derived_values).drop(
                *_DIMENSION_DERIVED_COLUMNS
            ),
            *dimensions,
        )

    existing = fact.read()
    if (
        months := rejoin_dimensions(existing)
        .where(derived_values != F.col("stored"))
        .agg(F.collect_set(MONTH_KEY_COL))
        .first()[0]
    ):
        fact.replace_partitions(
            rejoin_dimensions(fact.read(months)).select(existing.columns),
            months,
            {"months": months},
        )


def restate_mart(warehouse: Warehouse) -> None:
    """Refresh a stale mart: only the changed months if it is one ``relink_fact`` write behind, otherwise in full."""
    fact, mart = (
        analytics_tables(warehouse)[name]
        for name in ("fact_orders", "mart_revenue_kpis")
    )
    fact_version = fact.version()
    mart_source_version = mart.version().label
    if fact_version.label and mart_source_version == fact_version.number - 1:
        months = fact_version.label["months"]
        unchanged = mart.read().where(~kpi_month_key().isin(months))
        mart.replace(
            unchanged.unionByName(
                build_monthly_kpis(fact.read(months), warehouse.calendar)
            ),
            fact_version.number,
        )
    elif mart_source_version != fact_version.number:
        build_mart(warehouse)


def propagate_dimension_changes(
    spark: SparkSession, data_dir: str, at: datetime = MERGE_TIME
) -> DataFrame:
    """Apply the landed customers and products to the pre-merge star schema and return the changes per order."""
    warehouse = Warehouse.temporary(spark, data_dir)
    run_concurrently(
        spark,
        *(
            partial(store_dimension_before, warehouse, spec, at)
            for spec in _DIMENSIONS.values()
        ),
    )
    previous_facts = build_fact(warehouse).select(
        "order_id", F.struct(*_DIMENSION_DERIVED_COLUMNS).alias("before")
    )
    build_mart(warehouse)
    propagate_delivery(LandingTables(spark, data_dir), warehouse, at)

    orders = (
        analytics_tables(warehouse)["fact_orders"]
        .read()
        .join(previous_facts, "order_id")
    )
    change_columns = []
    for entity, spec in _DIMENSIONS.items():
        key = F.col(spec.key)
        previous_key = F.col("before")[spec.key]
        valid_from = f"{entity}_valid_from"
        versions = (
            warehouse.dimension(spec)
            .read()
            .select(key, F.col(VALID_FROM).alias(valid_from))
        )
        change_type = (
            F.when(key.isNull(), "missing")
            .when(previous_key.isNull(), "linked")
            .when(key != previous_key, "repointed")
        )
        orders = lookup_join(orders, versions, [spec.key])
        change_columns += [
            change_type.otherwise("kept").alias(f"{entity}_change"),
            valid_from,
        ]
    previous_margin = F.col("before.gross_margin").alias("previous_margin")
    return orders.select(
        "order_id", *change_columns, "revenue", previous_margin, "gross_margin"
    )
