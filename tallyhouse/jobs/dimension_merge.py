"""Merge landing data into an SCD2 dimension, rewriting only the buckets with inserted or expired versions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.jobs.batch_load import deduplicate_valid_records
from tallyhouse.jobs.transform import overwrite_dimension
from tallyhouse.operators.history import (
    MERGE_ACTION_COL,
    IS_CURRENT,
    Scd2Spec,
    compute_scd2_changes,
    assign_missing_surrogate_keys,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import (
    CUSTOMER_SCD2_SPEC,
    PRODUCT_SCD2_SPEC,
    customer_versions,
    product_versions,
)
from tallyhouse.plans.staging import clean_customers
from tallyhouse.schemas import CUSTOMERS, LOADED_AT_COL, PRODUCTS
from tallyhouse.sources.landing import Landing, LandingTables
from tallyhouse.storage.scratch import checkpoint, checkpoint_with_metrics
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MERGE_TIME = datetime(2025, 4, 1)


def merge_snapshot(
    warehouse: Warehouse, spec: Scd2Spec, snapshot: DataFrame, at: datetime
) -> DataFrame:
    """Merge a snapshot into an SCD2 dimension, effective from ``at``, and return the versions written.

    Ids missing from the snapshot are left unchanged. Versions are expired and inserted in a single write, and
    merging the same snapshot again is a no-op. A late-arriving record, one that differs from a version starting
    at or after ``at``, is quarantined; a rebuild from RAW will incorporate it.
    """
    table = warehouse.dimension(spec)
    snapshot = checkpoint(snapshot.select(spec.id, *spec.tracked))
    current_versions = table.matching(snapshot).where(IS_CURRENT)
    is_late = F.col(MERGE_ACTION_COL) == "late"
    changes, metrics = checkpoint_with_metrics(
        assign_missing_surrogate_keys(
            compute_scd2_changes(current_versions, snapshot, spec, at),
            spec,
            table.version().last_serial,
        ),
        late=F.count_if(is_late),
        accepted=F.count_if(~is_late),
        fingerprint=F.bit_xor(F.when(is_late, F.xxhash64(spec.id, *spec.tracked))),
    )
    if metrics["late"]:
        late_records = changes.where(is_late).select(
            spec.id, *spec.tracked, timestamp_ntz_literal(at).alias("delivered_at")
        )
        load_id = f"{at:%Y%m%dT%H%M%S%f}-{metrics['fingerprint']:x}"
        warehouse.quarantine(
            spec.name, late_records.schema.toNullable().toDDL()
        ).append(late_records, load_id)
        log.warning(
            "%d records are too old for %s and went to quarantine",
            metrics["late"],
            spec.name,
        )
    if metrics["accepted"]:
        table.merge(changes.where(~is_late))
    return changes.where(~is_late)


def merge_customers(landing: Landing, warehouse: Warehouse, at: datetime) -> DataFrame:
    """Clean the landed customers and merge them into ``dim_customers``. Records without an email are ignored."""
    records, _ = deduplicate_valid_records(landing.read(CUSTOMERS), CUSTOMERS)
    snapshot = clean_customers(
        records.withColumn(LOADED_AT_COL, timestamp_ntz_literal(at))
    )
    return merge_snapshot(warehouse, CUSTOMER_SCD2_SPEC, snapshot, at)


def merge_products(landing: Landing, warehouse: Warehouse, at: datetime) -> DataFrame:
    """Merge the landed products into ``dim_products``."""
    records, _ = deduplicate_valid_records(landing.read(PRODUCTS), PRODUCTS)
    return merge_snapshot(warehouse, PRODUCT_SCD2_SPEC, records, at)


def store_dimension_before(warehouse: Warehouse, spec: Scd2Spec, at: datetime) -> None:
    """Rebuild a dimension from the RAW rows loaded before ``at``."""
    feed, build_versions = (
        (CUSTOMERS, customer_versions)
        if spec == CUSTOMER_SCD2_SPEC
        else (PRODUCTS, product_versions)
    )
    overwrite_dimension(
        warehouse,
        spec,
        build_versions(
            warehouse.read_raw(feed).where(
                F.col(LOADED_AT_COL) < timestamp_ntz_literal(at)
            )
        ),
    )


def scd2_customers_merge(
    spark: SparkSession, data_dir: str, at: datetime = MERGE_TIME
) -> DataFrame:
    """Merge the landed customers into the dimension as of ``at``; return each version with its merge action."""
    warehouse = Warehouse.temporary(spark, data_dir)
    store_dimension_before(warehouse, CUSTOMER_SCD2_SPEC, at)
    changes = merge_customers(LandingTables(spark, data_dir), warehouse, at)
    return _with_merge_actions(warehouse, CUSTOMER_SCD2_SPEC, changes)


def scd2_products_merge(
    spark: SparkSession, data_dir: str, at: datetime = MERGE_TIME
) -> DataFrame:
    """Merge the landed products into the dimension as of ``at``; return each version with its merge action."""
    warehouse = Warehouse.temporary(spark, data_dir)
    store_dimension_before(warehouse, PRODUCT_SCD2_SPEC, at)
    changes = merge_products(LandingTables(spark, data_dir), warehouse, at)
    return _with_merge_actions(warehouse, PRODUCT_SCD2_SPEC, changes)


def _with_merge_actions(
    warehouse: Warehouse, spec: Scd2Spec, changes: DataFrame
) -> DataFrame:
    dimension_df = warehouse.dimension(spec).read()
    return lookup_join(
        dimension_df, changes.select(spec.key, MERGE_ACTION_COL), [spec.key]
    ).fillna({MERGE_ACTION_COL: "kept"})
