"""Maintain the SCD Type 2 customer dimension from changes that may arrive out of order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.transform import overwrite_dimension
from tallyhouse.operators.changes import compute_changes
from tallyhouse.operators.history import (
    build_scd2_versions,
    assign_missing_surrogate_keys,
    with_existing_surrogate_keys,
)
from tallyhouse.plans.dimensions import CUSTOMER_SCD2_SPEC
from tallyhouse.plans.staging import clean_customers
from tallyhouse.schemas import CUSTOMERS, LOADED_AT_COL
from tallyhouse.sources.parquet import stream_raw
from tallyhouse.storage.scratch import checkpoint
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream

# The stream writes to a separate table so it can run while ``dim_customers`` is being rebuilt.
LIVE_CUSTOMER_SCD2_SPEC = replace(CUSTOMER_SCD2_SPEC, name="live_dim_customers")


def start_customer_history(
    raw_customers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Rebuild SCD2 history for the customers in each micro-batch and merge the changes into ``live_dim_customers``.

    A late-arriving row can turn an apparently unchanged reload into a real change, so every cleaned row is stored
    in addition to the SCD2 versions. Both tables are bucketed by customer, and each batch reads and rewrites only
    the affected buckets. Versions that remain after the rebuild keep their surrogate keys.
    """
    spec = LIVE_CUSTOMER_SCD2_SPEC
    dim_table = warehouse.dimension(LIVE_CUSTOMER_SCD2_SPEC)
    observations = clean_customers(raw_customers).select(
        spec.id, LOADED_AT_COL, *spec.tracked
    )
    observations_table = warehouse.state_table(
        "customer_observations", [spec.id, LOADED_AT_COL]
    )

    def build_versions(df: DataFrame) -> DataFrame:
        return build_scd2_versions(df, spec.id, LOADED_AT_COL, spec.tracked)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        incoming_df = checkpoint(batch_df.distinct())
        observations_table.merge(incoming_df)
        if not dim_table.exists():
            overwrite_dimension(
                warehouse, spec, build_versions(observations_table.read())
            )
            return
        existing_df = checkpoint(dim_table.matching(incoming_df))
        rebuilt_df = build_versions(
            checkpoint(observations_table.matching(incoming_df))
        )
        keyed_df = assign_missing_surrogate_keys(
            with_existing_surrogate_keys(rebuilt_df, existing_df, spec),
            spec,
            dim_table.version().last_serial,
        )
        dim_table.merge(compute_changes(existing_df, keyed_df, dim_table.keys))

    return start_stream(observations, warehouse, "customer_history", write_batch, every)


def stream_scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the customer stream, ordering versions by load time rather than arrival."""
    warehouse = Warehouse.temporary(spark)
    start_customer_history(
        stream_raw(spark, data_dir, CUSTOMERS), warehouse
    ).awaitTermination()
    return warehouse.dimension(LIVE_CUSTOMER_SCD2_SPEC).read()
