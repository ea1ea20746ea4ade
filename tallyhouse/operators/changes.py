"""Change data capture for tables with unique keys. Each change is an upsert or a row flagged as deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join

DELETED_COL = "_deleted"


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn ``old_df`` into ``new_df``."""
    row = F.struct(*old_df.columns)
    combined_df = old_df.select(*keys, row.alias("old")).unionByName(
        new_df.select(*keys, row.alias("new")), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias(DELETED_COL)
        )
        .select("row.*", DELETED_COL)
    )


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``df``. ``changes`` must contain at most one upsert per key."""
    return anti_join(df, changes, keys).unionByName(
        changes.where(~F.col(DELETED_COL)).select(df.columns)
    )
