"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import sort_prefix_hash


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle (``WindowGroupLimit``), so even a hot key
    shuffles only ``limit`` rows per task.
    """
    window = Window.partitionBy(sort_prefix_hash(*keys), *keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ranking_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by ``ranking_cols`` descending, nulls first."""
    return top_per_key(
        df, keys, [F.desc_nulls_first(name) for name in ranking_cols], 1, "_rank"
    ).drop("_rank")
