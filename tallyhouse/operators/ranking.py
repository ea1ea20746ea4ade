"""Exact ranks, medians and surrogate keys, computed without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import OrderedRows, running_sum

_NUM_KEY_BUCKETS = 65_536


def with_sequential_keys(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows in ascending order from ``after + 1``, without gaps."""
    numbered_df = (
        OrderedRows.of(df, [], order_by).add(**{output_col: running_sum(F.lit(1))}).rows
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + after)


def with_unique_keys(
    df: DataFrame, unique_cols: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign unique keys greater than ``after`` in one pass. Rows must be unique on ``unique_cols``.

    Rows are hashed into buckets, and bucket *i* of *n* assigns the keys *i*, *i + n*, *i + 2n* and so on.
    Unlike a hash, the keys cannot collide, and unlike ``monotonically_increasing_id``, they don't depend on
    partitioning or retries. They are not contiguous.
    """
    bucket = F.pmod(F.xxhash64(*unique_cols), F.lit(_NUM_KEY_BUCKETS))
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_cols))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        output_col, index_in_bucket * _NUM_KEY_BUCKETS + bucket + (after + 1)
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and distinct value, count rows with that value (``count``) and with lower ones (``below``)."""
    counts = OrderedRows.of(
        df.groupBy(*group_cols, value_col).count(), group_cols, [value_col]
    )
    return counts.add(below=running_sum("count")).rows.withColumn(
        "below", F.col("below") - F.col("count")
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median. Avoids Spark's ``median``, which holds a group's values in one task's memory."""
    counts_df = cumulative_value_counts(
        df.where(F.col(value_col).isNotNull()), group_cols, value_col
    )
    sizes_df = counts_df.groupBy(*group_cols).agg(F.sum("count").alias("_size"))
    below = F.col("below")
    middle_df = lookup_join(counts_df, sizes_df, group_cols).where(
        F.col("_size").between(2 * below, 2 * (below + F.col("count")))
    )
    return middle_df.groupBy(*group_cols).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )
