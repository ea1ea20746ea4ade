"""Fixed-size, mergeable sketches for approximate distinct counts and frequent items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, to_column

# 2^15 registers: a standard error of 0.6% in at most 32 KB.
_REGISTER_BITS = 15

# With this many counters, counts are overestimated by at most 0.035% of the total and never underestimated.
_MAX_ITEMS_TRACKED = 10_000

_MERGE_BUCKETS = 512


def merge_bucket() -> Column:
    """Return a pre-aggregation key for whole-table sketches, to avoid merging all partial sketches in one task."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first to support any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(to_column(col).isNotNull(), F.xxhash64(col)), _REGISTER_BITS
    )


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count; 0 for empty input."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def frequency_sketch(col: ColumnOrName) -> Column:
    """Aggregate values into a frequent-items (approximate top-k) sketch."""
    return F.call_function(
        "approx_top_k_accumulate", to_column(col), F.lit(_MAX_ITEMS_TRACKED)
    )


def frequent_items(sketch: ColumnOrName) -> Column:
    """Merge frequency sketches and return an array of each frequent ``item`` with its estimated ``count``."""
    merged = F.call_function(
        "approx_top_k_combine", to_column(sketch), F.lit(_MAX_ITEMS_TRACKED)
    )
    return F.call_function("approx_top_k_estimate", merged, F.lit(_MAX_ITEMS_TRACKED))
