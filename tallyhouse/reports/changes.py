"""Attribute month-over-month revenue changes to a few slices of the business.

A slice filters on a subset of region, category, segment and payment method. Ranking by change alone would
always favour the largest slices, so they are scored by change^2 / (previous + current revenue): given the
same change, the narrower slice ranks higher. Only slices that moved in the same direction as the unexplained
change are considered. Selection is greedy: each selected slice's sales are removed before the next is chosen,
so the reported changes never overlap and, with the remainder, sum exactly to the monthly change.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents_to_amount
from tallyhouse.functions.times import month_of
from tallyhouse.plans.sales import read_sales, revenue_sum, with_segments
from tallyhouse.schemas import CUSTOMERS
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint, checkpoint_with_metrics

DIMENSIONS = ("region", "category", "segment", "payment_method")
SLICES_PER_MONTH = 3
REMAINDER_LABEL = "everything else"


def explain_revenue_changes(
    sales: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    slices_per_month: int = SLICES_PER_MONTH,
) -> DataFrame:
    """Return up to ``slices_per_month`` slices and a remainder with null rank for each month after the first."""
    cells = _pair_consecutive_months(sales, dimensions)
    month_changes = cells.groupBy("month_start").agg(
        F.sum(_change()).alias("month_cents")
    )
    results = []
    for rank in range(1, slices_per_month + 1):
        best_slices = checkpoint(_select_best_slices(cells, dimensions))
        results.append(
            best_slices.select(
                "month_start",
                F.lit(rank),
                _slice_label(dimensions),
                "best.before",
                "best.after",
            )
        )
        # Safe to broadcast: there is at most one selected slice per calendar month.
        cells = (
            cells.join(F.broadcast(best_slices), "month_start", "left")
            .where(~_is_in_best_slice(dimensions))
            .drop("best")
        )
    remainder = cells.groupBy("month_start").agg(
        F.lit(None), F.lit(REMAINDER_LABEL), F.sum("before"), F.sum("after")
    )
    return (
        reduce(DataFrame.union, [*results, remainder])
        .toDF("month_start", "slice_rank", "slice", "before", "after")
        .join(month_changes, "month_start")
        .select(
            "month_start",
            "slice_rank",
            "slice",
            cents_to_amount("before").alias("prev_month_revenue"),
            cents_to_amount("after").alias("revenue"),
            cents_to_amount(_change()).alias("revenue_change"),
            cents_to_amount("month_cents").alias("month_change"),
            F.try_divide(_change(), "month_cents").alias("share_of_change"),
        )
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the region, category, segment and payment method slices that drive each month's revenue change."""
    sales = read_sales(spark, data_dir, geography=True, products=True, payment=True)
    return explain_revenue_changes(
        with_segments(sales, read_raw(spark, data_dir, CUSTOMERS))
    )


def _pair_consecutive_months(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum revenue by month and dimensions, emitting it as ``after`` in its own month and ``before`` in the next."""
    cells, month_range = checkpoint_with_metrics(
        sales.groupBy(month_of("order_date").alias("month"), *dimensions).agg(
            revenue_sum()
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    month = F.col("month_start")
    month_offset = F.col("shift")
    return (
        cells.withColumn("shift", F.explode(F.lit([0, 1])))
        .select(
            F.add_months("month", month_offset).alias("month_start"),
            *dimensions,
            (F.col("revenue_cents") * month_offset).alias("before"),
            (F.col("revenue_cents") * (1 - month_offset)).alias("after"),
        )
        .where(
            (month > F.lit(month_range["first"]))
            & (month <= F.lit(month_range["last"]))
        )
    )


def _select_best_slices(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Select each month's ``best`` slice. Its ``open`` field is a bitmask of the rolled-up dimensions."""
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    slices = cells.groupingSets(
        [["month_start", *subset] for subset in subsets], "month_start", *dimensions
    ).agg(
        F.grouping_id().alias("open"),
        F.sum("before").alias("before"),
        F.sum("after").alias("after"),
    )
    is_total = F.col("open") == 2 ** len(dimensions) - 1
    score = F.try_divide(F.pow(_change(), 2), F.col("before") + F.col("after")).alias(
        "focus"
    )
    candidate = F.struct(
        score,
        F.bit_count("open").alias("breadth"),
        "open",
        *dimensions,
        "before",
        "after",
    )
    net_change = F.max(F.when(is_total, _change()))
    top_increase, top_decrease = (
        F.max(F.when(~is_total & condition, candidate))
        for condition in (_change() > 0, _change() < 0)
    )
    best = F.when(net_change > 0, top_increase).when(net_change < 0, top_decrease)
    return (
        slices.groupBy("month_start").agg(best.alias("best")).where(F.isnotnull("best"))
    )


def _is_dimension_fixed(name: str, dimensions: Sequence[str]) -> Column:
    return (
        F.getbit("best.open", F.lit(len(dimensions) - 1 - dimensions.index(name))) == 0
    )


def _is_in_best_slice(dimensions: Sequence[str]) -> Column:
    conditions = (
        ~_is_dimension_fixed(name, dimensions)
        | F.col(name).eqNullSafe(F.col("best")[name])
        for name in dimensions
    )
    return reduce(and_, conditions, F.isnotnull("best"))


def _slice_label(dimensions: Sequence[str]) -> Column:
    """Build the selected slice's label, for example ``region=Europe, category=Camping``."""
    values = {
        name: F.coalesce(F.col("best")[name], F.lit("(none)")) for name in dimensions
    }
    terms = (
        F.when(
            _is_dimension_fixed(name, dimensions),
            F.concat(F.lit(f"{name}="), values[name]),
        )
        for name in dimensions
    )
    return F.concat_ws(", ", *terms)


def _change() -> Column:
    return F.col("after") - F.col("before")
