"""Skew-tolerant window functions.

A plain window sorts all rows of a key in one task, which fails when a guest account or a crawler holds a
large share of the table, or when the window is unpartitioned. ``OrderedRows`` splits such keys into
contiguous slices, runs the window within each slice, and propagates one summary row per slice across the
boundaries. Sampling only chooses the boundaries; all rows are processed and the result doesn't depend on
where the boundaries fall.

    ordered = OrderedRows.of(events, ["session_id"], ["event_ts", "event_id"])
    ordered.add(came_from=lag("page_url"), step=running_sum(F.lit(1))).rows
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, to_column
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_with_metrics,
)

# A key is hot if its row count exceeds both this setting and that of the average shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Slice size grows to keep the slice count within this limit, which bounds the sample and both broadcasts.
MAX_SLICES = 100_000

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 20
_HOT = "_hot"
_SLICE = "_slice"
_TIE = "_tie"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return _make_offset_function(value, F.lag, F.max_by)


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return _make_offset_function(value, F.lead, F.min_by)


def last_non_null(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    value = to_column(value)
    return SlicedWindowFunction(
        within_slice=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        slice_summary=lambda sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        across_slices=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.coalesce,
    )


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        slice_summary=lambda sort_key: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within each key. Chained steps share one shuffle and one sort."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[str]
    _is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        skewed: bool = True,
    ) -> "OrderedRows":
        """Checkpoint ``df`` and split its hot keys into slices. If ``keys`` is empty, the ordering is global.

        Pass ``skewed=False`` when ``has_hot_key`` has found no skew, to skip the checkpoint and use plain
        windows.
        """
        if not skewed:
            return cls(df, list(keys), list(order_by))
        if not keys:
            df = df.withColumn(_WHOLE_TABLE, F.lit(True))
            keys = [_WHOLE_TABLE]
        # Add an arbitrary tiebreaker, made stable by the checkpoint, so that even duplicate rows can be split.
        keys, order_by = list(keys), [*order_by, _TIE]
        df, row_count = checkpoint_and_count(
            df.withColumn(_TIE, F.monotonically_increasing_id())
        )
        hot_key_threshold = _get_hot_key_threshold(df.sparkSession, row_count)
        if row_count > hot_key_threshold:
            bounds_df, max_bounds = _compute_slice_boundaries(
                df, keys, order_by, hot_key_threshold
            )
            if max_bounds:
                return cls(
                    _assign_slices(df, keys, order_by, bounds_df, max_bounds),
                    keys,
                    order_by,
                    True,
                )
        return cls(df, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_HOT, _SLICE, _TIE, _WHOLE_TABLE)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows. Subsequent steps see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **functions: SlicedWindowFunction) -> "OrderedRows":
        """Add one column per window function, named after its keyword argument."""
        df, partition_cols, carried = (
            self._rows,
            self._keys,
            dict.fromkeys(functions, F.lit(None)),
        )
        if self._is_sliced:
            df = lookup_join(
                df, F.broadcast(self._carried(functions)), [*self._keys, _SLICE]
            )
            partition_cols, carried = [*partition_cols, _HOT, _SLICE], {
                name: F.col("_carried")[name] for name in functions
            }
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        new_cols = {
            name: f.combine(f.within_slice(window), carried[name])
            for name, f in functions.items()
        }
        return replace(self, _rows=df.withColumns(new_cols).drop("_carried"))

    def _carried(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values carried into each slice of a hot key from that key's other slices."""
        sort_key = F.struct(*self._order)
        summary = F.struct(
            *(f.slice_summary(sort_key).alias(name) for name, f in functions.items())
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carried = (
            f.across_slices(F.col("_summary")[name], window).alias(name)
            for name, f in functions.items()
        )
        return checkpoint(
            self._rows.where(_HOT)
            .groupBy(*self._keys, _SLICE)
            .agg(summary.alias("_summary"))
            .select(*self._keys, _SLICE, F.struct(*carried).alias("_carried"))
        )


def has_hot_key(keys: Sequence[str], *dfs: DataFrame) -> bool:
    """Check whether shuffling by non-null keys would make a partition exceed the mean by the hot key threshold.

    This scans only the key columns and collects one count per partition, so it is cheap on stored tables.
    """
    keys_df = reduce(DataFrame.union, (df.select(*keys) for df in dfs)).dropna()
    num_tasks = _get_task_count(keys_df.sparkSession)
    sizes = [
        count
        for _, count in keys_df.groupBy(F.pmod(F.hash(*keys), F.lit(num_tasks)))
        .count()
        .collect()
    ]
    return max(sizes, default=0) - sum(sizes) / num_tasks > _get_hot_key_threshold(
        keys_df.sparkSession, sum(sizes)
    )


def _get_task_count(spark: SparkSession) -> int:
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES // _SLICES_PER_TASK,
    )


def _get_hot_key_threshold(spark: SparkSession, row_count: int) -> int:
    return max(
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))),
        math.ceil(row_count / _get_task_count(spark)),
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: list[str], order_by: list[str], hot_key_threshold: int
) -> tuple[DataFrame, int | None]:
    """Return each hot key's sorted slice boundaries, and the maximum number of boundaries for any key."""
    slice_size = math.ceil(hot_key_threshold / _SLICES_PER_TASK)
    stride = min(_SAMPLES_PER_SLICE, slice_size)
    sample_df = df.select(*keys, F.struct(*order_by).alias("_position")).sample(
        stride / slice_size, seed=0
    )
    bounds_df, metrics = checkpoint_with_metrics(
        sample_df.withColumn(
            "_nth", F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        )
        .where(F.col("_nth") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        .where(F.size("_cuts") >= _SLICES_PER_TASK),
        most=F.max(F.size("_cuts")),
    )
    return bounds_df, metrics["most"]


def _assign_slices(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    bounds_df: DataFrame,
    max_bounds: int,
) -> DataFrame:
    """Assign slice indexes by binary search, counting boundaries at or before each row. Other keys get slice 0."""
    df = lookup_join(df, F.broadcast(bounds_df), keys).withColumns(
        {_HOT: F.isnotnull("_cuts"), _SLICE: F.lit(0)}
    )
    for step in (2**power for power in reversed(range(max_bounds.bit_length()))):
        reached_boundary = F.get("_cuts", F.col(_SLICE) + (step - 1)) <= F.struct(
            *order_by
        )
        df = df.withColumn(
            _SLICE, F.col(_SLICE) + F.when(reached_boundary, step).otherwise(0)
        )
    return df.drop("_cuts")


def _make_offset_function(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row in the slice.
    wrapped = F.struct(to_column(value).alias("value"))
    return SlicedWindowFunction(
        within_slice=lambda window: offset_fn(wrapped).over(window),
        slice_summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across_slices=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
