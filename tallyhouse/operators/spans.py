"""Time-based operators: tumbling window aggregation, sessionization and interval joins.

A span summarises a key's rows in one tumbling window, using partial aggregation before the shuffle.
The cost of processing spans scales with the time range covered, not with the row count of the hottest key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    EPOCH,
    timestamp_ntz_literal,
    period_start,
    seconds_between,
)
from tallyhouse.operators.ordered import OrderedRows, last_non_null

PERIOD = "period"
START = "span_start"
END = "span_end"


def aggregate_time_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    *aggs: Column
) -> DataFrame:
    """Aggregate by key and tumbling window of ``duration``, returning the first and last timestamps and ``aggs``."""
    return (
        df.withColumn(PERIOD, period_start(time_col, duration))
        .groupBy(*keys, PERIOD)
        .agg(F.min(time_col).alias(START), F.max(time_col).alias(END), *aggs)
    )


def sessionize_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: timedelta, output_col: str
) -> DataFrame:
    """Group each key's spans into sessions numbered from 1. A gap longer than ``max_gap`` starts a new session."""
    window = Window.partitionBy(*keys).orderBy(START, END)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.when(
        F.col(START) <= max_previous_end + F.lit(max_gap), 0
    ).otherwise(1)
    return spans_df.withColumn(output_col, is_session_start).withColumn(
        output_col, F.sum(output_col).over(window)
    )


def not_followed_within(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_delay: timedelta,
    skewed: bool = True,
) -> DataFrame:
    """Return rows with no same-key row in ``other_df`` at the same time or up to ``max_delay`` later.

    Both inputs are unioned and sorted newest first per key, so each row is compared only with the next
    ``other_df`` row in time.
    """
    other_times_df = other_df.where(F.isnotnull(time_col)).select(
        *keys, F.col(time_col).alias("_other_time")
    )
    timeline_df = df.unionByName(other_times_df, allowMissingColumns=True).withColumns(
        {
            "_age": timestamp_ntz_literal(EPOCH) - F.coalesce(time_col, "_other_time"),
            "_is_row": F.isnull("_other_time"),
        }
    )
    filled_df = (
        OrderedRows.of(timeline_df, keys, ["_age", "_is_row"], skewed)
        .add(_next=last_non_null("_other_time"))
        .rows
    )
    is_unmatched = F.isnull("_next") | (
        F.col("_next") - F.col(time_col) > F.lit(max_delay)
    )
    return filled_df.where(F.col("_is_row") & is_unmatched).select(*df.columns)


def join_within_interval(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: timedelta,
    num_salts: int = 1,
) -> DataFrame:
    """Join batch or streaming DataFrames on equal, non-null keys with ``time_cols`` at most ``tolerance`` apart.

    Rows are grouped into time bins of that width, and only the same or adjacent bins are compared. Left rows
    are salted into ``num_salts`` buckets per bin. Each right row is replicated to every salt of three bins,
    so the right side should be the smaller one.
    """

    def time_bin(time_col: str) -> Column:
        return F.floor(
            seconds_between(timestamp_ntz_literal(EPOCH), time_col)
            / (tolerance // timedelta(seconds=1))
        ).cast("bigint")

    left_time_col, right_time_col = time_cols
    left_df = left_df.withColumn(
        "_slot",
        time_bin(left_time_col) * num_salts + F.pmod(F.xxhash64("*"), num_salts),
    )
    first_slot = (time_bin(right_time_col) - 1) * num_salts
    right_df = right_df.withColumn(
        "_slot", F.explode(F.sequence(first_slot, first_slot + (3 * num_salts - 1)))
    )
    candidates_df = left_df.join(right_df, [*keys, "_slot"]).drop("_slot")
    return candidates_df.where(
        F.abs(F.col(left_time_col) - F.col(right_time_col)) <= F.lit(tolerance)
    )
