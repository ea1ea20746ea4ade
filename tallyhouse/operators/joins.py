"""Null-safe equi-joins."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left join a lookup table using null-safe key equality. Each row must match at most one lookup row.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed shuffle
    partitions. It can split them only when both sides are shuffled for this join alone. Comparing with
    ``<=>`` ensures that, because such a join doesn't share partitioning with an adjacent aggregate or window.
    """
    lookup_df, keys_match, renamed_keys = _prepare_join(lookup_df, keys)
    return df.join(
        lookup_df, keys_match if condition is None else keys_match & condition, "left"
    ).drop(*renamed_keys)


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose join key has no match in ``right_df``."""
    right_df, keys_match, _ = _prepare_join(right_df.select(*keys), keys)
    return left_df.join(right_df, keys_match, "left_anti")


def _prepare_join(
    right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column, list[str]]:
    key_aliases = {key: f"_matched_{key}" for key in keys}
    keys_match = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return (
        right_df.withColumnsRenamed(key_aliases),
        keys_match,
        list(key_aliases.values()),
    )
