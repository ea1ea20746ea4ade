"""Compute multiple aggregates of a table in one pass and unpivot them into rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_summary_rows(
    df: DataFrame, columns: Sequence[str], row_specs: Iterable[Sequence]
) -> DataFrame:
    """Return one row per spec, even if ``df`` is empty. Each value in a spec is a literal or an aggregate."""
    row_specs = list(row_specs)
    exprs = (F.lit(value) for row_spec in row_specs for value in row_spec)
    return df.select(F.stack(F.lit(len(row_specs)), *exprs).alias(*columns))
