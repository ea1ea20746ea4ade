"""Column expressions that use only Spark's built-in functions, so evaluation stays in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))


def sort_prefix_hash(*keys: ColumnOrName) -> Column:
    """Hash string keys into a leading sort key, for sorts that only need to group equal keys.

    Ids often share their first bytes, which are all that Spark's sort can compare without fetching the rows.
    """
    return F.xxhash64(*keys)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))
