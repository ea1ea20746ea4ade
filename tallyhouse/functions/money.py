"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on row order. All arithmetic is therefore done in
whole cents, which is exact and much cheaper than decimals, and converted back for output.
Reports hold cents in doubles. Their sums are exact up to 2^53, the limit of cent precision, and beyond
that they round instead of overflowing, so a single outlier order cannot fail a report. Stored tables use
high-precision decimals, which are exact up to ``MAX_AMOUNT``.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, to_column, integer_divide

# Cost of goods sold, as a percentage of the list price.
COST_PERCENT = 40

# Amounts of this magnitude or more are excluded from stored totals. The ``dq_amount_ranges`` audit flags their orders.
MAX_AMOUNT = 1e20

# Below this limit, amounts and costs in hundredths of a cent fit in a long, and doubles retain cent precision.
MAX_LONG_AMOUNT = 1e13

_WIDE_INTEGER = "decimal(32,0)"
_WIDE_AMOUNT = "decimal(22,2)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with at most two decimal places to whole cents."""
    return F.rint(to_column(amount) * 100)


def to_decimal_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to decimal cents so that sums cannot overflow; null if it reaches ``MAX_AMOUNT``."""
    decimal_cents = to_column(amount).try_cast(_WIDE_AMOUNT) * 100
    return F.when(F.abs(amount) < MAX_LONG_AMOUNT, _to_long_cents(amount)).otherwise(
        decimal_cents.cast("decimal(22,0)")
    )


def cents_to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to an amount, as the nearest double."""
    return (to_column(cents) / 100).cast("double")


def margin_cents(
    revenue: ColumnOrName,
    quantity: ColumnOrName,
    price: ColumnOrName,
    cost_percent: int = COST_PERCENT,
) -> Column:
    """Return revenue minus cost of goods in cents, rounded half away from zero; null if the price is null."""
    long_margin = _long_margin_cents(
        to_column(revenue), to_column(quantity), to_column(price), cost_percent
    )
    return F.coalesce(
        long_margin,
        F.rint(
            to_cents(revenue) - to_column(price) * to_column(quantity) * cost_percent
        ),
    )


def margin(
    revenue: ColumnOrName,
    quantity: ColumnOrName,
    price: ColumnOrName,
    cost_percent: int = COST_PERCENT,
) -> Column:
    """Return the margin amount, using decimals for large values; null if revenue or price reaches ``MAX_AMOUNT``."""
    revenue = to_column(revenue)
    quantity = to_column(quantity)
    price = to_column(price)
    cost = price.try_cast(_WIDE_AMOUNT) * quantity * F.lit(Decimal(cost_percent) / 100)
    fallback_margin = F.round(revenue.try_cast(_WIDE_AMOUNT) - cost, 2).cast("double")
    return F.coalesce(
        cents_to_amount(_long_margin_cents(revenue, quantity, price, cost_percent)),
        fallback_margin,
    )


def average_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the average amount, rounded half away from zero to the cent; null if ``count`` is 0."""
    return cents_to_amount(_divide_half_up(to_column(total_cents), to_column(count)))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two integers as a percentage with two decimal places; null if ``denominator`` is 0."""
    return cents_to_amount(
        _divide_half_up(to_column(numerator), to_column(denominator), times=10_000)
    )


def _to_long_cents(amount: ColumnOrName) -> Column:
    return to_cents(amount).try_cast("bigint")


def _long_margin_cents(
    revenue: Column, quantity: Column, price: Column, cost_percent: int
) -> Column:
    """Compute the margin in cents using long arithmetic; null if revenue or cost reaches ``MAX_LONG_AMOUNT``."""
    fits_in_long = (F.abs(revenue) < MAX_LONG_AMOUNT) & (
        F.abs(price) * (F.abs(quantity * 1.0) + 1) < MAX_LONG_AMOUNT
    )
    cent_hundredths = (
        _to_long_cents(revenue) * 100 - _to_long_cents(price) * quantity * cost_percent
    )
    return F.when(
        fits_in_long,
        integer_divide(
            cent_hundredths + F.when(cent_hundredths < 0, -50).otherwise(50), 100
        ),
    )


def _divide_half_up(dividend: Column, divisor: Column, times: int = 1) -> Column:
    """Compute ``dividend * times / divisor``, rounded half away from zero.

    Exact when the values fit in high-precision decimals; otherwise falls back to double precision.
    """
    approx_quotient = F.rint(
        F.try_divide(dividend.cast("double"), divisor.cast("double")) * times
    )
    doubled_dividend = (dividend.try_cast(_WIDE_INTEGER) * times).try_cast(
        _WIDE_INTEGER
    ) * 2
    divisor = F.when(divisor != 0, divisor.try_cast(_WIDE_INTEGER))
    numerator = doubled_dividend + F.abs(divisor) * F.when(
        doubled_dividend < 0, -1
    ).otherwise(1)
    return F.coalesce(
        ((numerator - numerator % (divisor * 2)) / (divisor * 2)).cast("double"),
        approx_quotient,
    )
