"""Exact money arithmetic on double columns.

Floating-point sums depend on the order of their terms, and a mean that should end in exactly half
a cent can round either way. Totals are therefore accumulated in cents. A double sums integers
exactly up to 2**53 at no extra cost, and a single extreme amount cannot overflow it and fail the
job.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when, zeroifnull

_PARTS_PER_CENT = 1_000_000


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and both infinities, null for null."""
    return F.abs(value) < math.inf


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, rounded half up to cents.

    Whole-cent prices need no rounding. Other prices use decimal arithmetic, so 3 x 1.005 is 3.02.
    A price that overflows the decimal type has no fractional cents left to round.
    """
    cents = rint(unit_price * 100)
    rounded_amount = F.round(quantity * unit_price.try_cast("decimal(27,13)"), 2).cast(
        "double"
    )
    return when(cents / 100 == unit_price, quantity * cents / 100).otherwise(
        coalesce(rounded_amount, quantity * unit_price)
    )


def sum_cents(amount: Column) -> Column:
    """Sum the finite amounts in cents without rounding, returning 0 if there are none.

    Fractional cents, which only come from manual corrections, are summed separately to a millionth
    of a cent, so they are preserved without adding rounding error to the whole cents.
    """
    finite_amount = when(is_finite(amount), amount)
    cents = rint(finite_amount * 100)
    microcents = rint((finite_amount - cents / 100) * 100 * _PARTS_PER_CENT)
    return coalesce(F.sum(cents) + F.sum(microcents) / _PARTS_PER_CENT, lit(0.0))


def sum_exact_cents(amount: Column) -> Column:
    """Sum amounts in whole cents as a decimal, returning 0 if there are none.

    Use this when amounts are later subtracted from the total, since a double cannot recover the
    precision lost to a very large amount. Amounts of 10**26 or more are skipped as non-finite.
    """
    return zeroifnull(F.sum(rint(amount * 100).try_cast("decimal(28,0)")))


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units, rounding half cents away from zero."""
    return F.round(cents).cast("double") / 100
