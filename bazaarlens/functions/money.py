"""Exact money arithmetic.

Amounts are stored and reported as doubles, but summed as integer cents. Integer sums do not
depend on row order or partitioning, and they aggregate much faster than high-precision decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rint, try_divide

from bazaarlens.functions import as_column

CENTS_DECIMAL_TYPE = "decimal(38,0)"


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, or null if it is not finite or overflows a bigint."""
    return rint(as_column(amount) * 100).try_cast("bigint")


def to_amount(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double amount."""
    return as_column(cents).cast("double") / 100


def multiply_cents(cents: Column | str, multiplier: Column | str) -> Column:
    """Multiply ``cents`` as a decimal, so a product of two very large groups does not overflow."""
    return as_column(cents).cast(CENTS_DECIMAL_TYPE) * as_column(multiplier)


def sum_cents(amount: Column | str) -> Column:
    """Return the group total in cents, or null if there are no values."""
    return F.sum(to_cents(amount))


def sum_amount(amount: Column | str) -> Column:
    """Return the group's total amount, exact to the cent, or null if there are no values."""
    return to_amount(sum_cents(amount))


def mean_amount(amount: Column | str) -> Column:
    """Return the group's unrounded mean amount, computed from the exact total."""
    return try_divide(sum_cents(amount), count(amount) * 100)
