"""Exact money arithmetic.

Amounts are doubles in silver. Report sums round each value to four decimal
places and add them as decimals, so a total never depends on row order or
partitioning; NaN and infinities drop out as NULL. Results return as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"


def money(value: Column) -> Column:
    """The value rounded to four places as a decimal; NULL for NaN, infinity or overflow."""
    return value.try_cast(MONEY_TYPE)


def money_sum(value: Column) -> Column:
    """Exact decimal sum of the rounded values (NULL when the group has none)."""
    return F.sum(money(value))


def as_amount(total: Column) -> Column:
    """A decimal total as the double reported in tables."""
    return total.cast("double")


def money_total(value: Column) -> Column:
    """``money_sum`` returned as double."""
    return as_amount(money_sum(value))
