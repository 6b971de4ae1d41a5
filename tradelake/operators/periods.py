"""Period selection over report tables: latest month and last N months present."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.schema import PERIOD


def present_periods(*tables: DataFrame) -> DataFrame:
    """Distinct periods present in any of the tables (union, then distinct)."""
    months = None
    for t in tables:
        m = t.select(PERIOD)
        months = m if months is None else months.unionByName(m)
    return months.where(F.col(PERIOD).isNotNull()).distinct()


def latest_period(*tables: DataFrame) -> DataFrame:
    """One row holding the greatest period present (NULL when all are empty)."""
    return present_periods(*tables).agg(F.max(PERIOD).alias(PERIOD))


def last_n_periods(table: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` greatest distinct periods present, position 1 being the latest.

    Not a calendar window: months without rows are skipped, and fewer than
    ``n`` periods returns them all. At most ``n`` rows, so callers may
    broadcast the result.
    """
    top = present_periods(table).orderBy(F.desc(PERIOD)).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(PERIOD))).cast("int").alias("position"), PERIOD
    )


def rows_of_periods(table: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows of ``table`` whose period is among ``periods`` (a small, bounded set)."""
    return table.join(F.broadcast(periods.select(PERIOD)), PERIOD, "left_semi")
