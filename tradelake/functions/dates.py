"""Declaration date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT = r"^[0-9]{8}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def declaration_date(text: Column) -> Column:
    """Exactly eight digits read as yyyyMMdd, otherwise yyyy-MM-dd; NULL for
    anything else or for a day that does not exist in the calendar."""
    return (
        F.when(text.rlike(_COMPACT), F.try_to_date(text, "yyyyMMdd"))
        .when(text.rlike(_ISO), F.try_to_date(text, "yyyy-MM-dd"))
    )


def month_index_of_date(day: Column) -> Column:
    """Months since year 0 of a date: year * 12 + month."""
    return F.year(day) * 12 + F.month(day)
