"""Reporting periods: file-name parsing and period arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names and their two-digit numbers; September has two spellings.
MONTH_NUMBERS: dict[str, str] = {
    "enero": "01",
    "febrero": "02",
    "marzo": "03",
    "abril": "04",
    "mayo": "05",
    "junio": "06",
    "julio": "07",
    "agosto": "08",
    "septiembre": "09",
    "setiembre": "09",
    "octubre": "10",
    "noviembre": "11",
    "diciembre": "12",
}

# Whole file name: digits, "_Exportaciones_", a four-digit year, "_", a month
# word (ASCII letters, accented vowels, N with tilde) and a .xlsx or .csv suffix.
FILE_NAME_PATTERN = r"(?i)^[0-9]+_Exportaciones_([0-9]{4})_([A-Za-zÁÉÍÓÚáéíóúÑñ]+)\.(xlsx|csv)$"

REJECT_PATTERN = "pattern"
REJECT_UNKNOWN_MONTH = "unknown_month"


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def file_period(name: Column) -> Column:
    """Struct (year, month, yyyymm, friendly_label, reject_reason) of a file name.

    reject_reason is 'pattern' when the name does not have the expected shape
    and 'unknown_month' when the month word is not a Spanish month name; the
    four period fields are NULL for a rejected name.
    """
    matches = name.rlike(FILE_NAME_PATTERN)
    year = F.regexp_extract(name, FILE_NAME_PATTERN, 1)
    word = F.lower(F.regexp_extract(name, FILE_NAME_PATTERN, 2))
    month = F.try_element_at(_month_map(), word)
    reason = (
        F.when(~matches | name.isNull(), F.lit(REJECT_PATTERN))
        .when(month.isNull(), F.lit(REJECT_UNKNOWN_MONTH))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, year).alias("year"),
        F.when(ok, month).alias("month"),
        F.when(ok, F.concat(year, month)).alias("yyyymm"),
        F.when(ok, F.concat(year, F.lit("-"), month)).alias("friendly_label"),
        reason.alias("reject_reason"),
    )


def period_index(yyyymm: Column) -> Column:
    """Months since year 0 of a yyyymm period: year * 12 + month."""
    return F.substring(yyyymm, 1, 4).cast("int") * 12 + F.substring(yyyymm, 5, 2).cast("int")


def period_parts(yyyymm: Column) -> tuple[Column, Column]:
    """Integer year and month of a yyyymm period."""
    return F.substring(yyyymm, 1, 4).cast("int"), F.substring(yyyymm, 5, 2).cast("int")


def normalise_period(value: Column) -> Column:
    """A period key as text: trimmed, trailing '.0' removed; NULL stays NULL."""
    return F.regexp_replace(F.trim(value.cast("string")), r"[.]0+$", "")
