"""Text keys and labels: header names, exporter ids and exporter names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Text that reads as a finite decimal number, exponent allowed.
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Number text written with an exponent.
_EXPONENT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+$"

ID_LABEL_MISSING = "sin_nit"
NAME_LABEL_MISSING = "sin_nombre"


def strip_edges(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def normalise_header(header: Column) -> Column:
    """Header cell to column name: outer white space removed, lower case.

    Inner spaces, underscores and accents are kept as written.
    """
    return F.lower(strip_edges(header))


def _integer_text(text: Column) -> Column:
    """The integer that number text stands for, with all digits as written; NULL for other numbers.

    The decimal point is moved within the text, so ids of any length keep every
    digit. Numbers beyond a double's range are NULL.
    """
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"[.]([0-9]*)", 1)
    exponent = F.coalesce(F.regexp_extract(text, r"[eE](.*)$", 1).try_cast("long"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), r"0+$", "")
    point = F.length(whole) + F.greatest(F.least(exponent, F.lit(1_000_000)), F.lit(-1_000_000))
    fits = point.between(F.length(digits), F.length(text) + 309)
    padded = F.regexp_replace(F.rpad(digits, F.when(fits, point).otherwise(0).cast("int"), F.lit("0")), r"^0+", "")
    return F.when(digits == "", F.lit("0")).when(fits, F.concat(F.when(text.startswith("-"), "-").otherwise(""), padded))


def _shortest_decimal(value: Column) -> Column:
    """Plain decimal text of a double, trailing zeros dropped ('12.5')."""
    fixed = value.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"[.]$", "")
    return F.when(fixed.cast("double") == value, trimmed).otherwise(value.cast("string"))


def exporter_id_label(raw_id: Column) -> Column:
    """Display label of an exporter id.

    NULL gives 'sin_nit'. Text reading as a finite number prints integral
    values as an integer ('900123456.0', '9.00123456E8' -> '900123456') and
    other values as their shortest decimal text; any other text is unchanged.
    """
    stripped = strip_edges(raw_id)
    value = F.when(stripped.rlike(_NUMBER_TEXT), stripped.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    integer = F.when(finite, _integer_text(stripped))
    return (
        F.when(raw_id.isNull(), F.lit(ID_LABEL_MISSING))
        .when(integer.isNotNull(), integer)
        .when(finite, _shortest_decimal(value))
        .otherwise(raw_id)
    )


def exporter_id_key(raw_id: Column) -> Column:
    """Matching key of an exporter id: trimmed, trailing '.0' removed, an
    integral exponent written as an integer; NULL when missing or blank."""
    trimmed = F.trim(raw_id)
    integral_exponent = F.when(trimmed.rlike(_EXPONENT_TEXT), _integer_text(trimmed))
    keyed = F.coalesce(integral_exponent, F.regexp_replace(trimmed, r"[.]0$", ""))
    return F.when(F.coalesce(trimmed, F.lit("")) != F.lit(""), keyed)


def _plain_text(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).upper().split()) or None


def _name_key_text(name: str | None) -> str | None:
    return None if name is None else _plain_text(name.replace(".", ""))


def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(_name_key_text, na_action="ignore")


def _plain_texts(texts: pd.Series) -> pd.Series:
    return texts.map(_plain_text, na_action="ignore")


def plain_text_key(text: Column) -> Column:
    """Matching key of a text: Unicode NFC, upper case, white-space runs collapsed, trimmed; NULL when nothing is left.

    Runs in Python like :func:`exporter_name_key`, so apply it to grouped rows.
    """
    return pandas_udf(_plain_texts, "string")(text)


def exporter_name_key(name: Column) -> Column:
    """Matching key of an exporter name: Unicode NFC, upper case, dots removed,
    white-space runs collapsed, trimmed; NULL when nothing is left.

    Spark has no Unicode normalisation expression, so this one runs as an
    Arrow-batched pandas UDF; callers apply it to distinct names, not to
    every line.
    """
    return pandas_udf(_name_keys, "string")(name)


def company_label(name: Column) -> Column:
    """Display label of an exporter: its name, or 'sin_nombre' when NULL."""
    return F.coalesce(name, F.lit(NAME_LABEL_MISSING))
