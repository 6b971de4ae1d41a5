"""Strict and lenient readings of amount text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number once commas are dropped: optional outer white
# space around either a plain decimal (optional sign, digits with at most one
# point, optional exponent) or NaN/Infinity in any case, optionally signed.
_READABLE_NUMBER = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|infinity))\s*$"

# A lenient amount token: optional sign, digits, optional point, at least one digit.
LENIENT_TOKEN = r"[-+]?[0-9]*[.]?[0-9]+"


def strict_number(text: Column) -> Column:
    """Grouped-number reading: drop every comma, then read the rest as a double.

    Only a plain decimal number (with optional exponent) or NaN/Infinity is
    accepted, with surrounding white space ignored; anything else is NULL.
    One pattern guard keeps the result independent of the engine's cast
    quirks (suffixes such as ``5d``, ``inf``, digit separators); the cast
    itself trims the outer white space.
    """
    cleaned = F.replace(text, F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(_READABLE_NUMBER), cleaned.try_cast("double"))


def lenient_tokens(text: Column) -> Column:
    """All number tokens of the text after commas become points; empty for NULL."""
    dotted = F.replace(text, F.lit(","), F.lit("."))
    tokens = F.regexp_extract_all(dotted, F.lit(LENIENT_TOKEN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def lenient_amount(tokens: Column) -> Column:
    """Left-to-right double sum of the tokens; 0.0 when there are none."""
    return F.aggregate(tokens, F.lit(0.0), lambda acc, t: acc + t.cast("double"))


def _grouped_number(thousands: str, decimal: str) -> str:
    """Pattern of a number whose thousands are written in groups of three or not marked at all."""
    return rf"^[+-]?([0-9]+|[0-9]{{1,3}}([{thousands}][0-9]{{3}})+)([{decimal}][0-9]+)?([eE][+-]?[0-9]+)?$"


def corrected_amount(text: Column) -> Column:
    """One reading for amounts in either notation: ``12,345.67`` and ``1.234,56``, with or without ``USD`` before them.

    A text that fits both is read with the comma between thousands. Text that
    fits neither, such as two numbers in one cell, has no amount.
    """
    bare = F.regexp_replace(F.regexp_replace(text, r"^\s*(USD)?\s*", ""), r"\s+$", "")
    point = F.replace(bare, F.lit(","), F.lit(""))
    comma = F.replace(F.replace(bare, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(bare.rlike(_grouped_number(",", ".")), point.try_cast("double")).when(
        bare.rlike(_grouped_number(".", ",")), comma.try_cast("double")
    )


def is_finite(value: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
