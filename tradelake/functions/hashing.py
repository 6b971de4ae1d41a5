"""Content hashes of lines and files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.schema import PERIOD, RAW_COLUMNS


def _encoded(value: Column) -> Column:
    """'<length>:<value>' with the length in characters, or '-' for NULL."""
    return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def content_hash(columns: Iterable[str]) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed values joined by '||'.

    The length prefix keeps NULL, empty text and shifted values apart, which
    a plain separator join does not.
    """
    return F.sha2(F.concat_ws("||", *[_encoded(F.col(c)) for c in columns]), 256)


def row_hash() -> Column:
    """Stable hash of a silver line: raw columns in name order, then the period."""
    return content_hash([*sorted(RAW_COLUMNS), PERIOD])


def line_content_hash() -> Column:
    """Hash of the raw columns only, to compare deliveries across periods."""
    return content_hash(sorted(RAW_COLUMNS))


def file_digest(content: Column) -> Column:
    """Lower-case hex SHA-256 of file bytes (empty content hashes empty input)."""
    return F.sha2(content, 256)
