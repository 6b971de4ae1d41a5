"""Silver: one cleaned row per source line of every counted file.

Nothing is filtered or deduplicated. The raw text columns stay beside the
parsed measures, the parsed declaration date, the reporting period taken from
the file name and a content hash that is stable across reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import declaration_date
from tradelake.functions.hashing import row_hash
from tradelake.functions.numbers import lenient_amount, lenient_tokens, strict_number
from tradelake.schema import DATE_COLUMN, MEASURE_COLUMNS, PERIOD, RAW_COLUMNS, SILVER_COLUMNS
from tradelake.runtime import broadcast_if_small
from tradelake.sources.incoming import counted_files


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Grouped-number reading of the three measures (``<name>_num`` doubles)."""
    return lines.select(
        "file_id",
        *[c for m in MEASURE_COLUMNS for c in (F.col(m), strict_number(F.col(m)).alias(f"{m}_num"))],
    )


def parse_dates(lines: DataFrame) -> DataFrame:
    """The declaration date parsed from its two accepted layouts."""
    return lines.select("file_id", DATE_COLUMN, declaration_date(F.col(DATE_COLUMN)).alias(f"{DATE_COLUMN}_parsed"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add parsed measures, parsed date and row hash to lines that carry ``ingest_month``.

    One projection, so Catalyst keeps the whole step in a single codegen stage.
    """
    return lines.select(
        "file_id",
        *RAW_COLUMNS,
        *[strict_number(F.col(m)).alias(f"{m}_num") for m in MEASURE_COLUMNS],
        declaration_date(F.col(DATE_COLUMN)).alias(f"{DATE_COLUMN}_parsed"),
        PERIOD,
        row_hash().alias("row_hash"),
    )


def silver_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver rows: the lines of counted files, cleaned, with the file's period.

    The counted-file side holds one row per file and is broadcast when a
    bounded count proves it small; otherwise the join shuffles on file_id and
    adaptive skew handling splits a very large file across tasks.
    """
    periods = broadcast_if_small(counted_files(catalog))
    return clean_lines(lines.join(periods, "file_id")).select(*SILVER_COLUMNS)


def lenient_lines(silver: DataFrame) -> DataFrame:
    """Lenient USD reading of each silver line: sum and count of number tokens."""
    tokens = lenient_tokens(F.col("valor_fob_usd"))
    return silver.select(
        "file_id",
        PERIOD,
        "valor_fob_usd",
        lenient_amount(tokens).alias("amount"),
        F.size(tokens).alias("token_count"),
    )


def concatenated_amount_rows(lenient: DataFrame) -> DataFrame:
    """Lines whose USD text holds more than one number (glued values)."""
    return lenient.where(F.col("token_count") > 1)


def invalid_lines(silver: DataFrame) -> DataFrame:
    """Quarantine rows: a present USD value or date that does not parse.

    One pass over silver: each line yields zero, one or two problems, which
    are exploded into rows. Empty text counts as present.
    """
    problems = F.filter(
        F.array(
            F.when(
                F.col("valor_fob_usd").isNotNull() & F.col("valor_fob_usd_num").isNull(),
                F.struct(F.lit("amount").alias("reason"), F.col("valor_fob_usd").alias("raw_value")),
            ),
            F.when(
                F.col(DATE_COLUMN).isNotNull() & F.col(f"{DATE_COLUMN}_parsed").isNull(),
                F.struct(F.lit("date").alias("reason"), F.col(DATE_COLUMN).alias("raw_value")),
            ),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        silver.select("file_id", PERIOD, "row_hash", F.explode(problems).alias("p"))
        .select("file_id", PERIOD, "row_hash", "p.reason", "p.raw_value")
    )
