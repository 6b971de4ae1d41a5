"""Quality report of silver months.

All five measures come from one aggregate. The serial-number uniqueness
ratio needs a distinct count, so the aggregate runs in two steps: first per
(month, serial), which partial aggregation shrinks map-side to a few rows per
task whatever the skew, then per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.schema import PERIOD

QUALITY_COLUMNS = (
    PERIOD,
    "rows",
    "null_valorfob",
    "negative_valorfob",
    "null_nit_exportador",
    "numero_serie_unique_ratio",
)


def quality_counts_by_serial(silver: DataFrame) -> DataFrame:
    """Per (month, serial number) line counts behind the quality report.

    The result is additive across batches, which lets an incremental load keep
    the distinct-serial ratio exact.
    """
    usd = F.col("valor_fob_usd_num")
    nit = F.col("nit_exportador")
    return silver.groupBy(PERIOD, "numero_serie").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(usd.isNull()).alias("null_valorfob"),
        F.count_if(usd < 0).alias("negative_valorfob"),
        F.count_if(F.coalesce(nit, F.lit("")) == "").alias("null_nit_exportador"),
    )


def quality_from_serial_counts(counts: DataFrame) -> DataFrame:
    """Fold per-serial counts into the monthly report (NULL serial is one value)."""
    report = counts.groupBy(PERIOD).agg(
        F.sum("rows").alias("rows"),
        F.sum("null_valorfob").alias("null_valorfob"),
        F.sum("negative_valorfob").alias("negative_valorfob"),
        F.sum("null_nit_exportador").alias("null_nit_exportador"),
        F.count(F.lit(1)).alias("serials"),
    )
    return report.select(
        PERIOD,
        *[F.col(c).cast("long").alias(c) for c in QUALITY_COLUMNS[1:5]],
        F.try_divide(F.col("serials").cast("double"), F.col("rows")).alias("numero_serie_unique_ratio"),
    )


def quality_report(silver: DataFrame) -> DataFrame:
    """Rows, NULL and negative USD values, missing exporter ids and serial
    uniqueness per month. It only reports; no threshold stops anything."""
    return quality_from_serial_counts(quality_counts_by_serial(silver))
