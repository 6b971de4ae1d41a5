"""Gold report tables built from silver.

Totals are exact decimal sums (see :mod:`tradelake.functions.money`). Every
group is kept, NULL keys included, and raw text is never merged: spelling
variants are separate groups. All aggregates are partial-then-final, so a
key holding a large share of lines is combined map-side before the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.money import as_amount, money, money_total
from tradelake.schema import PERIOD

USD = "valor_fob_usd_num"


def monthly_totals(silver: DataFrame) -> DataFrame:
    """Total FOB value in USD per loaded month."""
    return silver.groupBy(PERIOD).agg(money_total(F.col(USD)).alias("total_fob_usd"))


def exporter_month_totals(silver: DataFrame) -> DataFrame:
    """FOB value per month and exporter, keyed on raw id and raw name together."""
    return silver.groupBy(PERIOD, "nit_exportador", "razon_social_exportador").agg(
        money_total(F.col(USD)).alias("total_fob")
    )


def destination_month_totals(silver: DataFrame) -> DataFrame:
    """FOB value per month and raw destination country."""
    return silver.groupBy(PERIOD, "pais_destino_final").agg(money_total(F.col(USD)).alias("total_fob"))


def dim_exporter(rows: DataFrame) -> DataFrame:
    """One row per raw exporter id (NULL and empty included) with its latest name.

    The name is taken from the greatest month in which the id has a non-NULL
    name, the greatest name on a tie. ``rows`` may be silver or the exporter
    month totals: both carry (month, id, name).
    """
    latest = F.max(F.when(F.col("razon_social_exportador").isNotNull(), F.struct(PERIOD, "razon_social_exportador")))
    return rows.groupBy("nit_exportador").agg(latest.alias("l")).select(
        "nit_exportador", F.col("l.razon_social_exportador").alias("razon_social_exportador")
    )


def dim_exporter_with_month(rows: DataFrame) -> DataFrame:
    """The exporter dimension plus the month its name was taken from."""
    latest = F.max(F.when(F.col("razon_social_exportador").isNotNull(), F.struct(PERIOD, "razon_social_exportador")))
    return rows.groupBy("nit_exportador").agg(latest.alias("l")).select(
        "nit_exportador",
        F.col("l.razon_social_exportador").alias("razon_social_exportador"),
        F.col(f"l.{PERIOD}").alias("name_month"),
    )


def dim_country(rows: DataFrame) -> DataFrame:
    """Every distinct raw destination text, NULL included once."""
    return rows.select("pais_destino_final").distinct()


def tariff_chapter(subheading: F.Column) -> F.Column:
    """First two characters of the subheading, unpadded; NULL for NULL."""
    return F.substring(subheading, 1, 2)


def dim_product(silver: DataFrame) -> DataFrame:
    """Every distinct raw subheading with its two-character chapter."""
    return silver.select("subpartida").distinct().select("subpartida", tariff_chapter(F.col("subpartida")).alias("hs2"))


def hs2_month_totals(silver: DataFrame) -> DataFrame:
    """FOB value and line count per month and tariff chapter."""
    return silver.groupBy(PERIOD, tariff_chapter(F.col("subpartida")).alias("hs2")).agg(
        money_total(F.col(USD)).alias("total_fob"), F.count(F.lit(1)).alias("lines")
    )


def period_parts(table: DataFrame) -> DataFrame:
    """Integer year and month columns derived from the period."""
    return table.withColumn("year", F.substring(PERIOD, 1, 4).cast("int")).withColumn(
        "month", F.substring(PERIOD, 5, 2).cast("int")
    )


def customs_office_month_totals(silver: DataFrame) -> DataFrame:
    """FOB value and lines per month and raw customs office text."""
    return silver.groupBy(PERIOD, "aduana").agg(money_total(F.col(USD)).alias("total_fob"), F.count(F.lit(1)).alias("lines"))


def transport_mode_month_share(silver: DataFrame) -> DataFrame:
    """Per month and transport mode (raw text): FOB value and its share of the month.

    The month total is a second, month-keyed aggregate over the (small)
    per-mode rows, joined back on the month.
    """
    per_mode = silver.groupBy(PERIOD, "modo_transporte").agg(F.sum(F.col(USD).try_cast("decimal(38,4)")).alias("_t"))
    per_month = per_mode.groupBy(PERIOD).agg(F.sum("_t").alias("_m"))
    return per_mode.join(per_month, PERIOD).select(
        PERIOD,
        "modo_transporte",
        F.col("_t").cast("double").alias("total_fob"),
        F.when(F.col("_m") != 0, F.col("_t").cast("double") / F.col("_m").cast("double")).alias("share"),
    )


def trade_subtotals(silver: DataFrame, lines_per_task: int = 100_000) -> DataFrame:
    """Lines, exporters and FOB value for every combination of month, tariff chapter and destination, with all subtotals.

    ``level`` names the dimensions that a row is grouped by, or is 'total'; the others are NULL, and so may be a value of
    one of them. All lines of an exporter are in one partition, so each partition counts its own exporters and the counts
    add up; only these reach the last shuffle. The number of partitions follows the number of lines, which bounds the
    groups that a task holds.
    """
    dimensions = {PERIOD: "month", "hs2": "hs2", "pais_destino_final": "destination"}
    exporter = F.nullif("nit_exportador", F.lit(""))
    lines = silver.select(
        PERIOD, tariff_chapter(F.col("subpartida")).alias("hs2"), "pais_destino_final", exporter.alias("exporter"), money(F.col(USD)).alias("usd")
    )
    # Lines without an exporter need not meet, so they are spread by their group.
    place = F.when(F.col("exporter").isNull(), F.xxhash64(*dimensions)).otherwise(F.xxhash64("exporter"))
    tasks = max(silver.sparkSession.sparkContext.defaultParallelism, -(-silver.count() // lines_per_task))
    groups = lines.withColumn("place", place).repartition(tasks, "place").groupBy("place", *dimensions, "exporter").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("usd").alias("total")
    )
    levels = []
    for size in range(len(dimensions) + 1):
        for kept in combinations(dimensions, size):
            names = "+".join(dimensions[c] for c in kept) or "total"
            levels.append(F.struct(F.lit(names).alias("level"), *((F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in dimensions)))
    each = groups.select("place", "exporter", "lines", "total", F.explode(F.array(*levels)).alias("g"))
    keys = ["level", *dimensions]
    by_exporter = each.select("place", "exporter", "lines", "total", "g.*").groupBy("place", *keys, "exporter").agg(
        F.sum("lines").alias("lines"), F.sum("total").alias("total")
    )
    return by_exporter.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.count("exporter").alias("exporters"), as_amount(F.sum("total")).alias("total_fob")
    )
