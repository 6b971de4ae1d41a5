"""Approximate figures for any range of months, from one small stored summary per month instead of the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.numbers import is_finite
from tradelake.jobs import INCOMING_DIR
from tradelake.operators.sketches import HLL_LG_K
from tradelake.plans import batch
from tradelake.plans.storage import Lake, read_table, replace_months, scratch_lake
from tradelake.plans.tables import MONTH_SUMMARY_SCHEMA, SILVER_SCHEMA
from tradelake.schema import PERIOD
from tradelake.sources.tables import read_deliveries

# Size of a quantile sketch: ranks are off by less than 0.5% of the values, and up to about this many values are kept exactly.
QUANTILE_SKETCH_K = 1000


def summarise_months(silver: DataFrame) -> DataFrame:
    """One row per month: the number of finite USD values, a sketch of them, and a sketch of the exporter ids."""
    usd = F.when(is_finite(F.col("valor_fob_usd_num")), F.col("valor_fob_usd_num"))
    ids = F.when(F.col("nit_exportador") != "", F.col("nit_exportador"))
    return silver.groupBy(PERIOD).agg(
        F.count(usd).alias("n"),
        F.kll_sketch_agg_double(usd, F.lit(QUANTILE_SKETCH_K)).alias("usd_sketch"),
        F.hll_sketch_agg(ids, HLL_LG_K).alias("exporter_sketch"),
    )


def refresh_summaries(spark: SparkSession, lake: Lake, months: list[str]) -> None:
    """Replace the stored summaries of ``months``, after a load or reload of them, from their silver lines alone."""
    lines = read_table(spark, lake.silver, SILVER_SCHEMA).where(F.col(PERIOD).isin(months))
    rows = summarise_months(lines).select(*MONTH_SUMMARY_SCHEMA.fieldNames())
    replace_months(spark, rows, lake.gold("month_summaries"), MONTH_SUMMARY_SCHEMA, months)


def range_summaries(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every range of stored months: exact number of values, approximate quantiles and distinct exporters.

    Each month's summary is handed to all first months up to it, and merged from
    there on month by month, so a longer range costs one merge more than the
    range before it. Only summaries are read; their number follows the calendar.
    """
    stored = read_table(spark, lake.gold("month_summaries"), MONTH_SUMMARY_SCHEMA)
    months = F.array(*[F.lit(row[0]) for row in stored.select(PERIOD).collect()]).cast("array<string>")
    starts = stored.withColumn("first_month", F.explode(F.filter(months, lambda month: month <= F.col(PERIOD))))
    so_far = Window.partitionBy("first_month").orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.select(
        "first_month",
        F.col(PERIOD).alias("last_month"),
        F.sum("n").over(so_far).alias("n"),
        F.kll_merge_agg_double("usd_sketch", F.lit(QUANTILE_SKETCH_K)).over(so_far).alias("values"),
        F.hll_union_agg("exporter_sketch").over(so_far).alias("exporters"),
    )
    quantiles = [
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    ]
    return merged.select(
        "first_month", "last_month", "n", *quantiles, F.hll_sketch_estimate("exporters").alias("approx_exporters")
    )


def approx_month_range_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery, store a summary per month, and answer all ranges of months from the summaries."""
    lake = scratch_lake(spark, "summaries")
    loaded = batch.load(read_deliveries(spark, folder), lake, INCOMING_DIR, quarantine=False, reports=False)
    refresh_summaries(spark, lake, loaded.months)
    return range_summaries(spark, lake)
