"""The five analyses answered from a stored lake.

They read the report tables the gold stage wrote (and silver for product
trends, which values lines with the lenient reading), so answering them
never re-derives silver from the delivery files. A report table that was
never written makes its analysis None.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.numbers import lenient_amount, lenient_tokens
from tradelake.operators import analyses
from tradelake.operators.silver import concatenated_amount_rows, lenient_lines
from tradelake.plans.storage import Lake, load_gold_tables, path_exists, read_table
from tradelake.plans.tables import SILVER_SCHEMA


def store_concatenated_amounts(spark: SparkSession, lake: Lake) -> str:
    """Write the silver lines whose USD text holds more than one number, per month; return where."""
    path = lake.gold("concatenated_amounts")
    rows = concatenated_amount_rows(lenient_lines(read_table(spark, lake.silver, SILVER_SCHEMA)))
    rows.write.mode("overwrite").partitionBy("ingest_month").parquet(path)
    return path


def lake_analyses(spark: SparkSession, lake: Lake) -> dict[str, DataFrame | None]:
    gold = load_gold_tables(spark, lake)
    exporter_month, destination_month, monthly = (
        gold["exporter_month_totals"],
        gold["destination_month_totals"],
        gold["monthly_totals"],
    )
    silver = read_table(spark, lake.silver, SILVER_SCHEMA) if path_exists(spark, lake.silver) else None
    lenient = None
    if silver is not None:
        tokens = lenient_tokens(F.col("valor_fob_usd"))
        lenient = silver.select("ingest_month", "subpartida", lenient_amount(tokens).alias("amount"))
    return {
        "top_exporters_latest_month": None if exporter_month is None else analyses.top_exporters_latest_month(exporter_month),
        "monthly_fob_series": None if monthly is None else analyses.monthly_fob_series(monthly),
        "top_destinations_last_6_months": None if destination_month is None else analyses.top_destinations(destination_month, 6, 15),
        "exporter_concentration_last_12_months": None
        if exporter_month is None
        else analyses.top_of_curve(analyses.pareto_curve(exporter_month, 12), 20),
        "product_trends_top10": None
        if lenient is None
        else analyses.product_trends(analyses.product_month_totals(lenient), 10),
    }
