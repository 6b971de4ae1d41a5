"""Named jobs over a delivery folder.

Each function takes a Spark session and the folder holding the delivery
tables (``incoming_files``, ``file_headers``, ``declaration_lines``) and
returns a lazy DataFrame. Silver is derived from the deliveries in the same
plan, so every job reads whole tables and scales with them; the writing jobs
that maintain a lake on storage live in :mod:`tradelake.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.numbers import lenient_amount, lenient_tokens
from tradelake.operators import analyses, diagnostics, exporters, marts, quality, silver as silver_ops, sketches
from tradelake.operators.periods import last_n_periods as _last_n_periods
from tradelake.operators.periods import latest_period as _latest_period
from tradelake.schema import PERIOD
from tradelake.sources import incoming
from tradelake.sources.tables import Deliveries, read_deliveries

# Folder that deliveries are dropped into; files in its sub-folders are not data.
INCOMING_DIR = "/data/incoming"


def _deliveries(spark: SparkSession, folder: str) -> Deliveries:
    return read_deliveries(spark, folder)


def _catalog(d: Deliveries) -> DataFrame:
    return incoming.file_catalog(d.files, d.headers, INCOMING_DIR)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    d = _deliveries(spark, folder)
    return silver_ops.silver_lines(d.lines, _catalog(d))


def _lenient_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver lines with the lenient amount and token count added."""
    tokens = lenient_tokens(F.col("valor_fob_usd"))
    return _silver(spark, folder).withColumn("amount", lenient_amount(tokens)).withColumn("token_count", F.size(tokens))


# --- files -----------------------------------------------------------------

def list_incoming_files(spark: SparkSession, folder: str) -> DataFrame:
    return incoming.list_incoming_files(_deliveries(spark, folder).files, INCOMING_DIR)


def file_periods(spark: SparkSession, folder: str) -> DataFrame:
    return incoming.file_periods(_deliveries(spark, folder).files)


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return incoming.file_fingerprints(_deliveries(spark, folder).files)


def unseen_files(spark: SparkSession, folder: str) -> DataFrame:
    return incoming.unseen_files(_catalog(_deliveries(spark, folder)))


def header_normalisation(spark: SparkSession, folder: str) -> DataFrame:
    return incoming.header_names(_deliveries(spark, folder).headers)


def checksum_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    return incoming.checksum_duplicate_files(_deliveries(spark, folder).files, INCOMING_DIR)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.late_files(_catalog(_deliveries(spark, folder)))


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    d = _deliveries(spark, folder)
    return diagnostics.redelivery_diff(_catalog(d), d.lines)


# --- silver ------------------------------------------------------------------

def silver_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder)


def parse_fob_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.parse_numbers(_deliveries(spark, folder).lines)


def parse_declaration_dates(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.parse_dates(_deliveries(spark, folder).lines)


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).select("file_id", PERIOD, "row_hash")


def lenient_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.lenient_lines(_silver(spark, folder))


def concatenated_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.concatenated_amount_rows(silver_ops.lenient_lines(_silver(spark, folder)))


def invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.invalid_lines(_silver(spark, folder))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_silver(spark, folder))


# --- gold ----------------------------------------------------------------------

def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_totals(_silver(spark, folder))


def exporter_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.exporter_month_totals(_silver(spark, folder))


def destination_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.destination_month_totals(_silver(spark, folder))


def dim_exporter(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_exporter(_silver(spark, folder))


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_country(_silver(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_product(_silver(spark, folder))


def hs2_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hs2_month_totals(_silver(spark, folder))


# --- analyses ------------------------------------------------------------------

def top_exporters_latest_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_exporters_latest_month(marts.exporter_month_totals(_silver(spark, folder)))


def monthly_fob_series(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_fob_series(marts.monthly_totals(_silver(spark, folder)))


def top_destinations_last_6_months(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_destinations(marts.destination_month_totals(_silver(spark, folder)), months=6, k=15)


def pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.pareto_curve(marts.exporter_month_totals(_silver(spark, folder)), months=12)


def exporter_concentration_last_12_months(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_of_curve(pareto_curve(spark, folder), 20)


def product_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.product_month_totals(_lenient_silver(spark, folder))


def product_trends_top10(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.product_trends(product_month_totals(spark, folder), k=10)


def last_n_periods(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return _last_n_periods(marts.destination_month_totals(_silver(spark, folder)), n)


def top_exporters_each_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_exporters_each_month(marts.exporter_month_totals(_silver(spark, folder)), k=10)


def monthly_fob_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_moving_average(marts.monthly_totals(_silver(spark, folder)))


def exporter_id_labels(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.exporter_id_labels(marts.dim_exporter(_silver(spark, folder)))


def destination_line_average(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.destination_line_average(_silver(spark, folder))


def declaration_date_lag(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.declaration_date_lag(_silver(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_lines(_silver(spark, folder))


def parser_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.parser_disagreement(_lenient_silver(spark, folder))


def exporter_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return exporters.exporter_name_variants(_silver(spark, folder))


def new_exporters_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return exporters.new_exporters_by_month(_silver(spark, folder))


def exporter_topk_shares(spark: SparkSession, folder: str) -> DataFrame:
    return exporters.exporter_topk_shares(_silver(spark, folder))


def concentration_alert(spark: SparkSession, folder: str, delta: float = 0.05) -> DataFrame:
    return exporters.concentration_alert(exporters.exporter_topk_shares(_silver(spark, folder)), delta)


def exporter_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return exporters.exporter_identity_clusters(_silver(spark, folder))


def approx_distinct_exporters_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_exporters(_silver(spark, folder))


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_line_value_quantiles(_silver(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(_silver(spark, folder))


# --- explanations ----------------------------------------------------------------

def delivery_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.delivery_lag_by_month(_catalog(_deliveries(spark, folder)))


def monthly_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.monthly_total_revisions(_silver(spark, folder), _catalog(_deliveries(spark, folder)))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.quarantine_summary(invalid_lines(spark, folder))


def implied_rate_outliers(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    return diagnostics.implied_rate_outliers(_silver(spark, folder), factor)


def estimated_dollar_values(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.estimated_dollar_values(_silver(spark, folder))


def trade_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.trade_subtotals(_silver(spark, folder))


def destination_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.destination_change_drivers(destination_line_average(spark, folder))


def exporter_month_topk_shares_by_name(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return exporters.firm_topk_shares(silver, exporters.exporter_identity_clusters(silver))


def exporter_profiles(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return exporters.exporter_profiles(silver, exporters.exporter_identity_clusters(silver))


# --- further reports -------------------------------------------------------------

def customs_office_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customs_office_month_totals(_silver(spark, folder))


def transport_mode_month_share(spark: SparkSession, folder: str) -> DataFrame:
    return marts.transport_mode_month_share(_silver(spark, folder))


def exporter_cluster_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    silver = _silver(spark, folder)
    return exporters.exporter_cluster_month_totals(silver, exporters.exporter_identity_clusters(silver))


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """The latest month present in any of the three monthly report tables."""
    silver = _silver(spark, folder)
    return _latest_period(
        marts.monthly_totals(silver), marts.exporter_month_totals(silver), marts.destination_month_totals(silver)
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten subheadings with the greatest all-time lenient value, ranked."""
    top = analyses.top_products(product_month_totals(spark, folder), 10)
    order = [F.desc("total"), F.col("subpartida").asc_nulls_last()]
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "subpartida",
        F.col("total").cast("double").alias("valor_fob_usd"),
    )
