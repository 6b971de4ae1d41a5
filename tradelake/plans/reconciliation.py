"""Accounts for every file and every line of the deliveries, and holds the account against a stored lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.money import as_amount, money_sum
from tradelake.functions.numbers import strict_number
from tradelake.jobs import INCOMING_DIR
from tradelake.plans import batch
from tradelake.plans.storage import Lake, read_table, scratch_lake
from tradelake.plans.tables import MONTHLY_TOTALS_SCHEMA, SILVER_SCHEMA
from tradelake.runtime import reliable_checkpoint
from tradelake.schema import PERIOD
from tradelake.sources.incoming import file_catalog
from tradelake.sources.tables import Deliveries, read_deliveries


class LakeDiffers(ValueError):
    """The stored lines or totals of a month are not those of the files that count as loaded."""


def account_of_files(d: Deliveries, incoming_dir: str) -> DataFrame:
    """One row per file with its outcome, its lines and their exact total (``usd``); lines of unknown files are a row too.

    Lines are added up per file before they meet the file table.
    """
    lines = d.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), money_sum(strict_number(F.col("valor_fob_usd"))).alias("usd"))
    order = Window.partitionBy("source_name", "accepted").orderBy("arrival_ts", "file_id")
    catalog = file_catalog(d.files, d.headers, incoming_dir).withColumn("delivery", F.row_number().over(order))
    outcome = (
        F.when(F.col("listed").isNull(), "unknown_file")
        .when(~F.col("listed"), "not_listed")
        .when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("delivery") > 1, "repeated_name")
        .when(F.col("sheets_error"), "unreadable")
        .when(F.col("header_collision"), "header_collision")
        .when(F.col("lines").isNull(), "no_lines")
        .otherwise("loaded")
    )
    return catalog.join(lines, "file_id", "full").select(
        "file_id",
        "source_name",
        F.col("yyyymm").alias(PERIOD),
        outcome.alias("outcome"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        "usd",
    )


def months_that_differ(account: DataFrame, lake: Lake) -> DataFrame:
    """Months whose stored silver lines or monthly total are not what the loaded files of the account add up to."""
    spark = account.sparkSession
    expected = account.where("outcome = 'loaded'").groupBy(PERIOD).agg(
        F.sum("lines").alias("lines"), as_amount(F.sum("usd")).alias("total")
    )
    stored = read_table(spark, lake.silver, SILVER_SCHEMA).groupBy(PERIOD).agg(F.count(F.lit(1)).alias("stored_lines"))
    totals = read_table(spark, lake.gold("monthly_totals"), MONTHLY_TOTALS_SCHEMA).withColumnRenamed("total_fob_usd", "stored_total")
    both = expected.join(stored, PERIOD, "full").join(totals, PERIOD, "full")
    same = F.col("lines").eqNullSafe(F.col("stored_lines")) & F.col("total").eqNullSafe(F.col("stored_total"))
    return both.where(~same)


def reconcile(d: Deliveries, lake: Lake, incoming_dir: str) -> DataFrame:
    """The account of all files, after it was found to agree with the lake; raises :class:`LakeDiffers` otherwise."""
    account = reliable_checkpoint(account_of_files(d, incoming_dir))
    wrong = months_that_differ(account, lake).orderBy(PERIOD).limit(20).collect()
    if wrong:
        raise LakeDiffers("; ".join(str(row.asDict()) for row in wrong))
    return account.select("file_id", "source_name", PERIOD, "outcome", "lines", as_amount(F.col("usd")).alias("total_fob_usd"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries, then account for every file and line against the stored tables."""
    lake, d = scratch_lake(spark, "reconciled"), read_deliveries(spark, folder)
    batch.load(d, lake, INCOMING_DIR, quarantine=False)
    return reconcile(d, lake, INCOMING_DIR)
