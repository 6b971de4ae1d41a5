"""Loads that correct what was delivered: files sent again under another name, and dirty amounts and tariff codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.hashing import file_digest
from tradelake.functions.money import as_amount, money_sum, money_total
from tradelake.functions.numbers import corrected_amount
from tradelake.functions.text import strip_edges
from tradelake.jobs import INCOMING_DIR, silver_lines
from tradelake.operators.marts import tariff_chapter
from tradelake.operators.silver import clean_lines
from tradelake.plans.landing import land_files
from tradelake.plans.storage import Lake, read_table, replace_months, scratch_lake, write_months
from tradelake.plans.tables import SILVER_SCHEMA
from tradelake.runtime import broadcast_if_small, reliable_checkpoint
from tradelake.schema import PERIOD, SILVER_COLUMNS
from tradelake.sources.incoming import file_catalog
from tradelake.sources.tables import Deliveries, read_deliveries

PROCESSED = "file_id long, ingest_month string, checksum string, loaded boolean"


def read_processed(spark: SparkSession, lake: Lake) -> DataFrame:
    """The index of processed files: their month and checksum, and whether their lines were loaded."""
    return read_table(spark, f"{lake.root}/processed", spark.createDataFrame([], PROCESSED).schema)


def load_new_content(d: Deliveries, lake: Lake, incoming_dir: str) -> None:
    """Land and load the counted files whose bytes no earlier file had, and enter all of them in the index.

    Checksums are compared before a file is landed. Of new files with equal bytes the first to arrive is loaded.
    Files in the index are passed over, so the same load again changes nothing. Months with new files are rebuilt.
    """
    spark = d.files.sparkSession
    known = read_processed(spark, lake)
    content = d.files.select("file_id", "content")
    counted = file_catalog(d.files, d.headers, incoming_dir).where("counted").join(known, "file_id", "left_anti")
    new = counted.join(content, "file_id").select(
        "file_id", "yyyymm", "source_name", "source_path", "arrival_ts", file_digest(F.col("content")).alias("checksum")
    )
    first = new.groupBy("checksum").agg(F.min(F.struct("arrival_ts", "file_id"))["file_id"].alias("first_id"))
    seen = known.select("checksum").distinct().withColumn("seen", F.lit(True))
    is_new = (F.col("file_id") == F.col("first_id")) & F.col("seen").isNull()
    judged = reliable_checkpoint(new.join(first, "checksum").join(seen, "checksum", "left").withColumn("loaded", is_new))
    land_files(judged.where("loaded").join(content, "file_id"), lake)
    entries = judged.select("file_id", F.col("yyyymm").alias(PERIOD), "checksum", "loaded")
    months = [row[0] for row in entries.select(PERIOD).distinct().collect()]
    files = known.where(F.col(PERIOD).isin(months)).union(entries).where("loaded").select("file_id", PERIOD)
    lines = clean_lines(d.lines.join(broadcast_if_small(files), "file_id")).select(*SILVER_COLUMNS)
    replace_months(spark, lines, lake.silver, SILVER_SCHEMA, months, gather=False)
    entries.write.mode("append").parquet(f"{lake.root}/processed")


def content_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per month: files loaded and skipped, lines and total value."""
    files = read_processed(spark, lake).groupBy(PERIOD).agg(
        F.count_if("loaded").alias("loaded_files"), F.count_if(~F.col("loaded")).alias("skipped_files")
    )
    lines = read_table(spark, lake.silver, SILVER_SCHEMA).groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"), money_total(F.col("valor_fob_usd_num")).alias("total_fob_usd")
    )
    return files.join(lines, PERIOD, "left").select(
        PERIOD, "loaded_files", "skipped_files", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "total_fob_usd"
    )


def load_skipping_known_content(spark: SparkSession, folder: str) -> DataFrame:
    """Load all months, leaving out files whose bytes came before under another name; return the report per month."""
    lake = scratch_lake(spark, "content")
    load_new_content(read_deliveries(spark, folder), lake, INCOMING_DIR)
    return content_report(spark, lake)


def tariff_code(subheading: F.Column) -> F.Column:
    """The tariff code without a trailing '.0', and with the leading zero that workbooks lose."""
    code = F.regexp_replace(strip_edges(subheading), r"[.]0$", "")
    return F.when(code.rlike("^[0-9]{9}$"), F.concat(F.lit("0"), code)).otherwise(code)


def corrected_lines(silver: DataFrame) -> DataFrame:
    """Silver lines with one reading of the amount, and tariff codes with their lost leading zero put back."""
    return silver.select(
        "file_id",
        PERIOD,
        "row_hash",
        tariff_code(F.col("subpartida")).alias("subpartida"),
        "valor_fob_usd",
        corrected_amount(F.col("valor_fob_usd")).alias("amount"),
    )


def corrected_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corrected lines per month and quarantine amounts without a reading; return the totals per product."""
    lake = scratch_lake(spark, "corrected")
    corrected = corrected_lines(silver_lines(spark, folder))
    write_months(corrected, f"{lake.root}/corrected")
    stored = read_table(spark, f"{lake.root}/corrected", corrected.schema)
    write_months(stored.where("valor_fob_usd IS NOT NULL AND amount IS NULL"), lake.quarantine)
    return stored.groupBy(PERIOD, "subpartida", tariff_chapter(F.col("subpartida")).alias("hs2")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("amount").isNull()).alias("unvalued_lines"), money_total(F.col("amount")).alias("total_fob")
    )


def chapter_seasonality(products: DataFrame) -> DataFrame:
    """How far each calendar month lies above or below the average month of each tariff chapter.

    Input: the rows of :func:`corrected_product_totals`. A loaded month without lines of a chapter counts as zero for it;
    months that were not loaded do not count. The twelve calendar months at most are gathered first, so that every chapter
    gets a row for each.
    """
    calendar = F.substring(PERIOD, 5, 2).cast("int").alias("calendar_month")
    loaded = products.select(PERIOD).distinct().groupBy(calendar).agg(F.count(F.lit(1)).alias("loaded_months")).collect()
    totals = products.where("hs2 IS NOT NULL").groupBy("hs2", calendar).agg(money_sum(F.col("total_fob")).alias("total"))
    chapters = totals.groupBy("hs2").agg(F.map_from_entries(F.collect_list(F.struct("calendar_month", "total"))).alias("totals"))
    months = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.asDict().items()]) for row in loaded])
    if not loaded:
        months = F.lit(None).cast("array<struct<calendar_month: int, loaded_months: bigint>>")
    rows = chapters.select("hs2", "totals", F.inline(months))
    total = F.coalesce(as_amount(F.try_element_at("totals", F.col("calendar_month"))), F.lit(0.0))
    means = rows.select("hs2", "calendar_month", F.col("loaded_months").cast("long"), (total / F.col("loaded_months")).alias("mean_fob"))
    average = F.avg("mean_fob").over(Window.partitionBy("hs2"))
    return means.withColumn("seasonal_index", F.when(average != 0, F.col("mean_fob") / average))


def seasons_of_chapters(spark: SparkSession, folder: str) -> DataFrame:
    """The season of each tariff chapter over the corrected product totals."""
    return chapter_seasonality(corrected_product_totals(spark, folder))
