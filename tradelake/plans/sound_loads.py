"""Loads that hold faulty deliveries back, so that the first sound delivery of each file name is the one loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.money import money_total
from tradelake.jobs import INCOMING_DIR
from tradelake.operators.silver import clean_lines
from tradelake.plans.storage import Lake, read_table, replace_months, scratch_lake
from tradelake.plans.tables import JUDGED_SCHEMA, SILVER_SCHEMA
from tradelake.runtime import broadcast_if_small, reliable_checkpoint
from tradelake.schema import PERIOD, SILVER_COLUMNS
from tradelake.sources.incoming import file_catalog, header_names
from tradelake.sources.tables import Deliveries, read_deliveries

# Columns without which a delivery cannot be reported on.
REQUIRED_COLUMNS = (
    "nit_exportador",
    "razon_social_exportador",
    "pais_destino_final",
    "subpartida",
    "valor_fob_usd",
    "valor_fob_pesos",
    "cantidad_unidades_fisicas",
    "fecha_declaracion_exportacion",
)


def judge_deliveries(d: Deliveries, incoming_dir: str) -> DataFrame:
    """Every accepted file with its first fault: unreadable, header_collision or missing_column; NULL for a sound one.

    A file without any header lacks all columns.
    """
    required = header_names(d.headers).where(F.col("column_name").isin(*REQUIRED_COLUMNS))
    found = required.groupBy("file_id").agg(F.count_distinct("column_name").alias("found"))
    complete = F.coalesce("found", F.lit(0)) == len(REQUIRED_COLUMNS)
    fault = F.when(F.col("sheets_error"), "unreadable").when(F.col("header_collision"), "header_collision").when(~complete, "missing_column")
    accepted = file_catalog(d.files, d.headers, incoming_dir).where("accepted").join(found, "file_id", "left")
    return accepted.select("file_id", "source_name", "arrival_ts", fault.alias("fault"), F.col("yyyymm").alias(PERIOD))


def read_judged(spark: SparkSession, lake: Lake) -> DataFrame:
    """The record of all deliveries seen so far, each with its fault."""
    return read_table(spark, f"{lake.root}/judged", JUDGED_SCHEMA)


def sound_files(judged: DataFrame) -> DataFrame:
    """The delivery to load of each file name: the earliest sound one."""
    order = Window.partitionBy("source_name").orderBy("arrival_ts", "file_id")
    return judged.where("fault IS NULL").withColumn("place", F.row_number().over(order)).where("place = 1").select("file_id", PERIOD)


def load_sound_files(d: Deliveries, lake: Lake, incoming_dir: str) -> None:
    """Judge the deliveries not seen before, record them, and rebuild the months they belong to.

    What is loaded follows from the whole record, so the order in which deliveries come in does not matter. The record is
    written last: a load that was stopped is done again in full.
    """
    spark = d.files.sparkSession
    known = read_judged(spark, lake)
    new = reliable_checkpoint(judge_deliveries(d, incoming_dir).join(known, "file_id", "left_anti").select(*JUDGED_SCHEMA.fieldNames()))
    months = [row[0] for row in new.select(PERIOD).distinct().collect()]
    files = sound_files(known.where(F.col(PERIOD).isin(months)).unionByName(new))
    lines = clean_lines(d.lines.join(broadcast_if_small(files), "file_id")).select(*SILVER_COLUMNS)
    replace_months(spark, lines, lake.silver, SILVER_SCHEMA, months, gather=False)
    new.write.mode("append").parquet(f"{lake.root}/judged")


def sound_load_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per month: files loaded, names that still wait for a sound delivery, lines and total value."""
    names = read_judged(spark, lake).groupBy(PERIOD, "source_name").agg(F.count_if(F.col("fault").isNull()).alias("sound"))
    files = names.groupBy(PERIOD).agg(F.count_if(F.col("sound") > 0).alias("loaded_files"), F.count_if(F.col("sound") == 0).alias("held_names"))
    lines = read_table(spark, lake.silver, SILVER_SCHEMA).groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"), money_total(F.col("valor_fob_usd_num")).alias("total_fob_usd")
    )
    return files.join(lines, PERIOD, "left").select(
        PERIOD, "loaded_files", "held_names", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "total_fob_usd"
    )


def load_sound_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load all months from the first sound delivery of each file name; return the report per month."""
    lake = scratch_lake(spark, "sound")
    load_sound_files(read_deliveries(spark, folder), lake, INCOMING_DIR)
    return sound_load_report(spark, lake)
