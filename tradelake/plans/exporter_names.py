"""The history of exporter names: which name each exporter id carried from which month to which.

A stored span lists its months, as an id may be missing in some. So a month can be merged in any order, or again after a
reload, by reading its own lines and the history alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.text import exporter_id_key, exporter_name_key
from tradelake.jobs import silver_lines
from tradelake.plans.storage import read_table, scratch_lake, write_months
from tradelake.plans.tables import NAME_SPANS_SCHEMA, SILVER_SCHEMA
from tradelake.schema import PERIOD


def names_of_months(silver: DataFrame) -> DataFrame:
    """The name on most lines of each id and month, the greatest one on a tie. Lines without an id or a name do not count.

    Lines are counted per raw id and name first, so a frequent id is combined before the shuffle and names are normalised
    once per month and id.
    """
    raw = silver.groupBy(PERIOD, "nit_exportador", "razon_social_exportador").agg(F.count(F.lit(1)).alias("n"))
    keyed = raw.select(
        PERIOD, exporter_id_key(F.col("nit_exportador")).alias("id_key"), exporter_name_key(F.col("razon_social_exportador")).alias("name_key"), "n"
    )
    names = keyed.where("id_key IS NOT NULL AND name_key IS NOT NULL").groupBy(PERIOD, "id_key", "name_key").agg(F.sum("n").alias("n"))
    return names.groupBy(PERIOD, "id_key").agg(F.max(F.struct("n", "name_key"))["name_key"].alias("name_key"))


def merge_names(history: DataFrame, silver_months: DataFrame, months: list[str]) -> DataFrame:
    """The history after the names of ``months`` were replaced by those in ``silver_months``; spans split or join as needed.

    An id has one row per month at most, so no group grows with the number of lines.
    """
    kept = history.select("id_key", "name_key", F.explode("months").alias(PERIOD)).where(~F.col(PERIOD).isin(months))
    named = kept.unionByName(names_of_months(silver_months.where(F.col(PERIOD).isin(months))))
    order = Window.partitionBy("id_key").orderBy(PERIOD)
    starts = ~F.col("name_key").eqNullSafe(F.lag("name_key").over(order))
    numbered = named.withColumn("starts", starts.cast("int")).withColumn("span", F.sum("starts").over(order))
    return numbered.groupBy("id_key", "span").agg(
        F.first("name_key").alias("name_key"), F.array_sort(F.collect_list(PERIOD)).alias("months")
    ).select("id_key", "name_key", "months")


def name_spans(history: DataFrame) -> DataFrame:
    """The first and last month of each span, and whether it is the latest of its id."""
    first, last = F.element_at("months", 1), F.element_at("months", -1)
    latest = F.max(last).over(Window.partitionBy("id_key"))
    return history.select("id_key", first.alias("valid_from"), last.alias("valid_to"), "name_key", (last == latest).alias("is_current"))


def exporter_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the history while months are loaded: the later half first, then the earlier half, then the middle month again.

    Every version is stored, and the next merge reads it back.
    """
    lake = scratch_lake(spark, "names")
    months = sorted(write_months(silver_lines(spark, folder), lake.silver, gather=False))
    silver = read_table(spark, lake.silver, SILVER_SCHEMA)
    middle = len(months) // 2
    history = spark.createDataFrame([], NAME_SPANS_SCHEMA)
    for version, loaded in enumerate([months[middle:], months[:middle], months[middle : middle + 1]]):
        path = f"{lake.gold('exporter_names')}/version={version}"
        merge_names(history, silver, loaded).write.parquet(path)
        history = read_table(spark, path, NAME_SPANS_SCHEMA)
    return name_spans(history)
