"""The tables behind a dashboard: monthly facts with keys into tables of exporters, products and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.money import as_amount, money_sum
from tradelake.functions.text import exporter_id_key, plain_text_key
from tradelake.jobs import silver_lines
from tradelake.plans.corrections import tariff_code
from tradelake.plans.storage import Lake, read_table, replace_months, scratch_lake, write_months
from tradelake.plans.tables import DASHBOARD_FACTS_SCHEMA, MEMBERS_SCHEMA, SILVER_SCHEMA
from tradelake.runtime import reliable_checkpoint
from tradelake.schema import PERIOD

DIMENSIONS = ("exporter", "product", "country")


def dashboard_groups(silver: DataFrame) -> DataFrame:
    """Lines and exact total value per month, exporter, product and country; a missing or empty member is NULL.

    Lines are added up by their raw texts first, so those are cleaned once per group, not per line.
    """
    raw = silver.groupBy(PERIOD, "nit_exportador", "subpartida", "pais_destino_final").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("valor_fob_usd_num")).alias("usd")
    )
    cleaned = raw.select(
        PERIOD,
        exporter_id_key(F.col("nit_exportador")).alias("exporter"),
        F.nullif(tariff_code(F.col("subpartida")), F.lit("")).alias("product"),
        plain_text_key(F.col("pais_destino_final")).alias("country"),
        "lines",
        "usd",
    )
    return cleaned.groupBy(PERIOD, *DIMENSIONS).agg(F.sum("lines").alias("lines"), F.sum("usd").alias("usd"))


def read_members(spark: SparkSession, lake: Lake, dimension: str) -> DataFrame:
    """A dimension: each member once, with its key."""
    return read_table(spark, lake.gold(f"dashboard_{dimension}"), MEMBERS_SCHEMA)


def add_members(groups: DataFrame, lake: Lake, dimension: str) -> None:
    """Give each member that the dimension lacks a key above all given before. Keys have gaps, as tasks number on their own."""
    spark = groups.sparkSession
    known = read_members(spark, lake, dimension)
    found = groups.select(F.col(dimension).alias("member")).distinct()
    new = found.join(known, found["member"].eqNullSafe(known["member"]), "left_anti")
    greatest = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
    numbered = new.select((F.monotonically_increasing_id() + greatest + 1).alias("key"), "member")
    numbered.write.mode("append").parquet(lake.gold(f"dashboard_{dimension}"))


def refresh_dashboard(silver_months: DataFrame, lake: Lake, months: list[str]) -> None:
    """Replace the facts of ``months``, after new members were added to the dimensions. Other months and all keys stay."""
    spark = silver_months.sparkSession
    facts = groups = reliable_checkpoint(dashboard_groups(silver_months.where(F.col(PERIOD).isin(months))))
    for dimension in DIMENSIONS:
        add_members(groups, lake, dimension)
        members = read_members(spark, lake, dimension).withColumnRenamed("key", f"{dimension}_key")
        facts = facts.join(members, facts[dimension].eqNullSafe(members["member"])).drop("member", dimension)
    rows = facts.withColumn("total_fob", as_amount(F.col("usd"))).select(*DASHBOARD_FACTS_SCHEMA.fieldNames())
    replace_months(spark, rows, lake.gold("dashboard_facts"), DASHBOARD_FACTS_SCHEMA, months)


def register_dashboard(spark: SparkSession, lake: Lake) -> None:
    """Make the four tables known to SQL as dashboard_facts, dashboard_exporter, dashboard_product and dashboard_country."""
    read_table(spark, lake.gold("dashboard_facts"), DASHBOARD_FACTS_SCHEMA).createOrReplaceTempView("dashboard_facts")
    for dimension in DIMENSIONS:
        read_members(spark, lake, dimension).createOrReplaceTempView(f"dashboard_{dimension}")


DASHBOARD_QUERY = """
SELECT f.ingest_month, e.member AS exporter, p.member AS product, c.member AS country,
  f.exporter_key, f.product_key, f.country_key, f.lines, f.total_fob
FROM dashboard_facts f
JOIN dashboard_exporter e ON f.exporter_key = e.key
JOIN dashboard_product p ON f.product_key = p.key
JOIN dashboard_country c ON f.country_key = c.key
"""


def dashboard_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tables in two loads, the later half of the months first; return the facts with their members."""
    lake = scratch_lake(spark, "dashboard")
    months = sorted(write_months(silver_lines(spark, folder), lake.silver, gather=False))
    silver = read_table(spark, lake.silver, SILVER_SCHEMA)
    middle = len(months) // 2
    for loaded in (months[middle:], months[:middle]):
        refresh_dashboard(silver, lake, loaded)
    register_dashboard(spark, lake)
    return spark.sql(DASHBOARD_QUERY)
