"""Batch loads: ingest new files, rebuild their months, measure and report.

A load runs the stages in order (land, silver, quality, gold, manifest) and
rebuilds each touched month completely from all of its counted files, so a
rerun, a late file or a half-finished earlier attempt all converge to the
same tables. The manifest record of a file is written last.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators import marts, quality
from tradelake.operators.silver import clean_lines, invalid_lines
from tradelake.plans import landing
from tradelake.plans.storage import Lake, read_table, replace_months
from tradelake.plans.tables import (
    DESTINATION_MONTH_SCHEMA,
    EXPORTER_MONTH_SCHEMA,
    GOLD_MONTH_TABLES,
    PRODUCTS_BY_MONTH_SCHEMA,
    QUALITY_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_RUN_SCHEMA,
    SILVER_SCHEMA,
)
from tradelake.runtime import broadcast_if_small, reliable_checkpoint
from tradelake.schema import PERIOD, RAW_COLUMNS
from tradelake.sources.decoded import deliveries_from_files, landed_files
from tradelake.sources.incoming import file_catalog
from tradelake.sources.tables import Deliveries

# Called after each stage with (stage name, batch id); lets callers observe or stop a load.
StageHook = Callable[[str, str], None]

STAGES = ("landed", "silver", "quality", "gold", "manifest")


@dataclass
class LoadResult:
    batch_id: str
    new_files: DataFrame
    months: list[str]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _notify(hook: StageHook | None, stage: str, batch_id: str) -> None:
    if hook is not None:
        hook(stage, batch_id)


def ingest_new_files(
    deliveries: Deliveries, lake: Lake, incoming_dir: str, batch_id: str, run_ts: dt.datetime
) -> DataFrame:
    """Land the accepted new files and return their manifest rows (not yet written)."""
    spark = deliveries.files.sparkSession
    catalog = file_catalog(deliveries.files, deliveries.headers, incoming_dir)
    new = landing.new_listed_files(catalog, landing.read_manifest(spark, lake))
    to_land = new.where("accepted").select("file_id", "yyyymm", "source_name", "source_path").join(
        deliveries.files.select("file_id", "content"), "file_id"
    )
    landed = landing.land_files(to_land, lake)
    rejected = new.where(~F.col("accepted")).select("file_id", "source_path").join(
        deliveries.files.select("file_id", "content"), "file_id"
    )
    described = landed.unionByName(landing.fingerprint_files(rejected))
    return reliable_checkpoint(landing.manifest_rows(new, deliveries.files, described, batch_id, run_ts))


def rebuild_silver(
    lines: DataFrame | None, counted: DataFrame, lake: Lake, months: list[str], run_ts: dt.datetime, gather: bool = False
) -> DataFrame:
    """Rewrite the given silver months from the lines of all their counted files.

    Without ``lines`` (a real incoming folder) they are decoded from the files' landed copies. Decoded lines come in many
    small tasks, so a shuffle has to ``gather`` them by month; those of a table are written as they are read.

    Returns the rebuilt months as read back from storage (partition-pruned).
    One run record per month (month, rows_written, path) is written too.
    """
    spark = counted.sparkSession
    if lines is None:
        lines = deliveries_from_files(landed_files(lake.bronze, counted.where(F.col(PERIOD).isin(months)))).lines
        gather = True
    month_files = broadcast_if_small(counted.where(F.col(PERIOD).isin(months)).select("file_id", PERIOD))

    def cleaned(rows: DataFrame) -> DataFrame:
        stamped = clean_lines(rows).withColumn("ingest_ts", F.lit(run_ts).cast("timestamp"))
        return stamped.select(*SILVER_SCHEMA.fieldNames())

    raw = lines.join(month_files, "file_id").select("file_id", *RAW_COLUMNS, PERIOD)
    replace_months(spark, raw, lake.silver, SILVER_SCHEMA, months, finish=cleaned, gather=gather)
    stored = read_table(spark, lake.silver, SILVER_SCHEMA).where(F.col(PERIOD).isin(months))
    runs = stored.groupBy(F.col(PERIOD).alias("month")).agg(F.count(F.lit(1)).alias("rows_written")).select(
        "month",
        "rows_written",
        F.concat(F.lit(f"{lake.silver}/{PERIOD}="), F.col("month")).alias("path"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
    )
    replace_months(spark, runs.select(*SILVER_RUN_SCHEMA.fieldNames()), lake.runs("bronze_to_silver"), SILVER_RUN_SCHEMA, months, "month")
    return stored


def write_quarantine(silver_months: DataFrame, lake: Lake, months: list[str]) -> None:
    """Store the lines whose USD value or date does not parse, per month."""
    rows = invalid_lines(silver_months).select(*QUARANTINE_SCHEMA.fieldNames())
    replace_months(silver_months.sparkSession, rows, lake.quarantine, QUARANTINE_SCHEMA, months)


def write_quality(silver_months: DataFrame, lake: Lake, months: list[str]) -> None:
    """Replace the quality report of each rebuilt month."""
    report = quality.quality_report(silver_months).select(*QUALITY_SCHEMA.fieldNames())
    replace_months(silver_months.sparkSession, report, lake.quality, QUALITY_SCHEMA, months)


def refresh_gold(silver_months: DataFrame, lake: Lake, months: list[str], run_ts: dt.datetime) -> None:
    """Refresh the month-partitioned report tables for ``months`` and rebuild
    the dimensions.

    Rows are stored sorted within each file by value, descending. The
    dimensions are rebuilt from small month-partitioned tables (exporter and
    destination totals, subheadings per month), and the silver row count from
    the per-month run records, so a batch's work follows the months it
    touched, not the size of silver.
    """
    spark = silver_months.sparkSession
    builders = {
        "monthly_totals": marts.monthly_totals,
        "exporter_month_totals": marts.exporter_month_totals,
        "destination_month_totals": marts.destination_month_totals,
        "products_by_month": lambda s: s.select("subpartida", PERIOD).distinct(),
    }
    sort_keys = {
        "monthly_totals": [F.desc_nulls_last("total_fob_usd")],
        "exporter_month_totals": [F.desc_nulls_last("total_fob")],
        "destination_month_totals": [F.desc_nulls_last("total_fob")],
        "products_by_month": [F.col("subpartida")],
    }

    def month_table(name: str) -> Callable[[], None]:
        schema = GOLD_MONTH_TABLES[name]
        rows = builders[name](silver_months).select(*schema.fieldNames())
        return lambda: replace_months(spark, rows, lake.gold(name), schema, months, order=sort_keys[name])

    run_concurrently([month_table(name) for name in builders])

    def exporter_dim() -> None:
        exporter_month = read_table(spark, lake.gold("exporter_month_totals"), EXPORTER_MONTH_SCHEMA)
        marts.dim_exporter_with_month(exporter_month).drop("name_month").write.mode("overwrite").parquet(lake.gold("dim_exporter"))

    def country_dim() -> None:
        destination_month = read_table(spark, lake.gold("destination_month_totals"), DESTINATION_MONTH_SCHEMA)
        marts.dim_country(destination_month).write.mode("overwrite").parquet(lake.gold("dim_country"))

    def product_dim() -> None:
        products = read_table(spark, lake.gold("products_by_month"), PRODUCTS_BY_MONTH_SCHEMA)
        marts.dim_product(products).write.mode("overwrite").parquet(lake.gold("dim_product"))

    def run_record() -> None:
        runs = read_table(spark, lake.runs("bronze_to_silver"), SILVER_RUN_SCHEMA)
        record = runs.agg(F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows_silver")).withColumn(
            "run_ts", F.lit(run_ts).cast("timestamp")
        )
        record.write.mode("overwrite").json(lake.runs("silver_to_gold"))

    run_concurrently([exporter_dim, country_dim, product_dim, run_record])


def run_concurrently(tasks: list[Callable[[], None]]) -> None:
    """Run independent Spark writes as concurrent jobs from driver threads.

    The jobs share the executors; on a large cluster each already fills it,
    on small inputs this removes the per-job latency from the critical path.
    The first failure is raised after all tasks finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        for future in futures:
            future.result()


def load(
    deliveries: Deliveries,
    lake: Lake,
    incoming_dir: str,
    batch_id: str | None = None,
    on_stage: StageHook | None = None,
    quarantine: bool = True,
    reports: bool = True,
) -> LoadResult:
    """Ingest every new file of ``deliveries`` and bring the lake up to date.

    Touched months (periods of newly accepted files) are rebuilt from all
    deliveries that stand: those in the ledger plus this batch's. When
    ``deliveries.lines`` is None (a real incoming folder), the lines of
    those files are decoded from their landed bronze copies.
    """
    spark = deliveries.files.sparkSession
    batch_id = batch_id or f"b{_now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    run_ts = _now()
    new_rows = ingest_new_files(deliveries, lake, incoming_dir, batch_id, run_ts)
    _notify(on_stage, "landed", batch_id)
    months = sorted(
        r[0] for r in new_rows.where(F.col("reject_reason").isNull()).select("yyyymm").distinct().collect()
    )
    first = landing.decisions(new_rows.where(F.col("reject_reason").isNull()), False, batch_id, run_ts)
    if months:
        ledger = landing.read_ledger(spark, lake).where(F.col("batch_id") != batch_id).unionByName(first)
        counted = reliable_checkpoint(landing.standing_files(ledger))
        silver_months = rebuild_silver(deliveries.lines, counted, lake, months, run_ts)
        _notify(on_stage, "silver", batch_id)
        if quarantine:
            write_quarantine(silver_months, lake, months)
        if reports:
            write_quality(silver_months, lake, months)
            _notify(on_stage, "quality", batch_id)
            refresh_gold(silver_months, lake, months, run_ts)
            _notify(on_stage, "gold", batch_id)
        landing.write_ledger(first, lake)
    landing.write_manifest(new_rows, lake)
    _notify(on_stage, "manifest", batch_id)
    return LoadResult(batch_id=batch_id, new_files=new_rows, months=months)


def reload_month(deliveries: Deliveries, lake: Lake, incoming_dir: str, month: str) -> None:
    """Reload one month from the latest delivery of each of its file names, for good.

    The latest-arriving accepted delivery of each name in ``deliveries`` replaces the one that stood (if it cannot be
    read, the name has no lines). That is written to the ledger first, so later loads of the month keep it, and one of
    them completes a reload that was stopped. The new deliveries are landed over the old copies; then the month's silver
    partition, quality report and report rows are replaced, or removed when no line remains. Other months are not touched.
    """
    spark = deliveries.files.sparkSession
    run_ts = _now()
    batch_id = f"reload-{month}-{run_ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    catalog = file_catalog(deliveries.files, deliveries.headers, incoming_dir)
    month_files = catalog.where(F.col("accepted") & (F.col("yyyymm") == month))
    latest = month_files.groupBy("source_name").agg(F.max(F.struct("arrival_ts", "file_id"))["file_id"].alias("file_id"))
    chosen = reliable_checkpoint(month_files.join(latest.select("file_id"), "file_id", "left_semi"))
    standing = landing.standing_files(landing.read_ledger(spark, lake)).select("file_id")
    changed = chosen.join(standing, "file_id", "left_anti").select("file_id", "yyyymm", "source_name", "source_path")
    landing.land_files(changed.join(deliveries.files.select("file_id", "content"), "file_id"), lake)
    landing.write_ledger(landing.decisions(chosen, True, batch_id, run_ts), lake)
    counted = reliable_checkpoint(landing.standing_files(landing.read_ledger(spark, lake)).where(F.col(PERIOD) == month))
    silver_month = rebuild_silver(deliveries.lines, counted, lake, [month], run_ts)
    write_quarantine(silver_month, lake, [month])
    write_quality(silver_month, lake, [month])
    refresh_gold(silver_month, lake, [month], run_ts)


def merge_exporter_month(stored: DataFrame, names: DataFrame, month: str) -> DataFrame:
    """Merge one month into a stored exporter dimension (upsert).

    ``names`` holds the raw ids and names of every month, such as the exporter totals per month, which a load keeps
    current; silver is not read. ``stored`` has nit_exportador, razon_social_exportador and name_month
    (the month the name came from). Only ids present in ``month`` change:
    the month's greatest non-NULL name wins when its month is not earlier
    than the stored one, so re-merging a month (after a reload) replaces
    what it supplied before. An id whose stored name came from ``month`` but
    which the month no longer names is recomputed from all months, and
    so is an id without a name that the month no longer has.
    Ids are matched NULL-safely: a NULL id is a dimension row of its own.
    """
    month_rows = names.where(F.col(PERIOD) == month)
    candidate = marts.dim_exporter_with_month(month_rows).select(
        F.col("nit_exportador").alias("c_nit"),
        F.col("razon_social_exportador").alias("c_name"),
        F.col("name_month").alias("c_month"),
        F.lit(True).alias("c_present"),
    )
    current = stored.select(
        F.col("nit_exportador").alias("s_nit"),
        F.col("razon_social_exportador").alias("s_name"),
        F.col("name_month").alias("s_month"),
        F.lit(True).alias("s_present"),
    )
    both = current.join(candidate, current["s_nit"].eqNullSafe(candidate["c_nit"]), "full")
    named = F.coalesce(F.col("c_present"), F.lit(False)) & F.col("c_name").isNotNull()
    take = named & (F.col("s_month").isNull() | (F.col("c_month") >= F.col("s_month")))
    gone = F.col("s_month").isNull() & F.col("c_present").isNull()
    stale = F.coalesce(F.col("s_present"), F.lit(False)) & (((F.col("s_month") == F.lit(month)) & ~named) | gone)
    merged = both.select(
        F.when(F.col("s_present"), F.col("s_nit")).otherwise(F.col("c_nit")).alias("nit_exportador"),
        F.when(take, F.col("c_name")).otherwise(F.col("s_name")).alias("razon_social_exportador"),
        F.when(take, F.col("c_month")).otherwise(F.col("s_month")).alias("name_month"),
        F.coalesce(stale, F.lit(False)).alias("_stale"),
    )
    stale_ids = merged.where("_stale").select("nit_exportador")
    recomputed = marts.dim_exporter_with_month(
        names.join(stale_ids, names["nit_exportador"].eqNullSafe(stale_ids["nit_exportador"]), "left_semi")
    )
    return merged.where(~F.col("_stale")).drop("_stale").unionByName(recomputed)
