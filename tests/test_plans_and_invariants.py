"""Plan shape and invariants that must hold whatever the data."""

import pytest
from pyspark.sql import functions as F

from tradelake import jobs
from tradelake.jobs import INCOMING_DIR
from tradelake.plans import batch
from tradelake.plans.storage import load_gold_tables, read_month, scratch_lake
from tradelake.plans.tables import SILVER_SCHEMA
from tradelake.sources.tables import read_deliveries
from tradelake.streaming.month_reports import delivered_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, sf01):
    lake = scratch_lake(spark, "plans")
    batch.load(read_deliveries(spark, sf01), lake, INCOMING_DIR)
    return lake


def test_month_read_prunes_partitions(spark, loaded):
    month = read_month(spark, loaded.silver, SILVER_SCHEMA, "202401")
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(ingest_month" in plan and "202401" in plan
    assert month.count() > 0


def test_gold_tables_load_lazily_and_missing_is_none(spark, loaded):
    tables = load_gold_tables(spark, loaded)
    assert all(t is not None for t in tables.values())
    assert all(t is None for t in load_gold_tables(spark, scratch_lake(spark, "empty")).values())


@pytest.mark.parametrize(
    "name",
    ["silver_lines", "monthly_totals", "pareto_curve",
     "top_exporters_each_month", "product_month_totals", "exporter_topk_shares", "duplicate_lines"],
)
def test_plans_stay_in_the_jvm(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_silver_scan_reads_no_file_bytes(spark, sf01):
    plan = _plan(jobs.silver_lines(spark, sf01))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "incoming_files" in line]
    assert scans and all("content" not in line.split("ReadSchema")[-1] for line in scans)


def test_dimension_keys_unique_and_curve_ends_at_one(spark, sf01):
    dim = jobs.dim_exporter(spark, sf01)
    assert dim.count() == dim.select("nit_exportador").distinct().count()
    curve = jobs.pareto_curve(spark, sf01).orderBy(F.desc("rank")).first()
    assert curve.cum_share == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = sorted(tuple(r) for r in jobs.pareto_curve(spark, sf01).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in jobs.pareto_curve(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_silver_rows_equal_lines_of_counted_files(spark, sf01):
    d = read_deliveries(spark, sf01)
    counted = jobs._catalog(d).where("counted").select("file_id")
    assert jobs.silver_lines(spark, sf01).count() == d.lines.join(counted, "file_id").count()


def test_delivered_lines_stay_where_they_are(spark, sf01):
    """However large the lines are, what is known of their files is sent to them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(delivered_lines(read_deliveries(spark, sf01)).where("is_line"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
