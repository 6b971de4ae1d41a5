"""Storage-backed jobs write the lake and read back what the reference SQL states."""

import os

import pytest

from tests.compare import compare, duck_connection
from tradelake.sql import reports as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


def test_rerun_adds_nothing(spark, sf01):
    from tradelake.jobs import INCOMING_DIR
    from tradelake.plans import batch, landing
    from tradelake.plans.storage import scratch_lake
    from tradelake.sources.tables import read_deliveries

    lake = scratch_lake(spark, "rerun")
    d = read_deliveries(spark, sf01)
    first = batch.load(d, lake, INCOMING_DIR, batch_id="b1")
    second = batch.load(d, lake, INCOMING_DIR, batch_id="b2")
    assert first.new_files.count() > 0
    assert second.new_files.count() == 0 and second.months == []
    manifest = landing.read_manifest(spark, lake)
    assert manifest.count() == manifest.select("file_id").distinct().count()


def test_static_clear_removes_only_the_month(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from tradelake.plans.storage import replace_months

    schema = StructType([StructField("v", StringType()), StructField("ingest_month", StringType())])
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", "202401"), ("b", "202402")], schema).write.partitionBy("ingest_month").parquet(path)
    replace_months(spark, spark.createDataFrame([], schema), path, schema, ["202401"])
    rows = spark.read.schema(schema).parquet(path).collect()
    assert [(r.v, r.ingest_month) for r in rows] == [("b", "202402")]


def test_stored_dimensions_match_reference_sql(spark, sf01):
    from tradelake.jobs import INCOMING_DIR
    from tradelake.plans import batch
    from tradelake.plans.storage import load_gold_tables, scratch_lake
    from tradelake.sources.tables import read_deliveries

    lake = scratch_lake(spark, "dims")
    batch.load(read_deliveries(spark, sf01), lake, INCOMING_DIR, quarantine=False)
    gold = load_gold_tables(spark, lake)
    con = duck_connection(sf01)
    assert not compare(gold["dim_product"], con, R.DIM_PRODUCT_SQL)
    assert not compare(gold["dim_country"], con, R.DIM_COUNTRY_SQL)
    assert not compare(gold["dim_exporter"], con, R.DIM_EXPORTER_SQL)
