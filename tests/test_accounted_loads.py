"""Sound loads, the account of files and the seasons of chapters, against their reference statements and after odd orders."""

import pytest
from pyspark.sql import functions as F

from tests.compare import compare, duck_connection
from tradelake.jobs import INCOMING_DIR
from tradelake.plans import batch, corrections, reconciliation, sound_loads
from tradelake.plans.storage import Lake
from tradelake.sources.tables import Deliveries, read_deliveries
from tradelake.sql import reports as R


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_seasons_of_chapters(spark, folder):
    result = corrections.seasons_of_chapters(spark, folder)
    assert not compare(result, duck_connection(folder), R.CHAPTER_SEASONALITY_SQL)


def test_seasons_without_lines(spark):
    empty = spark.createDataFrame([], "ingest_month string, hs2 string, total_fob double")
    assert corrections.chapter_seasonality(empty).collect() == []


def test_sound_files_load_alike_in_any_order(spark, folder, scratch):
    """The later deliveries come first, then the earlier ones, then all of them again."""
    d, lake = read_deliveries(spark, folder), Lake(f"{scratch}/lake")
    middle = d.files.agg(F.percentile_approx(F.unix_micros(F.col("arrival_ts").cast("timestamp")), 0.5)).first()[0]
    late = F.unix_micros(F.col("arrival_ts").cast("timestamp")) > middle
    for part in (d.files.where(late), d.files.where(~late), d.files):
        sound_loads.load_sound_files(Deliveries(files=part, headers=d.headers, lines=d.lines), lake, INCOMING_DIR)
    assert not compare(sound_loads.sound_load_report(spark, lake), duck_connection(folder), R.LOAD_SOUND_DELIVERIES_SQL)
    faults = {row[0] for row in sound_loads.read_judged(spark, lake).select("fault").distinct().collect()}
    assert faults <= {None, "unreadable", "header_collision", "missing_column"} and len(faults) > 1


def test_every_file_and_line_is_accounted_for(spark, folder):
    result = reconciliation.load_reconciliation(spark, folder)
    assert not compare(result, duck_connection(folder), R.LOAD_RECONCILIATION_SQL)
    assert result.agg(F.sum("lines")).first()[0] == read_deliveries(spark, folder).lines.count()


def test_a_lake_with_missing_lines_is_reported(spark, data_root, scratch):
    d, lake = read_deliveries(spark, f"{data_root}/sf0.001"), Lake(f"{scratch}/lake")
    some = Deliveries(files=d.files, headers=d.headers, lines=d.lines.where("nit_exportador IS NOT NULL"))
    batch.load(some, lake, INCOMING_DIR, quarantine=False)
    with pytest.raises(reconciliation.LakeDiffers, match="stored_lines"):
        reconciliation.reconcile(d, lake, INCOMING_DIR)
