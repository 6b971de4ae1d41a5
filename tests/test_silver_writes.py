"""What silver sends through a shuffle when its months are written."""

import datetime as dt

from pyspark.sql import functions as F

from tradelake.plans import batch, storage
from tradelake.plans.storage import Lake
from tradelake.schema import PERIOD, RAW_COLUMNS


def test_derived_columns_are_computed_behind_the_shuffle(spark, scratch, monkeypatch):
    sent, replace = [], batch.replace_months

    def noted(session, rows, path, *others, **named):
        sent.append((path, rows.columns))
        replace(session, rows, path, *others, **named)

    monkeypatch.setattr(batch, "replace_months", noted)
    lines = spark.createDataFrame([(1, *["5"] * len(RAW_COLUMNS))], f"file_id long, {', '.join(f'{c} string' for c in RAW_COLUMNS)}")
    counted = spark.createDataFrame([(1, "a.csv", "202401")], f"file_id long, source_name string, {PERIOD} string")
    lake = Lake(scratch)
    silver = batch.rebuild_silver(lines, counted, lake, ["202401"], dt.datetime(2024, 2, 1))
    assert dict(sent)[lake.silver] == ["file_id", *RAW_COLUMNS, PERIOD]
    row = silver.first()
    assert (row.valor_fob_usd_num, len(row.row_hash), row[PERIOD]) == (5.0, 64, "202401")


def test_lines_of_a_table_are_written_by_the_tasks_that_read_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "OPEN_MONTHS", 2)  # fewer than the months of a task
    months = [f"2024{m:02d}" for m in range(1, 6)]
    rows = [(k, *["5"] * len(RAW_COLUMNS)) for _ in range(3) for k in range(5)]
    lines = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), f"file_id long, {', '.join(f'{c} string' for c in RAW_COLUMNS)}"
    )
    counted = spark.createDataFrame(
        [(k, f"{m}.csv", m) for k, m in enumerate(months)], f"file_id long, source_name string, {PERIOD} string"
    )
    silver = batch.rebuild_silver(lines, counted, Lake(scratch), months, dt.datetime(2024, 6, 1))
    read_back = silver.select(PERIOD, "file_id", "row_hash", F.input_file_name().alias("file"))
    written = read_back.groupBy(PERIOD, "file_id").agg(F.count("row_hash"), F.count_distinct("file"))
    assert sorted(map(tuple, written.collect())) == [(m, k, 3, 3) for k, m in enumerate(months)]
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
