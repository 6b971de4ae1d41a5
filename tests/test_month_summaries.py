"""Summaries of month ranges stay within their stated error, and a reload replaces one month's summary only."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_connection
from tradelake.plans import month_summaries
from tradelake.plans.storage import Lake, read_table, replace_months
from tradelake.plans.tables import MONTH_SUMMARY_SCHEMA, SILVER_SCHEMA
from tradelake.sql.silver import with_silver


def check(rows, lines):
    """Compare ranges with the lines: (month, exporter id, value) each."""
    months = sorted({month for month, _, _ in lines})
    assert sorted((r.first_month, r.last_month) for r in rows) == [(a, b) for a in months for b in months if a <= b]
    for r in rows:
        own = [line for line in lines if r.first_month <= line[0] <= r.last_month]
        values = sorted(v for _, _, v in own if v is not None and math.isfinite(v))
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not values:
                assert got is None
                continue
            first, last = bisect_left(values, got) + 1, bisect_right(values, got)
            assert first <= last, "the quantile is one of the values"
            wanted = math.ceil(q * len(values))
            assert max(first - wanted, wanted - last, 0) <= max(1, 0.01 * len(values))
        exporters = len({e for _, e, _ in own if e})
        assert abs(r.approx_exporters - exporters) <= (0 if exporters < 100 else 0.05 * exporters)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_all_ranges_of_the_deliveries(spark, data_root, data):
    folder = f"{data_root}/{data}"
    lines = duck_connection(folder).execute(with_silver("SELECT ingest_month, nit_exportador, valor_fob_usd_num FROM silver")).fetchall()
    check(month_summaries.approx_month_range_summary(spark, folder).collect(), lines)


def test_only_the_reloaded_month_is_replaced(spark, scratch):
    lake = Lake(f"{scratch}/lake")

    def store(lines, months):
        rows = spark.createDataFrame(lines, "ingest_month string, nit_exportador string, valor_fob_usd_num double")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA if f.name not in rows.columns]
        silver = rows.select("*", *missing).select(*SILVER_SCHEMA.fieldNames())
        replace_months(spark, silver, lake.silver, SILVER_SCHEMA, months)

    def stored():
        return {r.ingest_month: r for r in read_table(spark, lake.gold("month_summaries"), MONTH_SUMMARY_SCHEMA).collect()}

    old = [("202401", f"e{i % 7}", float(i)) for i in range(5000)] + [("202403", None, None), ("202403", "", float("nan"))]
    february = [("202402", f"e{i}", -float(i)) for i in range(300)]
    store(old + february, ["202401", "202402", "202403"])
    month_summaries.refresh_summaries(spark, lake, ["202401", "202402", "202403"])
    check(month_summaries.range_summaries(spark, lake).collect(), old + february)
    before = stored()

    corrected = [("202402", "e1", 5.0), ("202402", "new", 6.0)]
    store(corrected, ["202402"])
    month_summaries.refresh_summaries(spark, lake, ["202402"])
    check(month_summaries.range_summaries(spark, lake).collect(), old + corrected)
    after = stored()
    assert (after["202401"], after["202403"]) == (before["202401"], before["202403"])

    store([], ["202402"])
    month_summaries.refresh_summaries(spark, lake, ["202402"])
    check(month_summaries.range_summaries(spark, lake).collect(), old)


def test_no_months(spark, scratch):
    assert month_summaries.range_summaries(spark, Lake(f"{scratch}/none")).count() == 0
