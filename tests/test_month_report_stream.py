"""Streamed monthly reports equal those of a batch run, whatever the batches are and wherever a stop falls."""

import pytest
from pyspark.sql import functions as F

from tests.compare import compare, duck_connection
from tradelake.jobs import INCOMING_DIR
from tradelake.sources.tables import read_deliveries
from tradelake.sql.reports import STREAMING_MONTHLY_TOTALS_SQL
from tradelake.sql.silver import QUALITY_CHECKS_SQL
from tradelake.streaming import month_reports


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_streamed_reports_after_a_stop(spark, data_root, scratch, table):
    folder = f"{data_root}/{table}"
    lines = month_reports.delivered_lines(read_deliveries(spark, folder))
    cut = lines.agg(F.percentile_approx(F.unix_micros(F.col("arrival_ts").cast("timestamp")), 0.4)).first()[0]
    early = F.unix_micros(F.col("arrival_ts").cast("timestamp")) <= cut

    def run(on_batch=None):
        stream = month_reports.delivered_line_stream(spark, f"{scratch}/drops")
        month_reports.keep_month_sums(stream, f"{scratch}/state", f"{scratch}/checkpoint", INCOMING_DIR, 3, on_batch)

    def stop(epoch):
        raise Stop(f"made-up stop in batch {epoch}")

    lines.where(early).write.parquet(f"{scratch}/drops")
    run()
    lines.where(~early).write.mode("append").parquet(f"{scratch}/drops")
    with pytest.raises(Exception, match="made-up stop"):
        run(stop)
    run()
    con = duck_connection(folder)
    totals = month_reports.current_monthly_totals(spark, f"{scratch}/state")
    assert not compare(totals, con, STREAMING_MONTHLY_TOTALS_SQL)
    assert not compare(month_reports.current_quality_report(spark, f"{scratch}/state"), con, QUALITY_CHECKS_SQL)


def test_header_cells_are_judged_once_a_file(spark, sf01):
    lines = month_reports.delivered_lines(read_deliveries(spark, sf01)).where("is_line").coalesce(1)
    partial = month_reports._measured(lines, 3).mapInArrow(month_reports._add_up(3), month_reports.PARTIAL)
    kept = partial.agg(F.count("header_cells").alias("cells"), F.sum("rows").alias("lines")).first()
    files = lines.select("file_id").distinct().count()
    assert kept.lines == lines.count() and kept.cells < 3 * files * (2 + kept.lines // 10_000)
