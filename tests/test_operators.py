"""Operators on small hand-built tables, checked against brute force."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tradelake.operators import  marts, quality, sketches
from tradelake.operators.ordered import max_of_strictly_earlier, rank_with_running_total
from tradelake.operators.periods import last_n_periods

EXPORTER_MONTH = "ingest_month string, nit_exportador string, razon_social_exportador string, total_fob double"


def test_rank_and_running_total_match_brute_force(spark):
    rng = random.Random(7)
    data = [(f"k{i:04d}", rng.choice([0, 1, 5, 10, 10, 250])) for i in range(500)]
    df = spark.createDataFrame(data, "k string, v int").withColumn("v", F.col("v").cast("decimal(38,4)"))
    ranked = rank_with_running_total(df, [F.desc("v"), F.col("k").asc()], "v", partitions=7).collect()
    expected = sorted(data, key=lambda r: (-r[1], r[0]))
    running = 0
    by_key = {r.k: r for r in ranked}
    for rank, (k, v) in enumerate(expected, start=1):
        running += v
        assert by_key[k].rank == rank and float(by_key[k].running_total) == running


def test_max_of_strictly_earlier_with_ties(spark):
    rng = random.Random(3)
    data = [(i, rng.randint(0, 40), f"{rng.randint(202301, 202312)}") for i in range(300)]
    df = spark.createDataFrame(data, "id int, t long, p string")
    got = {r.id: r.earlier_max for r in max_of_strictly_earlier(df, "t", "p", partitions=5).collect()}
    for i, t, _ in data:
        earlier = [p for _, t2, p in data if t2 < t]
        assert got[i] == (max(earlier) if earlier else None)


def test_last_n_periods_skips_gaps(spark):
    df = spark.createDataFrame([("202401",), ("202406",), ("202501",), ("202501",)], "ingest_month string")
    assert [(r.position, r.ingest_month) for r in last_n_periods(df, 2).collect()] == [(1, "202501"), (2, "202406")]


def test_quality_ratio_counts_null_once(spark):
    schema = "ingest_month string, numero_serie string, valor_fob_usd_num double, nit_exportador string"
    rows = [("202401", "a", 1.0, "1"), ("202401", "a", -1.0, ""), ("202401", None, None, None), ("202401", None, float("nan"), "  ")]
    r = quality.quality_report(spark.createDataFrame(rows, schema)).collect()[0]
    assert (r.rows, r.null_valorfob, r.negative_valorfob, r.null_nit_exportador) == (4, 1, 1, 2)
    assert r.numero_serie_unique_ratio == 0.5


def test_dim_exporter_latest_non_null_name(spark):
    schema = "ingest_month string, nit_exportador string, razon_social_exportador string"
    rows = [("202401", "1", "OLD"), ("202402", "1", None), ("202402", "1", "NEW"), ("202402", "1", "AAA"), (None, None, None)]
    dim = {r.nit_exportador: r.razon_social_exportador for r in marts.dim_exporter(spark.createDataFrame(rows, schema)).collect()}
    assert dim == {"1": "NEW", None: None}


def test_approx_distinct_is_exact_for_small_counts(spark):
    rows = [("202401", f"id{i % 73}") for i in range(500)] + [("202401", ""), ("202401", None)]
    got = sketches.approx_distinct_exporters(spark.createDataFrame(rows, "ingest_month string, nit_exportador string")).collect()
    assert got[0].approx_exporters == 73


def test_approx_quantiles_within_rank_bound(spark):
    rng = random.Random(5)
    values = [rng.uniform(0, 1000) for _ in range(2000)] + [float("nan"), None, float("inf")]
    df = spark.createDataFrame([("202401", v) for v in values], "ingest_month string, valor_fob_usd_num double")
    r = sketches.approx_line_value_quantiles(df).collect()[0]
    finite = sorted(v for v in values[:2000])
    assert r.n == 2000
    for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        rank = finite.index(got) + 1
        assert abs(rank - -(-q * 2000 // 1)) <= 0.01 * 2000


def test_subtotals_share_lines_out_to_as_many_tasks_as_they_need(spark):
    """Made-up lines. All lines of an exporter are in one partition, and the number of partitions follows the lines."""
    rng = random.Random(5)
    values = [("202401", "202402", None), ("0101", "0201", "0202", None), ("PE", "EC", None), ("1", "2", "3", "", None)]
    rows = [tuple(map(rng.choice, values)) + (float(i),) for i in range(400)]
    silver = spark.createDataFrame(
        rows, "ingest_month string, subpartida string, pais_destino_final string, nit_exportador string, valor_fob_usd_num double"
    )
    cubed = marts.trade_subtotals(silver, lines_per_task=10)
    assert ", 40), REPARTITION_BY_NUM" in cubed._jdf.queryExecution().executedPlan().toString()
    want = defaultdict(lambda: [0, set(), 0.0])
    for month, code, destination, nit, usd in rows:
        for level in range(8):
            group = [v if level >> b & 1 else None for b, v in enumerate((month, code and code[:2], destination))]
            names = "+".join(n for b, n in enumerate(("month", "hs2", "destination")) if level >> b & 1) or "total"
            found = want[names, *group]
            found[0] += 1
            found[1] |= {nit} - {"", None}
            found[2] += usd
    assert {tuple(r)[:4]: tuple(r)[4:] for r in cubed.collect()} == {k: (n, len(ids), total) for k, (n, ids, total) in want.items()}
