"""Approximate dashboards stay within their stated error on the real tables."""

import math

from tests.compare import duck_connection
from tradelake import jobs
from tradelake.sql.silver import with_silver


def test_distinct_exporters_within_five_percent(spark, sf01):
    con = duck_connection(sf01)
    exact = dict(con.execute(with_silver(
        "SELECT ingest_month, count(DISTINCT nit_exportador) FILTER (WHERE coalesce(nit_exportador, '') <> '') FROM silver GROUP BY 1"
    )).fetchall())
    got = {r.ingest_month: r.approx_exporters for r in jobs.approx_distinct_exporters_by_month(spark, sf01).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_value_quantiles_within_rank_bound(spark, sf01):
    con = duck_connection(sf01)
    values = {}
    for month, v in con.execute(with_silver(
        "SELECT ingest_month, valor_fob_usd_num FROM silver WHERE isfinite(valor_fob_usd_num)"
    )).fetchall():
        values.setdefault(month, []).append(v)
    for r in jobs.approx_line_value_quantiles(spark, sf01).collect():
        data = sorted(values.get(r.ingest_month, []))
        assert r.n == len(data)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not data:
                assert got is None
                continue
            target = math.ceil(q * len(data))
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(data) + 1e-9
