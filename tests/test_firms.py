"""Firm-level reports against plain-Python sums over the identity clusters."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.compare import duck_connection
from tests.test_brute_force import _id_key
from tradelake import jobs
from tradelake.sql.silver import with_silver

COLUMNS = "nit_exportador, razon_social_exportador, ingest_month, pais_destino_final, substr(subpartida, 1, 2), valor_fob_usd_num"


def _money(value):
    if value is None or value != value or abs(value) == float("inf"):
        return None
    return Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _lines(spark, folder):
    clusters = {r.id_key: r.cluster_id for r in jobs.exporter_identity_clusters(spark, folder).collect()}
    for nit, *rest, value in duck_connection(folder).execute(with_silver(f"SELECT {COLUMNS} FROM silver")).fetchall():
        yield clusters.get(_id_key(nit)), *rest, _money(value)


def test_shares_of_firms(spark, sf01):
    totals = defaultdict(Counter)
    for firm, _, month, _, _, value in _lines(spark, sf01):
        totals[month][firm] += value or 0
    rows = jobs.exporter_month_topk_shares_by_name(spark, sf01).collect()
    assert {r.ingest_month for r in rows} == set(totals)
    for r in rows:
        whole = sum(totals[r.ingest_month].values())
        firms = sorted((t for firm, t in totals[r.ingest_month].items() if firm is not None), reverse=True)
        assert abs(r.month_total - float(whole)) < 1e-4
        for k in (1, 5, 10):
            assert abs(r[f"top{k}_share"] - float(sum(firms[:k]) / whole)) < 1e-9


def test_profiles_of_firms(spark, sf01):
    lines = defaultdict(list)
    for firm, *rest in _lines(spark, sf01):
        if firm is not None:
            lines[firm].append(rest)
    rows = {r.cluster_id: r for r in jobs.exporter_profiles(spark, sf01).collect()}
    assert rows.keys() == lines.keys()
    for firm, own in lines.items():
        r, months = rows[firm], {month for _, month, _, _, _ in own}
        named = max(((month, name) for name, month, _, _, _ in own if name is not None), default=(None, None))
        assert r.razon_social_exportador == named[1]
        assert (r.first_month, r.last_month, r.active_months, r.lines) == (min(months), max(months), len(months), len(own))
        values = [value for *_, value in own if value is not None]
        assert r.total_fob is None if not values else abs(r.total_fob - float(sum(values))) < 1e-4
        for place, main in ((2, r.main_destination), (3, r.main_hs2)):
            sums = Counter()
            for line in own:
                if line[place] is not None:
                    sums[line[place]] += line[4] or 0
            assert main == min(sums, key=lambda text: (-sums[text], text), default=None)
            assert place != 2 or r.destinations == len(sums)
