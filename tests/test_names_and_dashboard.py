"""The history of exporter names and the dashboard tables, against plain Python over the reference silver lines."""

import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_connection
from tests.test_brute_force import _id_key, _name_key
from tests.test_firms import _money
from tradelake.plans import dashboard, exporter_names
from tradelake.plans.storage import Lake
from tradelake.plans.tables import NAME_SPANS_SCHEMA
from tradelake.sql.silver import with_silver


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _lines(folder, columns):
    return duck_connection(folder).execute(with_silver(f"SELECT {columns} FROM silver")).fetchall()


def test_history_of_names(spark, folder):
    counts = defaultdict(Counter)
    for month, nit, name in _lines(folder, "ingest_month, nit_exportador, razon_social_exportador"):
        if _id_key(nit) and _name_key(name):
            counts[_id_key(nit), month][_name_key(name)] += 1
    names = {key: max(found, key=lambda name: (found[name], name)) for key, found in counts.items()}
    expected = set()
    for exporter, own in groupby(sorted(names), key=lambda key: key[0]):
        spans = [[month for _, month in span] for _, span in groupby(own, key=names.get)]
        expected |= {(exporter, s[0], s[-1], names[exporter, s[0]], s is spans[-1]) for s in spans}
    found = [tuple(row) for row in exporter_names.exporter_name_history(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_spans_split_and_join(spark):
    def merged(history, lines):
        silver = spark.createDataFrame(lines, "ingest_month string, nit_exportador string, razon_social_exportador string")
        return exporter_names.merge_names(history, silver, [lines[0][0]])

    def spans(history):
        return sorted(tuple(row)[1:] for row in exporter_names.name_spans(history).collect())

    history = spark.createDataFrame([("1", "A", ["202501", "202504"])], NAME_SPANS_SCHEMA)
    split = merged(history, [("202502", "1", "b")])
    assert spans(split) == [("202501", "202501", "A", False), ("202502", "202502", "B", False), ("202504", "202504", "A", True)]
    assert spans(merged(split, [("202502", "1.0", " a. ")])) == [("202501", "202504", "A", True)]
    assert spans(merged(split, [("202502", "1", None)])) == [("202501", "202504", "A", True)]


def _product(raw):
    text = (raw or "").strip().removesuffix(".0")
    return ("0" + text if len(text) == 9 and text.isdecimal() else text) or None


def _country(raw):
    return " ".join(unicodedata.normalize("NFC", raw or "").upper().split()) or None


def test_dashboard_tables(spark, folder):
    lines, totals = Counter(), defaultdict(list)
    for month, nit, code, country, usd in _lines(folder, "ingest_month, nit_exportador, subpartida, pais_destino_final, valor_fob_usd_num"):
        group = month, _id_key(nit), _product(code), _country(country)
        lines[group] += 1
        totals[group].append(_money(usd))
    rows = dashboard.dashboard_star_schema(spark, folder).collect()
    assert len(rows) == len(lines)
    for r in rows:
        group = r.ingest_month, r.exporter, r.product, r.country
        values = [value for value in totals[group] if value is not None]
        assert r.lines == lines[group]
        assert r.total_fob == (float(sum(values, Decimal())) if values else None)
    for name in dashboard.DIMENSIONS:
        pairs = {(r[name], r[f"{name}_key"]) for r in rows}
        assert len(pairs) == len({member for member, _ in pairs}) == len({key for _, key in pairs})
        assert None not in {key for _, key in pairs}


def test_keys_stay_when_months_are_loaded_again(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    silver = spark.createDataFrame(
        [("202501", "1", "0102", "Perú", 1.0), ("202502", None, "", " perú ", None), ("202502", "2", "102030405", "CHILE", 2.5)],
        "ingest_month string, nit_exportador string, subpartida string, pais_destino_final string, valor_fob_usd_num double",
    )
    dashboard.refresh_dashboard(silver, lake, ["202501"])
    before = {name: set(dashboard.read_members(spark, lake, name).collect()) for name in dashboard.DIMENSIONS}
    for _ in range(2):
        dashboard.refresh_dashboard(silver, lake, ["202501", "202502"])
    after = {name: dashboard.read_members(spark, lake, name).collect() for name in dashboard.DIMENSIONS}
    assert all(before[name] < set(after[name]) for name in dashboard.DIMENSIONS)
    assert {name: len(after[name]) for name in after} == {"exporter": 3, "product": 3, "country": 2}
    dashboard.register_dashboard(spark, lake)
    assert spark.sql(dashboard.DASHBOARD_QUERY).agg(F.sum("lines")).first()[0] == 3
