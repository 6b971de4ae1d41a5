"""Queries without reference SQL, checked against plain-Python brute force."""

import re
import unicodedata

from tests.compare import duck_connection
from tradelake import jobs
from tradelake.sql.silver import with_silver

_EXPONENT = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+$")
_NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _id_key(raw):
    if raw is None:
        return None
    text = raw.strip(" ")
    if text == "":
        return None
    if _EXPONENT.match(text) and float(text).is_integer():
        return str(int(float(text)))
    return text[:-2] if text.endswith(".0") else text


def _name_key(raw):
    if raw is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", raw).upper().replace(".", "").split())
    return text or None


def _label(raw):
    if raw is None:
        return "sin_nit"
    text = raw.strip()
    if _NUMBER.match(text):
        value = float(text)
        if value.is_integer():
            return str(int(value))
        return repr(value)
    return raw


def _silver_pairs(sf01):
    con = duck_connection(sf01)
    return con.execute(with_silver("SELECT nit_exportador, razon_social_exportador FROM silver")).fetchall()


def test_identity_clusters_match_union_find(spark, sf01):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = set()
    for nit, name in _silver_pairs(sf01):
        key = _id_key(nit)
        if key is None:
            continue
        ids.add(key)
        parent.setdefault(("i", key), ("i", key))
        name_key = _name_key(name)
        if name_key is not None:
            parent.setdefault(("n", name_key), ("n", name_key))
            union(("i", key), ("n", name_key))
    members = {}
    for key in ids:
        members.setdefault(find(("i", key)), []).append(key)
    expected = {}
    for group in members.values():
        for key in group:
            expected[key] = (min(group), len(group))
    got = {r.id_key: (r.cluster_id, r.cluster_size) for r in jobs.exporter_identity_clusters(spark, sf01).collect()}
    assert got == expected


def test_id_labels_follow_the_rule(spark, sf01):
    rows = jobs.exporter_id_labels(spark, sf01).collect()
    assert rows
    for r in rows:
        assert r.label == _label(r.nit_exportador), r
