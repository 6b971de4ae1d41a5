"""Column functions on small hand-made values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelake.functions.dates import declaration_date
from tradelake.functions.hashing import row_hash
from tradelake.functions.numbers import lenient_amount, lenient_tokens, strict_number
from tradelake.functions.periods import file_period
from tradelake.functions.text import exporter_id_key, exporter_id_label, exporter_name_key, normalise_header
from tradelake.schema import RAW_COLUMNS


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_number(spark):
    values = ["1,234.50", "12,5", "1.234,56", " 7 ", "-3.25", "1e3", "10.5 20.5", "USD 40", "sin dato", "", None, "5d", "inf", "1_000"]
    got = _one(spark, values, strict_number)
    assert got[:6] == [1234.5, 125.0, 1.23456, 7.0, -3.25, 1000.0]
    assert got[6:] == [None] * 8
    nan = _one(spark, ["NaN", "-Infinity"], strict_number)
    assert nan[0] != nan[0] and nan[1] == float("-inf")


def test_lenient_amount(spark):
    values = ["1,234.50", "12,5", "1.234,56", "1e3", "10.5 20.5", "10-20", "USD 40", "NaN", "abc", "", None]
    amounts = _one(spark, values, lambda c: lenient_amount(lenient_tokens(c)))
    counts = _one(spark, values, lambda c: F.size(lenient_tokens(c)))
    assert amounts == pytest.approx([1.734, 12.5, 1.794, 4.0, 31.0, -10.0, 40.0, 0.0, 0.0, 0.0, 0.0])
    # The token pattern matches "1.234" and ".50" in "1.234.50": two tokens.
    assert counts == [2, 1, 2, 2, 2, 2, 1, 0, 0, 0, 0]


def test_declaration_date(spark):
    values = ["20250115", "2025-01-15", "20250230", "15/01/2025", "20250115.0", "2025-01-15 00:00:00", "2025-1-5", " 20250115", None]
    got = _one(spark, values, declaration_date)
    assert got == [dt.date(2025, 1, 15), dt.date(2025, 1, 15)] + [None] * 7


def test_file_period(spark):
    names = [
        "01_Exportaciones_2025_Enero.xlsx",
        "9_exportaciones_2024_SETIEMBRE.XLSX",
        "07_Exportaciones_2025_Marzo.xlsx",
        "01_Exportaciones_2025_January.xlsx",
        "Exportaciones_2025_Enero.xlsx",
        "01_Exportaciones_2025_Enero.csv",
        "01_Exportaciones_2025_Enero.parquet",
        "01_Exportaciones_Enero_2025.xlsx",
        None,
    ]
    rows = _one(spark, names, file_period)
    assert [(r.yyyymm, r.friendly_label, r.reject_reason) for r in rows] == [
        ("202501", "2025-01", None),
        ("202409", "2024-09", None),
        ("202503", "2025-03", None),
        (None, None, "unknown_month"),
        (None, None, "pattern"),
        ("202501", "2025-01", None),
        (None, None, "pattern"),
        (None, None, "pattern"),
        (None, None, "pattern"),
    ]


def test_exporter_id_label_and_key(spark):
    ids = ["900123456.0", "9.00123456E8", "12.5", "ABC", None, "", "   ", "900123456-3", " 900123456 "]
    assert _one(spark, ids, exporter_id_label) == [
        "900123456", "900123456", "12.5", "ABC", "sin_nit", "", "   ", "900123456-3", "900123456",
    ]
    assert _one(spark, ids, exporter_id_key) == [
        "900123456", "900123456", "12.5", "ABC", None, None, None, "900123456-3", "900123456",
    ]


def test_long_exporter_ids_keep_all_digits(spark):
    ids = ["1.2345678901234567E16", "1e40", "1.5e0", "-2E3", "0e99999999999", "1e400"]
    integers = ["12345678901234567", "1" + "0" * 40]
    assert _one(spark, ids, exporter_id_key) == [*integers, "1.5e0", "-2000", "0", "1e400"]
    assert _one(spark, ids, exporter_id_label) == [*integers, "1.5", "-2000", "0", "1e400"]


def test_exporter_name_key(spark):
    decomposed = "Plásticos  s.a.s. "
    got = _one(spark, [decomposed, "PLÁSTICOS SAS", None, " . "], exporter_name_key)
    assert got == ["PLÁSTICOS SAS", "PLÁSTICOS SAS", None, None]


def test_header_normalisation(spark):
    assert _one(spark, [" VALOR_FOB_USD ", "Nit_Exportador", "País Destino", None], normalise_header) == [
        "valor_fob_usd", "nit_exportador", "país destino", None,
    ]


def test_row_hash_tells_null_from_empty_and_is_stable(spark):
    base = {c: "x" for c in RAW_COLUMNS}
    rows = [dict(base, ingest_month="202401"), dict(base, aduana=None, ingest_month="202401"),
            dict(base, aduana="", ingest_month="202401"), dict(base, ingest_month="202401")]
    schema = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "ingest_month"])
    df = spark.createDataFrame([tuple(r[c] for c in [*RAW_COLUMNS, "ingest_month"]) for r in rows], schema)
    hashes = [r[0] for r in df.select(row_hash()).collect()]
    assert hashes[0] == hashes[3]
    assert len({hashes[0], hashes[1], hashes[2]}) == 3
    assert all(len(h) == 64 for h in hashes)
