"""Declared schemas of the stored lake tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tradelake.schema import RAW_COLUMNS


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SILVER_SCHEMA = _s(
    ("file_id", LongType()),
    *[(c, StringType()) for c in RAW_COLUMNS],
    ("valor_fob_usd_num", DoubleType()),
    ("valor_fob_pesos_num", DoubleType()),
    ("cantidad_unidades_fisicas_num", DoubleType()),
    ("fecha_declaracion_exportacion_parsed", DateType()),
    ("row_hash", StringType()),
    ("ingest_ts", TimestampType()),
    ("ingest_month", StringType()),
)

SHEET_TYPE = ArrayType(_s(("sheet_name", StringType()), ("sample_rows", LongType())))

MANIFEST_SCHEMA = _s(
    ("file_id", LongType()),
    ("source_name", StringType()),
    ("source_path", StringType()),
    ("dest_path", StringType()),
    ("year", StringType()),
    ("month", StringType()),
    ("yyyymm", StringType()),
    ("friendly_label", StringType()),
    ("reject_reason", StringType()),
    ("checksum_sha256", StringType()),
    ("size_bytes", LongType()),
    ("sheets_error", BooleanType()),
    ("header_collision", BooleanType()),
    ("sheets", SHEET_TYPE),
    ("problem", StringType()),  # why an accepted file has no lines in silver
    ("arrival_ts", TimestampType()),
    ("ingest_ts", TimestampType()),
    ("batch_id", StringType()),
)

# Which delivery of a file name stands, decided when it is first loaded and again by every reload.
LEDGER_SCHEMA = _s(
    ("source_name", StringType()),
    ("ingest_month", StringType()),
    ("file_id", LongType()),
    ("counts", BooleanType()),
    ("reload", BooleanType()),
    ("decided_ts", TimestampType()),
    ("batch_id", StringType()),
)

# Every accepted delivery and what is wrong with it, for loads that take the first sound one of each name.
JUDGED_SCHEMA = _s(
    ("file_id", LongType()),
    ("source_name", StringType()),
    ("arrival_ts", TimestampNTZType()),
    ("fault", StringType()),
    ("ingest_month", StringType()),
)

QUALITY_SCHEMA = _s(
    ("rows", LongType()),
    ("null_valorfob", LongType()),
    ("negative_valorfob", LongType()),
    ("null_nit_exportador", LongType()),
    ("numero_serie_unique_ratio", DoubleType()),
    ("ingest_month", StringType()),
)

MONTHLY_TOTALS_SCHEMA = _s(("total_fob_usd", DoubleType()), ("ingest_month", StringType()))
EXPORTER_MONTH_SCHEMA = _s(
    ("nit_exportador", StringType()),
    ("razon_social_exportador", StringType()),
    ("total_fob", DoubleType()),
    ("ingest_month", StringType()),
)
DESTINATION_MONTH_SCHEMA = _s(("pais_destino_final", StringType()), ("total_fob", DoubleType()), ("ingest_month", StringType()))
DIM_EXPORTER_SCHEMA = _s(("nit_exportador", StringType()), ("razon_social_exportador", StringType()))
# The same with the month each name came from, which merging a month needs.
EXPORTER_NAMES_SCHEMA = _s(*((f.name, f.dataType) for f in DIM_EXPORTER_SCHEMA), ("name_month", StringType()))
DIM_COUNTRY_SCHEMA = _s(("pais_destino_final", StringType()))
DIM_PRODUCT_SCHEMA = _s(("subpartida", StringType()), ("hs2", StringType()))
SILVER_RUN_SCHEMA = _s(
    ("rows_written", LongType()), ("path", StringType()), ("run_ts", TimestampType()), ("month", StringType())
)
QUARANTINE_SCHEMA = _s(
    ("file_id", LongType()),
    ("row_hash", StringType()),
    ("reason", StringType()),
    ("raw_value", StringType()),
    ("ingest_month", StringType()),
)

PRODUCTS_BY_MONTH_SCHEMA = _s(("subpartida", StringType()), ("ingest_month", StringType()))

MONTH_SUMMARY_SCHEMA = _s(
    ("n", LongType()), ("usd_sketch", BinaryType()), ("exporter_sketch", BinaryType()), ("ingest_month", StringType())
)

# A name that an exporter id carried, with the months in which it did.
NAME_SPANS_SCHEMA = _s(("id_key", StringType()), ("name_key", StringType()), ("months", ArrayType(StringType())))

MEMBERS_SCHEMA = _s(("key", LongType()), ("member", StringType()))
DASHBOARD_FACTS_SCHEMA = _s(
    ("exporter_key", LongType()),
    ("product_key", LongType()),
    ("country_key", LongType()),
    ("lines", LongType()),
    ("total_fob", DoubleType()),
    ("ingest_month", StringType()),
)

# Month-partitioned gold tables: name -> schema.
GOLD_MONTH_TABLES = {
    "monthly_totals": MONTHLY_TOTALS_SCHEMA,
    "exporter_month_totals": EXPORTER_MONTH_SCHEMA,
    "destination_month_totals": DESTINATION_MONTH_SCHEMA,
    "products_by_month": PRODUCTS_BY_MONTH_SCHEMA,
}
