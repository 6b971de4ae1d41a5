"""Column names shared by every layer of the lake."""

from __future__ import annotations

# The thirteen raw text columns of a declaration line, in file order.
RAW_COLUMNS: tuple[str, ...] = (
    "numero_serie",
    "nit_exportador",
    "razon_social_exportador",
    "pais_destino_final",
    "subpartida",
    "valor_fob_usd",
    "valor_fob_pesos",
    "cantidad_unidades_fisicas",
    "fecha_declaracion_exportacion",
    "aduana",
    "modo_transporte",
    "descripcion_mercancia",
    "peso_bruto_kg",
)

# Raw text measures that the silver layer turns into numbers.
MEASURE_COLUMNS: tuple[str, ...] = (
    "valor_fob_usd",
    "valor_fob_pesos",
    "cantidad_unidades_fisicas",
)

DATE_COLUMN = "fecha_declaracion_exportacion"
PERIOD = "ingest_month"

# Silver columns in stored order (the load timestamp is added on write).
SILVER_COLUMNS: tuple[str, ...] = (
    "file_id",
    *RAW_COLUMNS,
    "valor_fob_usd_num",
    "valor_fob_pesos_num",
    "cantidad_unidades_fisicas_num",
    "fecha_declaracion_exportacion_parsed",
    PERIOD,
    "row_hash",
)
