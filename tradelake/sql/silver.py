"""Reference SQL for the delivery catalog and silver lines."""

from __future__ import annotations

from tradelake.functions.periods import MONTH_NUMBERS
from tradelake.schema import RAW_COLUMNS

_NAME = r"^[0-9]+_Exportaciones_([0-9]{4})_([A-Za-zÁÉÍÓÚáéíóúÑñ]+)\.(xlsx|csv)$"
_MONTH_CASE = "CASE word " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MONTH_NUMBERS.items()) + " END"


def strict_number(c: str) -> str:
    t = f"regexp_replace(replace({c}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), '[+-]?(nan|infinity)') THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _enc(c: str) -> str:
    return f"coalesce(CAST(length({c}) AS VARCHAR) || ':' || {c}, '-')"


# Per-file decisions: listing, period, first accepted delivery, readability, header collisions.
FILE_CATALOG_SQL = f"""
WITH named AS (
  SELECT file_id, arrival_ts, sheet_names, source_path, content,
         regexp_extract(source_path, '[^/]*$') AS source_name
  FROM incoming_files
), shaped AS (
  SELECT *,
    starts_with(source_path, '/data/incoming/') AND strpos(substr(source_path, 16), '/') = 0
      AND (lower(source_name) LIKE '%.xlsx' OR lower(source_name) LIKE '%.csv' OR lower(source_name) LIKE '%.parquet') AS listed,
    regexp_matches(source_name, '{_NAME}', 'i') AS good_shape,
    regexp_extract(source_name, '{_NAME}', 1, 'i') AS y,
    lower(regexp_extract(source_name, '{_NAME}', 2, 'i')) AS word
  FROM named
), periods AS (
  SELECT *, {_MONTH_CASE} AS m FROM shaped
), judged AS (
  SELECT *,
    CASE WHEN NOT good_shape THEN 'pattern' WHEN m IS NULL THEN 'unknown_month' END AS reject_reason
  FROM periods
), accepted AS (
  SELECT *, listed AND reject_reason IS NULL AS accepted,
         CASE WHEN reject_reason IS NULL THEN y || m END AS yyyymm
  FROM judged
), firsts AS (
  SELECT *, min(CASE WHEN accepted THEN arrival_ts END) OVER (PARTITION BY source_name) AS first_accepted
  FROM accepted
), header_names AS (
  SELECT DISTINCT file_id, position, lower(regexp_replace(header, '^\\s+|\\s+$', '', 'g')) AS column_name
  FROM file_headers
), collided AS (
  SELECT file_id FROM header_names WHERE column_name IS NOT NULL
  GROUP BY file_id, column_name HAVING count(*) > 1
)
SELECT *,
  listed AND (first_accepted IS NULL OR arrival_ts <= first_accepted) AS unseen,
  accepted AND lower(source_name) LIKE '%.xlsx' AND sheet_names IS NULL AS sheets_error,
  file_id IN (SELECT file_id FROM collided) AS header_collision,
  accepted AND arrival_ts <= first_accepted
    AND NOT (lower(source_name) LIKE '%.xlsx' AND sheet_names IS NULL)
    AND file_id NOT IN (SELECT file_id FROM collided) AS counted
FROM firsts
"""

# Silver lines of the counted files, parsed and hashed.
SILVER_LINES_SQL = f"""
WITH catalog AS ({FILE_CATALOG_SQL}),
lines AS (
  SELECT l.*, c.yyyymm AS ingest_month
  FROM declaration_lines l JOIN catalog c ON l.file_id = c.file_id AND c.counted
)
SELECT file_id, {", ".join(RAW_COLUMNS)},
  {strict_number("valor_fob_usd")} AS valor_fob_usd_num,
  {strict_number("valor_fob_pesos")} AS valor_fob_pesos_num,
  {strict_number("cantidad_unidades_fisicas")} AS cantidad_unidades_fisicas_num,
  {_date("fecha_declaracion_exportacion")} AS fecha_declaracion_exportacion_parsed,
  ingest_month,
  sha256(concat_ws('||', {", ".join(_enc(c) for c in [*sorted(RAW_COLUMNS), "ingest_month"])})) AS row_hash
FROM lines
"""

# Lenient USD reading of each silver line.
LENIENT_LINES_SQL = f"""
WITH silver AS ({SILVER_LINES_SQL}),
tok AS (
  SELECT *, coalesce(regexp_extract_all(replace(valor_fob_usd, ',', '.'), '[-+]?[0-9]*[.]?[0-9]+'), []) AS tokens
  FROM silver
)
SELECT *, coalesce(list_sum(list_transform(tokens, lambda x: CAST(x AS DOUBLE))), 0.0) AS amount,
       CAST(len(tokens) AS INTEGER) AS token_count
FROM tok
"""


def with_silver(select: str) -> str:
    """A statement over the silver lines, available as ``silver``."""
    return f"WITH silver AS ({SILVER_LINES_SQL})\n{select}"


def with_lenient(select: str) -> str:
    """A statement over silver lines with lenient amounts, available as ``lenient``."""
    return f"WITH lenient AS ({LENIENT_LINES_SQL})\n{select}"


def with_catalog(select: str) -> str:
    """A statement over the per-file catalog, available as ``catalog``."""
    return f"WITH catalog AS ({FILE_CATALOG_SQL})\n{select}"


def money(c: str) -> str:
    """A double rounded half-up to four places from its shortest decimal text."""
    return f"TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,4))"


def money_total(c: str) -> str:
    return f"CAST(sum({money(c)}) AS DOUBLE)"


PARSE_FOB_NUMBERS_SQL = f"""
SELECT file_id,
  valor_fob_usd, {strict_number("valor_fob_usd")} AS valor_fob_usd_num,
  valor_fob_pesos, {strict_number("valor_fob_pesos")} AS valor_fob_pesos_num,
  cantidad_unidades_fisicas, {strict_number("cantidad_unidades_fisicas")} AS cantidad_unidades_fisicas_num
FROM declaration_lines
"""

PARSE_DECLARATION_DATES_SQL = f"""
SELECT file_id, fecha_declaracion_exportacion,
  {_date("fecha_declaracion_exportacion")} AS fecha_declaracion_exportacion_parsed
FROM declaration_lines
"""

ROW_HASH_SQL = with_silver("SELECT file_id, ingest_month, row_hash FROM silver")

SILVER_ROWS_SQL = with_silver("SELECT * FROM silver")

LENIENT_AMOUNTS_SQL = with_lenient("SELECT file_id, ingest_month, valor_fob_usd, amount, token_count FROM lenient")

CONCATENATED_AMOUNT_ROWS_SQL = with_lenient(
    "SELECT file_id, ingest_month, valor_fob_usd, amount, token_count FROM lenient WHERE token_count > 1"
)

INVALID_LINES_SQL = with_silver("""
SELECT file_id, ingest_month, row_hash, 'amount' AS reason, valor_fob_usd AS raw_value
FROM silver WHERE valor_fob_usd IS NOT NULL AND valor_fob_usd_num IS NULL
UNION ALL
SELECT file_id, ingest_month, row_hash, 'date' AS reason, fecha_declaracion_exportacion AS raw_value
FROM silver WHERE fecha_declaracion_exportacion IS NOT NULL AND fecha_declaracion_exportacion_parsed IS NULL
""")

QUALITY_CHECKS_SQL = with_silver("""
SELECT ingest_month,
  count(*) AS rows,
  count_if(valor_fob_usd_num IS NULL) AS null_valorfob,
  count_if(valor_fob_usd_num < 0) AS negative_valorfob,
  count_if(coalesce(nit_exportador, '') = '') AS null_nit_exportador,
  CAST(count(DISTINCT numero_serie) + max(CASE WHEN numero_serie IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / count(*)
    AS numero_serie_unique_ratio
FROM silver GROUP BY ingest_month
""")

BRONZE_TO_SILVER_SQL = SILVER_ROWS_SQL
