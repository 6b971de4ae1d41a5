"""Reference SQL for the gold tables, analyses and diagnostics."""

from __future__ import annotations

from tradelake.sql.silver import FILE_CATALOG_SQL, INVALID_LINES_SQL, money, money_total, strict_number, with_catalog, with_lenient, with_silver

_USD = money_total("valor_fob_usd_num")

MONTHLY_TOTALS_SQL = with_silver(f"SELECT ingest_month, {_USD} AS total_fob_usd FROM silver GROUP BY 1")

EXPORTER_MONTH_TOTALS_SQL = with_silver(
    f"SELECT ingest_month, nit_exportador, razon_social_exportador, {_USD} AS total_fob FROM silver GROUP BY 1, 2, 3"
)

DESTINATION_MONTH_TOTALS_SQL = with_silver(
    f"SELECT ingest_month, pais_destino_final, {_USD} AS total_fob FROM silver GROUP BY 1, 2"
)

HS2_MONTH_TOTALS_SQL = with_silver(
    f"SELECT ingest_month, substr(subpartida, 1, 2) AS hs2, {_USD} AS total_fob, count(*) AS lines FROM silver GROUP BY 1, 2"
)

DIM_EXPORTER_SQL = with_silver("""
SELECT nit_exportador,
  max(razon_social_exportador) FILTER (WHERE razon_social_exportador IS NOT NULL AND ingest_month = best_month)
    AS razon_social_exportador
FROM (
  SELECT *, max(CASE WHEN razon_social_exportador IS NOT NULL THEN ingest_month END)
              OVER (PARTITION BY nit_exportador) AS best_month
  FROM silver
) GROUP BY nit_exportador
""")

DIM_COUNTRY_SQL = with_silver("SELECT DISTINCT pais_destino_final FROM silver")

DIM_PRODUCT_SQL = with_silver("SELECT DISTINCT subpartida, substr(subpartida, 1, 2) AS hs2 FROM silver")

_EXPORTER_MONTH = f"""exporter_month AS (
  SELECT ingest_month, nit_exportador, razon_social_exportador, {_USD} AS total_fob FROM silver GROUP BY 1, 2, 3
)"""

TOP_EXPORTERS_LATEST_MONTH_SQL = with_silver(f""", {_EXPORTER_MONTH}
SELECT CAST(row_number() OVER (ORDER BY coalesce(total_fob, 0) DESC, nit_exportador ASC NULLS LAST,
         razon_social_exportador ASC NULLS LAST) AS INTEGER) AS rank,
       nit_exportador, coalesce(razon_social_exportador, 'sin_nombre') AS company_label,
       coalesce(total_fob, 0.0) AS total_fob
FROM exporter_month WHERE ingest_month = (SELECT max(ingest_month) FROM exporter_month)
ORDER BY rank LIMIT 10
""")

MONTHLY_FOB_SERIES_SQL = with_silver(
    f"SELECT ingest_month, coalesce({_USD}, 0.0) AS total_fob_usd FROM silver GROUP BY 1 ORDER BY 1"
)

TOP_DESTINATIONS_LAST_6_MONTHS_SQL = with_silver(f""", dm AS (
  SELECT ingest_month, pais_destino_final, {_USD} AS total_fob FROM silver GROUP BY 1, 2
), recent AS (
  SELECT DISTINCT ingest_month FROM dm ORDER BY ingest_month DESC LIMIT 6
), totals AS (
  SELECT pais_destino_final, coalesce({money_total("total_fob")}, 0.0) AS total_fob
  FROM dm WHERE ingest_month IN (SELECT ingest_month FROM recent) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_fob DESC, pais_destino_final ASC NULLS LAST) AS INTEGER) AS rank,
       pais_destino_final, total_fob
FROM totals ORDER BY rank LIMIT 15
""")

LATEST_PERIOD_SQL = with_silver("SELECT max(ingest_month) AS ingest_month FROM silver")

TOP_PRODUCTS_SQL = with_lenient(f""", pm AS (
  SELECT ingest_month, subpartida, coalesce({money_total("amount")}, 0.0) AS v
  FROM lenient WHERE subpartida IS NOT NULL GROUP BY 1, 2
), t AS (SELECT subpartida, sum({money("v")}) AS total FROM pm GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, subpartida) AS INTEGER) AS rank, subpartida,
       CAST(total AS DOUBLE) AS valor_fob_usd
FROM t ORDER BY total DESC, subpartida LIMIT 10
""")

LAST_N_PERIODS_SQL = with_silver("""
SELECT CAST(row_number() OVER (ORDER BY ingest_month DESC) AS INTEGER) AS position, ingest_month
FROM (SELECT DISTINCT ingest_month FROM silver) ORDER BY ingest_month DESC LIMIT 6
""")

PARETO_CURVE_SQL = with_silver(f""", {_EXPORTER_MONTH}, recent AS (
  SELECT DISTINCT ingest_month FROM exporter_month ORDER BY ingest_month DESC LIMIT 12
), totals AS (
  SELECT nit_exportador, razon_social_exportador,
         coalesce(sum({money("total_fob")}), 0) AS total_dec
  FROM exporter_month
  WHERE ingest_month IN (SELECT ingest_month FROM recent)
    AND nit_exportador IS NOT NULL AND razon_social_exportador IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(total_dec) OVER (w ROWS UNBOUNDED PRECEDING) AS running,
         sum(total_dec) OVER () AS grand
  FROM totals
  WINDOW w AS (ORDER BY total_dec DESC, nit_exportador ASC NULLS LAST, razon_social_exportador ASC NULLS LAST)
)
SELECT CAST(rank AS INTEGER) AS rank, nit_exportador, razon_social_exportador, CAST(total_dec AS DOUBLE) AS total_fob,
       CASE WHEN grand <> 0 THEN CAST(running AS DOUBLE) / CAST(grand AS DOUBLE) END AS cum_share
FROM ranked
""")

EXPORTER_CONCENTRATION_LAST_12_MONTHS_SQL = f"SELECT * FROM ({PARETO_CURVE_SQL}) WHERE rank <= 20"

TOP_EXPORTERS_EACH_MONTH_SQL = with_silver(f""", {_EXPORTER_MONTH}, ranked AS (
  SELECT *, coalesce(total_fob, 0.0) AS value,
    row_number() OVER (PARTITION BY ingest_month ORDER BY coalesce(total_fob, 0.0) DESC,
      nit_exportador ASC NULLS LAST, razon_social_exportador ASC NULLS LAST) AS rank,
    sum({money("total_fob")}) OVER (PARTITION BY ingest_month) AS month_total
  FROM exporter_month
)
SELECT ingest_month, CAST(rank AS INTEGER) AS rank, nit_exportador, razon_social_exportador, value AS total_fob,
  CASE WHEN coalesce(month_total, 0) <> 0 THEN value / CAST(month_total AS DOUBLE) END AS share
FROM ranked WHERE rank <= 10
""")

PRODUCT_MONTH_TOTALS_SQL = with_lenient(f"""
SELECT ingest_month, subpartida, coalesce({money_total("amount")}, 0.0) AS valor_fob_usd
FROM lenient WHERE subpartida IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_TRENDS_TOP10_SQL = with_lenient(f""", pm AS (
  SELECT ingest_month, subpartida, coalesce({money_total("amount")}, 0.0) AS valor_fob_usd
  FROM lenient WHERE subpartida IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT subpartida FROM pm GROUP BY subpartida
  ORDER BY sum({money("valor_fob_usd")}) DESC, subpartida ASC LIMIT 10
), months AS (
  SELECT DISTINCT ingest_month FROM pm WHERE subpartida IN (SELECT subpartida FROM top)
)
SELECT t.subpartida, m.ingest_month, coalesce(pm.valor_fob_usd, 0.0) AS valor_fob_usd
FROM top t CROSS JOIN months m
LEFT JOIN pm ON pm.subpartida = t.subpartida AND pm.ingest_month = m.ingest_month
""")

MONTHLY_FOB_MOVING_AVERAGE_SQL = with_silver(f""", mt AS (
  SELECT ingest_month, coalesce({_USD}, 0.0) AS total_fob_usd,
         CAST(substr(ingest_month, 1, 4) AS INTEGER) * 12 + CAST(substr(ingest_month, 5, 2) AS INTEGER) AS i
  FROM silver GROUP BY 1
)
SELECT a.ingest_month, a.total_fob_usd, CAST(count(*) AS INTEGER) AS window_months,
       CAST(sum({money("b.total_fob_usd")}) AS DOUBLE) / count(*) AS moving_avg
FROM mt a JOIN mt b ON b.i BETWEEN a.i - 2 AND a.i
GROUP BY a.ingest_month, a.total_fob_usd
""")

DESTINATION_LINE_AVERAGE_SQL = with_silver(f"""
SELECT ingest_month, pais_destino_final, count(*) AS lines,
  count_if(coalesce(isfinite(valor_fob_usd_num), false)) AS valued_lines,
  {_USD} AS total_fob,
  CASE WHEN count_if(coalesce(isfinite(valor_fob_usd_num), false)) > 0
       THEN {_USD} / count_if(coalesce(isfinite(valor_fob_usd_num), false)) END AS avg_fob
FROM silver GROUP BY 1, 2
""")

DECLARATION_DATE_LAG_SQL = with_silver("""
SELECT ingest_month,
  CAST(CAST(substr(ingest_month, 1, 4) AS INTEGER) * 12 + CAST(substr(ingest_month, 5, 2) AS INTEGER)
       - (year(fecha_declaracion_exportacion_parsed) * 12 + month(fecha_declaracion_exportacion_parsed)) AS INTEGER)
    AS lag_months,
  count(*) AS lines
FROM silver GROUP BY 1, 2
""")

DUPLICATE_LINES_SQL = with_silver("""
SELECT ingest_month, row_hash, count(*) AS copies, count(DISTINCT file_id) AS files
FROM silver GROUP BY 1, 2 HAVING count(*) >= 2
""")

PARSER_DISAGREEMENT_SQL = with_lenient(f"""
SELECT ingest_month, count(*) AS lines,
  count_if(valor_fob_usd_num IS NULL) AS strict_null,
  count_if(valor_fob_usd_num IS NULL OR isnan(valor_fob_usd_num)
           OR abs(valor_fob_usd_num - amount) > 1e-6 * greatest(1.0, abs(amount))) AS disagree,
  {money_total("valor_fob_usd_num")} AS strict_total,
  coalesce({money_total("amount")}, 0.0) AS lenient_total
FROM lenient GROUP BY 1
""")

EXPORTER_NAME_VARIANTS_SQL = with_silver("""
SELECT nit_exportador, count(DISTINCT razon_social_exportador) AS name_count,
  list_sort(list(DISTINCT razon_social_exportador) FILTER (WHERE razon_social_exportador IS NOT NULL)) AS names,
  count(*) AS lines
FROM silver WHERE coalesce(nit_exportador, '') <> ''
GROUP BY 1 HAVING count(DISTINCT razon_social_exportador) >= 2
""")

NEW_EXPORTERS_BY_MONTH_SQL = with_silver("""
, pairs AS (
  SELECT DISTINCT ingest_month, nit_exportador FROM silver WHERE coalesce(nit_exportador, '') <> ''
), firsts AS (
  SELECT *, min(ingest_month) OVER (PARTITION BY nit_exportador) AS first_month FROM pairs
)
SELECT m.ingest_month, count(f.nit_exportador) AS active,
       count_if(f.first_month = f.ingest_month) AS new,
       count(f.nit_exportador) - count_if(f.first_month = f.ingest_month) AS returning
FROM (SELECT DISTINCT ingest_month FROM silver) m LEFT JOIN firsts f USING (ingest_month)
GROUP BY 1
""")

EXPORTER_TOPK_SHARES_SQL = with_silver(f"""
, mt AS (
  SELECT ingest_month, coalesce(sum({money("valor_fob_usd_num")}), 0) AS month_total FROM silver GROUP BY 1
), ids AS (
  SELECT ingest_month, nit_exportador, coalesce(sum({money("valor_fob_usd_num")}), 0) AS t
  FROM silver WHERE coalesce(nit_exportador, '') <> '' GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ingest_month ORDER BY t DESC, nit_exportador) AS r FROM ids
), top AS (
  SELECT ingest_month, sum(t) FILTER (WHERE r <= 1) AS t1, sum(t) FILTER (WHERE r <= 5) AS t5,
         sum(t) FILTER (WHERE r <= 10) AS t10
  FROM ranked GROUP BY 1
)
SELECT mt.ingest_month, CAST(month_total AS DOUBLE) AS month_total,
  CASE WHEN month_total <> 0 THEN CAST(coalesce(t1, 0) AS DOUBLE) / CAST(month_total AS DOUBLE) END AS top1_share,
  CASE WHEN month_total <> 0 THEN CAST(coalesce(t5, 0) AS DOUBLE) / CAST(month_total AS DOUBLE) END AS top5_share,
  CASE WHEN month_total <> 0 THEN CAST(coalesce(t10, 0) AS DOUBLE) / CAST(month_total AS DOUBLE) END AS top10_share
FROM mt LEFT JOIN top USING (ingest_month)
""")

CONCENTRATION_ALERT_SQL = f"""
WITH shares AS ({EXPORTER_TOPK_SHARES_SQL}), lagged AS (
  SELECT ingest_month, top10_share, lag(top10_share) OVER (ORDER BY ingest_month) AS previous_share,
         row_number() OVER (ORDER BY ingest_month) AS n
  FROM shares
)
SELECT ingest_month, top10_share, previous_share, top10_share - previous_share AS change,
       coalesce(top10_share - previous_share > 0.05, false) AS alert
FROM lagged WHERE n > 1
"""

APPROX_TOP_PRODUCTS_SQL = with_silver("""
, c AS (SELECT subpartida, count(*) AS approx_lines FROM silver WHERE subpartida IS NOT NULL GROUP BY 1)
SELECT subpartida, approx_lines, approx_lines / sum(approx_lines) OVER () AS share
FROM c QUALIFY approx_lines / sum(approx_lines) OVER () >= 0.01
""")

# --- file jobs -----------------------------------------------------------------

LIST_INCOMING_FILES_SQL = with_catalog("SELECT file_id, source_path, source_name FROM catalog WHERE listed")

FILE_PERIODS_SQL = with_catalog("""
SELECT file_id,
  CASE WHEN reject_reason IS NULL THEN y END AS year,
  CASE WHEN reject_reason IS NULL THEN m END AS month,
  yyyymm,
  CASE WHEN reject_reason IS NULL THEN y || '-' || m END AS friendly_label,
  reject_reason
FROM catalog
""")

FILE_FINGERPRINTS_SQL = "SELECT file_id, sha256(content) AS checksum_sha256, CAST(octet_length(content) AS BIGINT) AS size_bytes FROM incoming_files"

UNSEEN_FILES_SQL = with_catalog("SELECT file_id, source_name, arrival_ts FROM catalog WHERE listed AND unseen")

HEADER_NORMALISATION_SQL = """
WITH h AS (
  SELECT DISTINCT file_id, position, lower(regexp_replace(header, '^\\s+|\\s+$', '', 'g')) AS column_name
  FROM file_headers
)
SELECT file_id, position, column_name,
  column_name IS NOT NULL AND count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM h
"""

CHECKSUM_DUPLICATE_FILES_SQL = with_catalog("""
, l AS (SELECT file_id, source_name, arrival_ts, sha256(content) AS checksum_sha256 FROM catalog WHERE listed),
g AS (
  SELECT checksum_sha256, count(*) AS group_files, count(DISTINCT source_name) AS names,
         arg_min(file_id, (arrival_ts, file_id)) AS first_file_id
  FROM l GROUP BY 1
)
SELECT l.file_id, l.source_name, l.checksum_sha256, g.group_files, g.first_file_id
FROM l JOIN g USING (checksum_sha256) WHERE g.names >= 2
""")

LATE_FILES_SQL = with_catalog("""
, c AS (SELECT file_id, yyyymm, arrival_ts FROM catalog WHERE counted),
x AS (
  SELECT a.file_id, a.yyyymm, a.arrival_ts, max(b.yyyymm) AS latest_loaded
  FROM c a JOIN c b ON b.arrival_ts < a.arrival_ts GROUP BY 1, 2, 3
)
SELECT file_id, yyyymm, arrival_ts, latest_loaded,
  CAST((CAST(substr(latest_loaded, 1, 4) AS INTEGER) * 12 + CAST(substr(latest_loaded, 5, 2) AS INTEGER))
     - (CAST(substr(yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(yyyymm, 5, 2) AS INTEGER)) AS INTEGER) AS months_late
FROM x WHERE latest_loaded > yyyymm
""")

REDELIVERY_DIFF_SQL = with_catalog("""
, names AS (
  SELECT source_name, arg_min(file_id, (arrival_ts, file_id)) AS first_file_id,
         arg_max(file_id, (arrival_ts, file_id)) AS last_file_id
  FROM catalog WHERE accepted GROUP BY 1 HAVING count(*) >= 2
), f AS (
  SELECT n.source_name, l.* EXCLUDE (file_id) FROM names n JOIN declaration_lines l ON l.file_id = n.first_file_id
), s AS (
  SELECT n.source_name, l.* EXCLUDE (file_id) FROM names n JOIN declaration_lines l ON l.file_id = n.last_file_id
), fc AS (SELECT source_name, count(*) AS c FROM f GROUP BY 1),
   sc AS (SELECT source_name, count(*) AS c FROM s GROUP BY 1),
   of AS (SELECT source_name, count(*) AS c FROM (SELECT * FROM f EXCEPT ALL SELECT * FROM s) GROUP BY 1),
   os AS (SELECT source_name, count(*) AS c FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM f) GROUP BY 1)
SELECT n.source_name, n.first_file_id, n.last_file_id,
  coalesce(fc.c, 0) AS lines_first, coalesce(sc.c, 0) AS lines_last,
  coalesce(of.c, 0) AS only_first, coalesce(os.c, 0) AS only_last
FROM names n LEFT JOIN fc USING (source_name) LEFT JOIN sc USING (source_name)
  LEFT JOIN of USING (source_name) LEFT JOIN os USING (source_name)
""")

# --- storage-backed jobs -------------------------------------------------------

INGEST_INCOMING_FILES_SQL = with_catalog("""
SELECT file_id, source_name, yyyymm,
  CASE WHEN reject_reason IS NULL THEN y || '-' || m END AS friendly_label,
  reject_reason, sha256(content) AS checksum_sha256, CAST(octet_length(content) AS BIGINT) AS size_bytes,
  sheets_error
FROM catalog WHERE listed AND unseen
""")

LAND_RAW_FILES_SQL = with_catalog("""
SELECT file_id, 'bronze/ingest_month=' || yyyymm || '/' || source_name AS dest_path,
  CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS checksum_sha256
FROM catalog WHERE accepted AND unseen
""")

SILVER_TO_GOLD_SQL = with_silver("SELECT count(*) AS rows_silver FROM silver")

STREAMING_MONTHLY_TOTALS_SQL = with_silver(
    f"SELECT ingest_month, count(*) AS lines, {_USD} AS total_fob_usd FROM silver GROUP BY 1"
)

# Default reload month: the latest month with a name delivered twice, else the latest month.
RELOAD_MONTH_SQL = f"""
WITH catalog AS ({FILE_CATALOG_SQL}),
target AS (
  SELECT coalesce(
    (SELECT max(yyyymm) FROM (SELECT yyyymm FROM catalog WHERE accepted GROUP BY yyyymm, source_name HAVING count(*) > 1)),
    (SELECT max(yyyymm) FROM catalog WHERE accepted)) AS month
), latest AS (
  SELECT arg_max(file_id, (arrival_ts, file_id)) AS file_id
  FROM catalog WHERE accepted AND yyyymm = (SELECT month FROM target) GROUP BY source_name
), counted AS (
  SELECT file_id, yyyymm FROM catalog WHERE counted AND yyyymm <> (SELECT month FROM target)
  UNION ALL
  SELECT c.file_id, c.yyyymm FROM catalog c JOIN latest USING (file_id)
  WHERE NOT c.sheets_error AND NOT c.header_collision
), lines AS (
  SELECT c.yyyymm AS ingest_month, {strict_number("l.valor_fob_usd")} AS usd
  FROM declaration_lines l JOIN counted c USING (file_id)
)
SELECT ingest_month, count(*) AS rows, {money_total("usd")} AS total_fob_usd FROM lines GROUP BY 1
"""

CUSTOMS_OFFICE_MONTH_TOTALS_SQL = with_silver(
    f"SELECT ingest_month, aduana, {_USD} AS total_fob, count(*) AS lines FROM silver GROUP BY 1, 2"
)

TRANSPORT_MODE_MONTH_SHARE_SQL = with_silver(f"""
, m AS (SELECT ingest_month, modo_transporte, sum({money("valor_fob_usd_num")}) AS t FROM silver GROUP BY 1, 2)
SELECT ingest_month, modo_transporte, CAST(t AS DOUBLE) AS total_fob,
  CASE WHEN sum(t) OVER (PARTITION BY ingest_month) <> 0
       THEN CAST(t AS DOUBLE) / CAST(sum(t) OVER (PARTITION BY ingest_month) AS DOUBLE) END AS share
FROM m
""")

# --- explanations ---------------------------------------------------------------

DELIVERY_LAG_BY_MONTH_SQL = with_catalog("""
, lags AS (
  SELECT yyyymm AS ingest_month,
    epoch_us(arrival_ts - (CAST(strptime(yyyymm || '01', '%Y%m%d') AS TIMESTAMP) + INTERVAL 1 MONTH)) / 86400e6 AS lag
  FROM catalog WHERE counted
)
SELECT ingest_month, count(*) AS files, min(lag) AS first_lag_days, median(lag) AS median_lag_days, max(lag) AS last_lag_days
FROM lags GROUP BY 1
""")

MONTHLY_TOTAL_REVISIONS_SQL = with_silver(f"""
, arrivals AS (
  SELECT file_id, date_trunc('month', arrival_ts) AS arrived FROM ({FILE_CATALOG_SQL}) WHERE counted
), dated AS (
  SELECT s.*, arrived FROM silver s JOIN arrivals USING (file_id)
), calendar AS (
  SELECT ingest_month, unnest(generate_series(min(arrived), (SELECT max(arrived) FROM dated), INTERVAL 1 MONTH)) AS as_of
  FROM dated GROUP BY 1
), totals AS (
  SELECT ingest_month, as_of, count(DISTINCT file_id) AS files, count(*) AS lines, {_USD} AS total_fob_usd
  FROM calendar JOIN dated USING (ingest_month) WHERE arrived <= as_of GROUP BY 1, 2
)
SELECT ingest_month, strftime(as_of, '%Y%m') AS as_of_month, files, lines, total_fob_usd,
  CASE WHEN lag(as_of) OVER w IS NOT NULL
    THEN round(coalesce(total_fob_usd, 0) - coalesce(lag(total_fob_usd) OVER w, 0), 4) END AS revision
FROM totals WINDOW w AS (PARTITION BY ingest_month ORDER BY as_of)
""")

QUARANTINE_SUMMARY_SQL = f"""
WITH texts AS (
  SELECT ingest_month, reason, raw_value, count(*) AS n FROM ({INVALID_LINES_SQL}) GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ingest_month, reason ORDER BY n DESC, raw_value) AS r FROM texts
)
SELECT ingest_month, reason, CAST(sum(n) AS BIGINT) AS invalid_values, count(*) AS distinct_values,
  list(raw_value ORDER BY r) FILTER (WHERE r <= 10) AS top_values, list(n ORDER BY r) FILTER (WHERE r <= 10) AS top_counts
FROM ranked GROUP BY 1, 2
"""

IMPLIED_RATE_OUTLIERS_SQL = with_silver("""
, judged AS (
  SELECT file_id, ingest_month, row_hash, valor_fob_usd_num, valor_fob_pesos_num,
         valor_fob_pesos_num / valor_fob_usd_num AS implied_rate
  FROM silver
  WHERE isfinite(valor_fob_usd_num) AND isfinite(valor_fob_pesos_num) AND valor_fob_usd_num > 0 AND valor_fob_pesos_num > 0
), rates AS (SELECT ingest_month, median(implied_rate) AS month_rate FROM judged GROUP BY 1)
SELECT judged.*, month_rate FROM judged JOIN rates USING (ingest_month)
WHERE implied_rate > 2 * month_rate OR implied_rate < month_rate / 2
""")

ESTIMATED_DOLLAR_VALUES_SQL = with_silver("""
, judged AS (
  SELECT ingest_month, fecha_declaracion_exportacion_parsed AS day, valor_fob_pesos_num / valor_fob_usd_num AS implied_rate
  FROM silver
  WHERE isfinite(valor_fob_usd_num) AND isfinite(valor_fob_pesos_num) AND valor_fob_usd_num > 0 AND valor_fob_pesos_num > 0
), months AS (SELECT ingest_month, median(implied_rate) AS month_rate FROM judged GROUP BY 1),
days AS (
  SELECT day, median(implied_rate) AS rate FROM judged JOIN months USING (ingest_month)
  WHERE day IS NOT NULL AND implied_rate BETWEEN month_rate / 2 AND 2 * month_rate GROUP BY 1
), lines AS (
  SELECT * FROM silver WHERE NOT coalesce(isfinite(valor_fob_usd_num), false) AND isfinite(valor_fob_pesos_num) AND valor_fob_pesos_num > 0
)
SELECT file_id, ingest_month, row_hash, valor_fob_pesos_num, days.day AS rate_date, rate, valor_fob_pesos_num / rate AS estimated_usd
FROM lines ASOF LEFT JOIN days ON lines.fecha_declaracion_exportacion_parsed >= days.day
""")

TRADE_SUBTOTALS_SQL = with_silver(f"""
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(ingest_month) = 0 THEN 'month' END, CASE WHEN grouping(hs2) = 0 THEN 'hs2' END,
    CASE WHEN grouping(pais_destino_final) = 0 THEN 'destination' END), ''), 'total') AS level,
  ingest_month, hs2, pais_destino_final, count(*) AS lines, count(DISTINCT nullif(nit_exportador, '')) AS exporters, {_USD} AS total_fob
FROM (SELECT *, substr(subpartida, 1, 2) AS hs2 FROM silver) GROUP BY CUBE (ingest_month, hs2, pais_destino_final) HAVING count(*) > 0
""")

DESTINATION_CHANGE_DRIVERS_SQL = f"""
WITH a AS (
  SELECT ingest_month AS m, pais_destino_final AS d, valued_lines AS n, coalesce(total_fob, 0) AS v
  FROM ({DESTINATION_LINE_AVERAGE_SQL})
), months AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT m FROM a)),
places AS (
  SELECT DISTINCT months.m, p, d FROM months JOIN a ON a.m = months.m OR a.m = p WHERE p IS NOT NULL
), pairs AS (
  SELECT places.m, places.d, coalesce(x.n, 0) AS n0, coalesce(x.v, 0) AS v0, coalesce(y.n, 0) AS n1, coalesce(y.v, 0) AS v1
  FROM places LEFT JOIN a x ON x.m = p AND x.d IS NOT DISTINCT FROM places.d
  LEFT JOIN a y ON y.m = places.m AND y.d IS NOT DISTINCT FROM places.d
), effects AS (SELECT *, CASE WHEN n0 = 0 THEN v1 - v0 ELSE (n1 - n0) * v0 / n0 END AS lines_effect FROM pairs)
SELECT m AS ingest_month, d AS pais_destino_final, v0 AS previous_fob, v1 AS total_fob, v1 - v0 AS change, lines_effect,
       v1 - v0 - lines_effect AS value_effect
FROM effects
"""

LOAD_SKIPPING_KNOWN_CONTENT_SQL = with_catalog(f"""
, files AS (
  SELECT file_id, yyyymm, row_number() OVER (PARTITION BY content ORDER BY arrival_ts, file_id) = 1 AS loaded
  FROM catalog WHERE counted
), lines AS (
  SELECT yyyymm, count(*) AS n, {money_total("usd")} AS total
  FROM (SELECT yyyymm, {strict_number("valor_fob_usd")} AS usd FROM declaration_lines JOIN files USING (file_id) WHERE loaded)
  GROUP BY 1
)
SELECT yyyymm AS ingest_month, count_if(loaded) AS loaded_files, count_if(NOT loaded) AS skipped_files,
  coalesce(any_value(n), 0) AS rows, any_value(total) AS total_fob_usd
FROM files LEFT JOIN lines USING (yyyymm) GROUP BY 1
""")

CORRECTED_PRODUCT_TOTALS_SQL = with_silver(r"""
, texts AS (
  SELECT ingest_month, regexp_replace(regexp_replace(subpartida, '^\s+|\s+$', '', 'g'), '[.]0$', '') AS code,
    regexp_replace(regexp_replace(valor_fob_usd, '^\s*(USD)?\s*', ''), '\s+$', '') AS t
  FROM silver
), readings AS (
  SELECT ingest_month, CASE WHEN regexp_full_match(code, '[0-9]{9}') THEN '0' || code ELSE code END AS subpartida,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(t, ',', '') AS DOUBLE)
         WHEN regexp_full_match(t, '[+-]?([0-9]+|[0-9]{1,3}([.][0-9]{3})+)(,[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(replace(replace(t, '.', ''), ',', '.') AS DOUBLE) END AS amount
  FROM texts
)
SELECT ingest_month, subpartida, substr(subpartida, 1, 2) AS hs2, count(*) AS lines, count_if(amount IS NULL) AS unvalued_lines,
""" + f"{money_total('amount')} AS total_fob FROM readings GROUP BY 1, 2")

LOAD_SOUND_DELIVERIES_SQL = with_catalog(f"""
, required AS (
  SELECT file_id, count(DISTINCT lower(regexp_replace(header, '^\\s+|\\s+$', '', 'g'))) AS n FROM file_headers
  WHERE lower(regexp_replace(header, '^\\s+|\\s+$', '', 'g')) IN ('nit_exportador', 'razon_social_exportador', 'pais_destino_final',
    'subpartida', 'valor_fob_usd', 'valor_fob_pesos', 'cantidad_unidades_fisicas', 'fecha_declaracion_exportacion')
  GROUP BY 1
), judged AS (
  SELECT file_id, yyyymm, source_name, arrival_ts, NOT sheets_error AND NOT header_collision AND coalesce(n, 0) = 8 AS sound
  FROM catalog LEFT JOIN required USING (file_id) WHERE accepted
), names AS (
  SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY sound DESC, arrival_ts, file_id) = 1
), lines AS (
  SELECT yyyymm, count(*) AS n, {money_total("usd")} AS total
  FROM (SELECT yyyymm, {strict_number("valor_fob_usd")} AS usd FROM declaration_lines JOIN names USING (file_id) WHERE sound)
  GROUP BY 1
)
SELECT yyyymm AS ingest_month, count_if(sound) AS loaded_files, count_if(NOT sound) AS held_names,
  coalesce(any_value(n), 0) AS rows, any_value(total) AS total_fob_usd
FROM names LEFT JOIN lines USING (yyyymm) GROUP BY 1
""")

LOAD_RECONCILIATION_SQL = with_catalog(f"""
, lines AS (
  SELECT file_id, count(*) AS n, {money_total("usd")} AS total
  FROM (SELECT file_id, {strict_number("valor_fob_usd")} AS usd FROM declaration_lines) GROUP BY 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_name, accepted ORDER BY arrival_ts, file_id) AS delivery FROM catalog
)
SELECT file_id, source_name, yyyymm AS ingest_month,
  CASE WHEN listed IS NULL THEN 'unknown_file' WHEN NOT listed THEN 'not_listed' WHEN reject_reason IS NOT NULL THEN reject_reason
    WHEN delivery > 1 THEN 'repeated_name' WHEN sheets_error THEN 'unreadable' WHEN header_collision THEN 'header_collision'
    WHEN n IS NULL THEN 'no_lines' ELSE 'loaded' END AS outcome,
  coalesce(n, 0) AS lines, total AS total_fob_usd
FROM numbered FULL JOIN lines USING (file_id)
""")

CHAPTER_SEASONALITY_SQL = f"""
WITH products AS ({CORRECTED_PRODUCT_TOTALS_SQL}), months AS (
  SELECT CAST(substr(ingest_month, 5, 2) AS INTEGER) AS calendar_month, count(DISTINCT ingest_month) AS loaded_months FROM products GROUP BY 1
), totals AS (
  SELECT hs2, CAST(substr(ingest_month, 5, 2) AS INTEGER) AS calendar_month, sum(total_fob) AS total FROM products GROUP BY 1, 2
), means AS (
  SELECT hs2, calendar_month, loaded_months, coalesce(total, 0) / loaded_months AS mean_fob
  FROM (SELECT DISTINCT hs2 FROM products WHERE hs2 IS NOT NULL) CROSS JOIN months LEFT JOIN totals USING (hs2, calendar_month)
)
SELECT *, mean_fob / nullif(avg(mean_fob) OVER (PARTITION BY hs2), 0) AS seasonal_index FROM means
"""
