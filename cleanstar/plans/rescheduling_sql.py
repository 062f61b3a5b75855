"""Reference SQL for the rescheduling queries, for DuckDB over the input tables as views.

These state each result in plain window-function SQL, the way the job is specified,
and the tests compare the Spark queries with them. Whitespace follows Python's
``str.strip`` via an explicit class, since RE2's ``\\s`` is ASCII-only.
"""

from __future__ import annotations

# Python's whitespace class in RE2 syntax.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\pZ]"

# Extract, cleaned reason, modes and imputation; the prefix of every statement below.
IMPUTED_CTES = rf"""
WITH ext AS (
    SELECT row_id, nombre_faena, codigo_interno AS equipo_desc, actividad, estado_actividad,
           fecha_original, numero_otm AS otm_desc, fecha_inicio,
           motivo_no_cumplimiento AS motivo_reprogramacion_desc
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY numero_otm ORDER BY fecha_inicio ASC NULLS LAST, row_id) AS rn
        FROM historico_ot WHERE numero_otm LIKE 'M%'
    ) WHERE rn > 1
),
cln AS (
    SELECT *, NULLIF(regexp_replace(motivo_reprogramacion_desc, '^{_WS}+|{_WS}+$', '', 'g'), '') AS c
    FROM ext
),
votes_a AS (
    SELECT actividad AS k, c AS m, count(*) AS n FROM cln
    WHERE c IS NOT NULL AND actividad IS NOT NULL GROUP BY 1, 2
),
ma AS (
    SELECT k, m, n AS votos, sum(n) OVER (PARTITION BY k) AS total
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, m) AS r FROM votes_a)
    QUALIFY r = 1
),
votes_e AS (
    SELECT estado_actividad AS k, c AS m, count(*) AS n FROM cln
    WHERE c IS NOT NULL AND estado_actividad IS NOT NULL GROUP BY 1, 2
),
me AS (
    SELECT k, m, n AS votos, sum(n) OVER (PARTITION BY k) AS total
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY n DESC, m) AS r FROM votes_e)
    QUALIFY r = 1
),
imp AS (
    SELECT cln.*, COALESCE(cln.c, ma.m, me.m) AS motivo,
           CASE WHEN cln.c IS NOT NULL THEN 'observado'
                WHEN ma.m IS NOT NULL THEN 'actividad'
                WHEN me.m IS NOT NULL THEN 'estado'
                ELSE 'ninguno' END AS fuente
    FROM cln
    LEFT JOIN ma ON cln.actividad = ma.k
    LEFT JOIN me ON cln.estado_actividad = me.k
),
pos AS (
    SELECT motivo, ROW_NUMBER() OVER (ORDER BY otm_desc, fecha_inicio ASC NULLS LAST, row_id) AS p
    FROM imp WHERE motivo IS NOT NULL
),
dim AS (
    SELECT ROW_NUMBER() OVER (ORDER BY min(p)) AS motivo_reprogramacion_id,
           motivo AS motivo_reprogramacion_desc
    FROM pos GROUP BY motivo
),
fact AS (
    SELECT o.otm_id,
           CAST(ROW_NUMBER() OVER (
               PARTITION BY o.otm_id ORDER BY i.fecha_inicio ASC NULLS LAST, i.row_id) AS INTEGER)
               AS n_reprogramacion,
           i.fecha_inicio, d.motivo_reprogramacion_id
    FROM imp i
    JOIN dim d ON i.motivo = d.motivo_reprogramacion_desc
    JOIN orden_man o ON o.otm_desc = i.otm_desc
)
"""

HISTORY_EXTRACT_SQL = (
    IMPUTED_CTES
    + """
SELECT * FROM ext ORDER BY otm_desc, fecha_inicio ASC NULLS LAST, row_id
"""
)

REASON_IMPUTATION_SQL = (
    IMPUTED_CTES
    + """
SELECT row_id, otm_desc, actividad, estado_actividad, motivo, fuente FROM imp
"""
)

REASON_MODE_BY_ACTIVITY_SQL = (
    IMPUTED_CTES
    + """
SELECT k AS actividad, m AS modo, votos, total FROM ma
"""
)

REASON_MODE_BY_STATE_SQL = (
    IMPUTED_CTES
    + """
SELECT k AS estado_actividad, m AS modo, votos, total FROM me
"""
)

REASON_DIMENSION_SQL = (
    IMPUTED_CTES
    + """
SELECT * FROM dim
"""
)

RESCHEDULING_FACT_SQL = (
    IMPUTED_CTES
    + """
SELECT * FROM fact
"""
)

RESCHEDULING_LOAD_COUNTS_SQL = (
    IMPUTED_CTES
    + """
SELECT
    (SELECT count(*) FROM ext) AS extracted,
    (SELECT count(*) FROM imp WHERE motivo IS NULL) AS unimputed,
    (SELECT count(*) FROM imp WHERE motivo IS NOT NULL AND otm_desc NOT IN
        (SELECT otm_desc FROM orden_man WHERE otm_desc IS NOT NULL)) AS orphans,
    (SELECT count(*) FROM dim) AS dimension_rows,
    (SELECT count(*) FROM fact) AS loaded
"""
)

WORK_ORDER_OCCURRENCES_SQL = """
SELECT numero_otm,
       CAST(ROW_NUMBER() OVER (PARTITION BY numero_otm ORDER BY fecha_inicio ASC NULLS LAST, row_id)
            AS INTEGER) AS rn,
       row_id, fecha_inicio
FROM historico_ot WHERE numero_otm IS NOT NULL
"""

FIRST_SCHEDULE_SQL = """
SELECT numero_otm, row_id, fecha_inicio, motivo_no_cumplimiento FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY numero_otm ORDER BY fecha_inicio ASC NULLS LAST, row_id) AS rn
    FROM historico_ot WHERE numero_otm LIKE 'M%'
) WHERE rn = 1
"""

IMPUTATION_COVERAGE_SQL = (
    IMPUTED_CTES
    + """
SELECT s.fuente, CAST(coalesce(count(imp.fuente), 0) AS BIGINT) AS filas
FROM (VALUES ('observado'), ('actividad'), ('estado'), ('ninguno')) s(fuente)
LEFT JOIN imp ON imp.fuente = s.fuente GROUP BY s.fuente
"""
)

UNIMPUTED_SQL = (
    IMPUTED_CTES
    + """
SELECT row_id, otm_desc, actividad, estado_actividad, fecha_inicio FROM imp WHERE fuente = 'ninguno'
"""
)

ORPHANS_SQL = (
    IMPUTED_CTES
    + """
SELECT row_id, otm_desc, fecha_inicio, motivo FROM imp
WHERE motivo IS NOT NULL
  AND otm_desc NOT IN (SELECT otm_desc FROM orden_man WHERE otm_desc IS NOT NULL)
"""
)

REASON_CLEANING_YIELD_SQL = (
    IMPUTED_CTES
    + """
SELECT count(*) AS filas,
       count(motivo_reprogramacion_desc) AS crudos,
       count(*) FILTER (WHERE fuente = 'observado') AS limpios,
       count(motivo_reprogramacion_desc) - count(*) FILTER (WHERE fuente = 'observado') AS blancos,
       count(*) FILTER (WHERE fuente IN ('actividad', 'estado')) AS imputados,
       count(*) FILTER (WHERE fuente = 'ninguno') AS sin_motivo
FROM imp
"""
)

RESCHEDULINGS_BY_SITE_MONTH_SQL = (
    IMPUTED_CTES
    + """
SELECT nombre_faena, CAST(date_trunc('month', fecha_inicio) AS DATE) AS mes,
       count(*) AS reprogramaciones, count(DISTINCT otm_desc) AS ordenes
FROM ext WHERE fecha_inicio IS NOT NULL GROUP BY 1, 2
"""
)

REASON_SHARE_BY_SITE_SQL = (
    IMPUTED_CTES
    + """
SELECT nombre_faena, motivo, filas, filas / sum(filas) OVER (PARTITION BY nombre_faena) AS share
FROM (SELECT nombre_faena, motivo, count(*) AS filas FROM imp WHERE motivo IS NOT NULL GROUP BY 1, 2)
"""
)

EQUIPMENT_RANKING_SQL = (
    IMPUTED_CTES
    + """
SELECT nombre_faena, equipo_desc, reprogramaciones,
       CAST(dense_rank() OVER (PARTITION BY nombre_faena ORDER BY reprogramaciones DESC) AS INTEGER) AS rango
FROM (SELECT nombre_faena, equipo_desc, count(*) AS reprogramaciones
      FROM ext WHERE equipo_desc IS NOT NULL GROUP BY 1, 2)
"""
)

DELAY_BY_ACTIVITY_SQL = (
    IMPUTED_CTES
    + """
SELECT actividad, count(*) AS filas,
       avg(epoch_us(fecha_inicio) - epoch_us(fecha_original)) / 86400000000.0 AS atraso_medio,
       max(epoch_us(fecha_inicio) - epoch_us(fecha_original)) / 86400000000.0 AS atraso_max
FROM ext
WHERE actividad IS NOT NULL AND fecha_original IS NOT NULL AND fecha_inicio IS NOT NULL
GROUP BY 1
"""
)

GAP_DAYS_SQL = (
    IMPUTED_CTES
    + """
SELECT f.otm_id, f.n_reprogramacion,
       (epoch_us(f.fecha_inicio) - epoch_us(p.fecha_inicio)) / 86400000000.0 AS dias
FROM fact f LEFT JOIN fact p ON p.otm_id = f.otm_id AND p.n_reprogramacion = f.n_reprogramacion - 1
"""
)

LAST_REASON_SQL = (
    IMPUTED_CTES
    + """
SELECT f.otm_id, f.fecha_inicio AS ultima_fecha, d.motivo_reprogramacion_desc AS ultimo_motivo
FROM fact f JOIN dim d USING (motivo_reprogramacion_id)
QUALIFY f.n_reprogramacion = max(f.n_reprogramacion) OVER (PARTITION BY f.otm_id)
"""
)

PER_WORK_ORDER_SQL = (
    IMPUTED_CTES
    + """
SELECT otm_id, count(*) AS reprogramaciones, min(fecha_inicio) AS primera, max(fecha_inicio) AS ultima,
       count(DISTINCT motivo_reprogramacion_id) AS motivos
FROM fact GROUP BY 1
"""
)

REPORT_SQL = (
    IMPUTED_CTES
    + """
SELECT f.otm_id, o.otm_desc, f.n_reprogramacion, f.fecha_inicio, d.motivo_reprogramacion_desc
FROM fact f JOIN orden_man o USING (otm_id) JOIN dim d USING (motivo_reprogramacion_id)
"""
)

TOP_WORK_ORDERS_SQL = (
    IMPUTED_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, f.otm_id) AS INTEGER) AS rango, f.otm_id, o.otm_desc,
       n AS reprogramaciones
FROM (SELECT otm_id, count(*) AS n FROM fact GROUP BY 1) f LEFT JOIN orden_man o USING (otm_id)
QUALIFY rango <= 20
"""
)

ACTIVITY_PROFILE_SQL = (
    IMPUTED_CTES
    + """
SELECT actividad, count(*) AS filas, count(DISTINCT otm_desc) AS ordenes,
       count(*) FILTER (WHERE fuente IN ('actividad', 'estado')) AS imputadas,
       count(*) FILTER (WHERE fuente = 'ninguno') AS sin_motivo
FROM imp GROUP BY 1
"""
)

NEVER_RESCHEDULED_SQL = (
    IMPUTED_CTES
    + """
SELECT otm_id, otm_desc FROM orden_man WHERE otm_id NOT IN (SELECT otm_id FROM fact)
"""
)

ACTIVITY_SUMMARY_SQL = (
    IMPUTED_CTES
    + """
SELECT o.otm_id, o.otm_desc, coalesce(r.n, 0) AS reprogramaciones, coalesce(l.n, 0) AS lineas_compra
FROM orden_man o
LEFT JOIN (SELECT otm_id, count(*) AS n FROM fact GROUP BY 1) r USING (otm_id)
LEFT JOIN (SELECT numero_ot, count(*) AS n FROM solicitud_items GROUP BY 1) l ON l.numero_ot = o.otm_desc
WHERE coalesce(r.n, 0) > 0 OR coalesce(l.n, 0) > 0
"""
)

LATE_ARRIVALS_SQL = """
SELECT nombre_faena, CAST(date_trunc('month', fecha_inicio) AS DATE) AS mes, count(*) AS filas,
       count(*) FILTER (WHERE epoch_us(cargado_en) - epoch_us(fecha_inicio) > 604800000000) AS tardias,
       max((epoch_us(cargado_en) - epoch_us(fecha_inicio)) / 86400000000.0)
           FILTER (WHERE epoch_us(cargado_en) - epoch_us(fecha_inicio) > 604800000000) AS retraso_max_dias
FROM historico_ot WHERE fecha_inicio IS NOT NULL GROUP BY 1, 2 HAVING tardias > 0
"""

REASON_TREND_SQL = (
    IMPUTED_CTES
    + """
SELECT CAST(date_trunc('month', fecha_inicio) AS DATE) AS mes, motivo, count(*) AS filas,
       count(*) FILTER (WHERE fuente IN ('actividad', 'estado')) AS imputadas
FROM imp WHERE motivo IS NOT NULL AND fecha_inicio IS NOT NULL GROUP BY 1, 2
"""
)

DUPLICATE_MASTER_SQL = (
    IMPUTED_CTES
    + """
SELECT m.otm_desc, CAST(m.n AS INTEGER) AS n_ids, m.ids AS otm_ids, coalesce(r.n, 0) AS reprogramaciones
FROM (SELECT otm_desc, count(*) AS n, list_sort(list(otm_id)) AS ids FROM orden_man
      WHERE otm_desc IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) m
LEFT JOIN (SELECT otm_desc, count(*) AS n FROM imp WHERE motivo IS NOT NULL GROUP BY 1) r USING (otm_desc)
"""
)

CASE_VARIANTS_SQL = (
    IMPUTED_CTES
    + """
SELECT lower(motivo) AS clave, list_sort(list(DISTINCT motivo)) AS variantes, count(*) AS filas
FROM imp WHERE fuente = 'observado' GROUP BY 1 HAVING count(DISTINCT motivo) >= 2
"""
)

REPEATED_RECORDS_SQL = """
SELECT row_id, any_value(numero_otm) AS numero_otm, count(*) AS copias
FROM historico_ot GROUP BY 1 HAVING count(*) >= 2
"""

PREFIX_EXCLUSIONS_SQL = """
SELECT substring(numero_otm, 1, 1) AS prefijo, count(*) AS filas, count(DISTINCT numero_otm) AS numeros
FROM historico_ot WHERE numero_otm IS NULL OR NOT starts_with(numero_otm, 'M') GROUP BY 1
"""

DIMENSION_DIFF_SQL = (
    IMPUTED_CTES
    + """
SELECT coalesce(d.motivo_reprogramacion_desc, v.descripcion) AS descripcion,
       CASE WHEN v.descripcion IS NULL THEN 'nuevo'
            WHEN d.motivo_reprogramacion_desc IS NULL THEN 'retirado' ELSE 'vigente' END AS estado,
       v.id_vigente, d.motivo_reprogramacion_id AS id_nuevo
FROM dim d
FULL OUTER JOIN (SELECT motivo_reprogramacion_desc AS descripcion, min(motivo_reprogramacion_id) AS id_vigente
                 FROM motivo_vigente GROUP BY 1) v
  ON v.descripcion = d.motivo_reprogramacion_desc
"""
)

DIMENSION_UPSERT_SQL = (
    IMPUTED_CTES
    + """
SELECT motivo_reprogramacion_id, motivo_reprogramacion_desc, false AS nuevo FROM motivo_vigente
UNION ALL
SELECT (SELECT max(motivo_reprogramacion_id) FROM motivo_vigente)
         + row_number() OVER (ORDER BY d.motivo_reprogramacion_id) AS motivo_reprogramacion_id,
       d.motivo_reprogramacion_desc, true AS nuevo
FROM dim d
WHERE d.motivo_reprogramacion_desc NOT IN (SELECT motivo_reprogramacion_desc FROM motivo_vigente)
"""
)
