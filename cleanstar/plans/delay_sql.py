"""Reference SQL for the delay reports, for DuckDB over the input tables as views."""

from __future__ import annotations

from cleanstar.plans.rescheduling_sql import IMPUTED_CTES

_DATED_CTES = (
    IMPUTED_CTES
    + """
, dated AS (
    SELECT e.otm_desc, h.original, max(e.fecha_inicio) AS ultimo,
           last(e.nombre_faena ORDER BY e.fecha_inicio ASC NULLS LAST, e.row_id)
               FILTER (WHERE e.nombre_faena IS NOT NULL) AS nombre_faena
    FROM ext e
    JOIN (SELECT numero_otm, min(fecha_original) AS original FROM historico_ot GROUP BY 1) h
      ON h.numero_otm = e.otm_desc
    GROUP BY 1, 2
    HAVING h.original IS NOT NULL AND max(e.fecha_inicio) IS NOT NULL
)
"""
)

CYCLE_DAYS_SQL = (
    _DATED_CTES
    + """
, days AS (SELECT *, date_diff('microsecond', original, ultimo) / 86400000000.0 AS d FROM dated)
SELECT 'orden' AS nivel, nombre_faena, otm_desc, 1 AS ordenes, d AS dias FROM days
UNION ALL
SELECT 'faena', nombre_faena, NULL, count(*), avg(d) FROM days GROUP BY nombre_faena
"""
)

OVERDUE_SQL = (
    _DATED_CTES
    + """
, ends AS (
    SELECT nombre_faena, original, ultimo,
           unnest(generate_series(date_trunc('month', original)::TIMESTAMP, ultimo::TIMESTAMP, INTERVAL 1 MONTH)) AS m
    FROM dated WHERE original <= ultimo
)
SELECT nombre_faena, m::DATE AS mes, count(*) AS ordenes,
       avg(date_diff('microsecond', original, m + INTERVAL 1 MONTH) / 86400000000.0) AS dias_medio
FROM ends WHERE original < m + INTERVAL 1 MONTH AND ultimo >= m + INTERVAL 1 MONTH
GROUP BY 1, 2
"""
)

SHARE_DRIFT_SQL = (
    IMPUTED_CTES
    + """
, n AS (
    SELECT nombre_faena AS s, date_trunc('month', fecha_inicio)::DATE AS mes, motivo, count(*) AS filas
    FROM imp WHERE motivo IS NOT NULL AND fecha_inicio IS NOT NULL GROUP BY 1, 2, 3
),
t AS (SELECT s, mes, sum(filas) AS total FROM n GROUP BY 1, 2),
keys AS (SELECT s, mes, motivo FROM n UNION SELECT s, (mes + INTERVAL 1 MONTH)::DATE, motivo FROM n)
SELECT k.s AS nombre_faena, k.mes, k.motivo, coalesce(a.filas, 0) AS filas, coalesce(a.filas, 0) / t.total AS share,
       coalesce(a.filas, 0) / t.total - coalesce(b.filas, 0) / p.total AS cambio,
       NOT EXISTS (SELECT 1 FROM n o WHERE o.s IS NOT DISTINCT FROM k.s AND o.motivo = k.motivo AND o.mes < k.mes) AS nuevo
FROM keys k
JOIN t ON t.s IS NOT DISTINCT FROM k.s AND t.mes = k.mes
LEFT JOIN t p ON p.s IS NOT DISTINCT FROM k.s AND p.mes + INTERVAL 1 MONTH = k.mes
LEFT JOIN n a ON a.s IS NOT DISTINCT FROM k.s AND a.mes = k.mes AND a.motivo = k.motivo
LEFT JOIN n b ON b.s IS NOT DISTINCT FROM k.s AND b.mes + INTERVAL 1 MONTH = k.mes AND b.motivo = k.motivo
"""
)

LINES_PER_RESCHEDULING_SQL = (
    IMPUTED_CTES
    + """
, gaps AS (
    SELECT otm_id, n_reprogramacion, fecha_inicio AS f,
           lag(fecha_inicio) OVER (PARTITION BY otm_id ORDER BY n_reprogramacion) AS e
    FROM fact
),
lines AS (SELECT o.otm_id, s.fecha_solicitud AS f FROM solicitud_items s JOIN orden_man o ON o.otm_desc = s.numero_ot)
SELECT g.otm_id, g.n_reprogramacion, date_diff('microsecond', g.e, g.f) / 86400000000.0 AS dias,
       CASE WHEN g.e IS NOT NULL AND g.f IS NOT NULL THEN count(l.f) END AS lineas
FROM gaps g LEFT JOIN lines l ON l.otm_id = g.otm_id AND l.f >= g.e AND l.f < g.f
WHERE g.n_reprogramacion > 1
GROUP BY g.otm_id, g.n_reprogramacion, g.e, g.f
"""
)
