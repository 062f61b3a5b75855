"""Reference SQL for schedule compliance, order-number repair and the fact as of one moment, for DuckDB."""

from __future__ import annotations

from cleanstar.plans.rescheduling_sql import _WS, IMPUTED_CTES

# The plan of every order at the first instant of every month, without regard to the size of the result.
COMPLIANCE_SQL = """
WITH instants AS (
    SELECT unnest(generate_series(date_trunc('month', min(cargado_en)), max(cargado_en), INTERVAL 1 MONTH)) AS instante
    FROM historico_ot
),
plans AS (
    SELECT instante, numero_otm, nombre_faena, date_trunc('month', fecha_inicio) AS planned
    FROM instants JOIN historico_ot ON cargado_en < instante
    WHERE numero_otm LIKE 'M%'
    QUALIFY row_number() OVER (PARTITION BY instante, numero_otm ORDER BY cargado_en DESC, row_id DESC) = 1
)
SELECT b.nombre_faena, CAST(b.instante AS DATE) AS mes, count(*) AS planificadas,
       count(*) FILTER (WHERE e.planned = b.instante) AS cumplidas, cumplidas / planificadas AS cumplimiento
FROM plans b JOIN plans e ON e.numero_otm = b.numero_otm AND e.instante = b.instante + INTERVAL 1 MONTH
WHERE b.planned = b.instante
GROUP BY ALL
"""

NUMBER_REPAIR_SQL = rf"""
WITH master AS (
    SELECT DISTINCT otm_desc, regexp_replace(lower(otm_desc), '^{_WS}+|{_WS}+$', '', 'g') AS form
    FROM orden_man WHERE otm_desc IS NOT NULL
),
used AS (
    SELECT numero_otm AS numero, 1 AS h, 0 AS p FROM historico_ot
    UNION ALL SELECT numero_ot, 0, 1 FROM solicitud_items
),
lost AS (
    SELECT numero, CAST(sum(h) AS BIGINT) AS filas_historico, CAST(sum(p) AS BIGINT) AS lineas_compra
    FROM used WHERE numero IS NOT NULL AND numero NOT IN (SELECT otm_desc FROM master) GROUP BY 1
)
SELECT numero, CASE count(otm_desc) WHEN 0 THEN 'desconocido' WHEN 1 THEN 'reparado' ELSE 'ambiguo' END AS estado,
       CASE count(otm_desc) WHEN 1 THEN min(otm_desc) END AS otm_desc, filas_historico, lineas_compra
FROM lost LEFT JOIN master ON form = regexp_replace(lower(numero), '^{_WS}+|{_WS}+$', '', 'g')
GROUP BY numero, filas_historico, lineas_compra
"""

# The fact with reason texts, as the history table stands.
FACT_REASONS_SQL = (
    IMPUTED_CTES
    + """
SELECT otm_id, n_reprogramacion, fecha_inicio, motivo_reprogramacion_desc
FROM fact JOIN dim USING (motivo_reprogramacion_id)
"""
)
