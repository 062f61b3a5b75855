"""Reference SQL for the purchase queries that need no text normalization, for DuckDB."""

from __future__ import annotations

PURCHASE_EXTRACT_SQL = """
SELECT DISTINCT motivo_compra, item_material_o_servicio FROM solicitud_items
WHERE motivo_compra IS NOT NULL OR item_material_o_servicio IS NOT NULL
"""

REPEATED_LINES_SQL = """
SELECT solicitud_item_id, any_value(numero_ot) AS numero_ot, count(*) AS copias
FROM solicitud_items GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_LINES_SQL = """
SELECT numero_ot, count(*) AS lineas, min(fecha_solicitud) AS primera, max(fecha_solicitud) AS ultima
FROM solicitud_items
WHERE numero_ot IS NOT NULL
  AND numero_ot NOT IN (SELECT otm_desc FROM orden_man WHERE otm_desc IS NOT NULL)
GROUP BY 1
"""
