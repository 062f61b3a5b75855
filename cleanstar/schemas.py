"""Declared schemas of the inputs and outputs.

Every reader in the library applies one of these instead of inferring types, so a
changed source column fails fast rather than flowing through as a different type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Work-order history: one row per recorded (re)scheduling of a work order.
HISTORY = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("nombre_faena", T.StringType()),
        T.StructField("codigo_interno", T.StringType()),
        T.StructField("actividad", T.StringType()),
        T.StructField("estado_actividad", T.StringType()),
        T.StructField("fecha_original", T.TimestampNTZType()),
        T.StructField("numero_otm", T.StringType()),
        T.StructField("fecha_inicio", T.TimestampNTZType()),
        T.StructField("motivo_no_cumplimiento", T.StringType()),
        T.StructField("cargado_en", T.TimestampNTZType()),
    ]
)

# Work-order master as held by the destination.
WORK_ORDERS = T.StructType(
    [
        T.StructField("otm_id", T.LongType(), False),
        T.StructField("otm_desc", T.StringType()),
    ]
)

# Purchase-request lines with free text.
PURCHASE_LINES = T.StructType(
    [
        T.StructField("solicitud_item_id", T.LongType(), False),
        T.StructField("numero_ot", T.StringType()),
        T.StructField("fecha_solicitud", T.TimestampNTZType()),
        T.StructField("motivo_compra", T.StringType()),
        T.StructField("item_material_o_servicio", T.StringType()),
        T.StructField("cantidad", T.DoubleType()),
    ]
)

# Reason dimension, both as loaded in the destination and as produced by a run.
REASON_DIMENSION = T.StructType(
    [
        T.StructField("motivo_reprogramacion_id", T.LongType(), False),
        T.StructField("motivo_reprogramacion_desc", T.StringType(), False),
    ]
)

# Controlled vocabularies: one lowercase term per row, tagged with its vocabulary.
TERMS = T.StructType(
    [
        T.StructField("termino", T.StringType(), False),
        T.StructField("tipo", T.StringType(), False),
    ]
)

# Token abbreviation map.
ABBREVIATIONS = T.StructType(
    [
        T.StructField("abreviatura", T.StringType(), False),
        T.StructField("expansion", T.StringType(), False),
    ]
)

# Rescheduling fact table.
RESCHEDULING_FACT = T.StructType(
    [
        T.StructField("otm_id", T.LongType(), False),
        T.StructField("n_reprogramacion", T.IntegerType(), False),
        T.StructField("fecha_inicio", T.TimestampNTZType()),
        T.StructField("motivo_reprogramacion_id", T.LongType(), False),
    ]
)

# Input tables by their file name in a data folder.
INPUT_SCHEMAS = {
    "historico_ot": HISTORY,
    "orden_man": WORK_ORDERS,
    "solicitud_items": PURCHASE_LINES,
    "motivo_vigente": REASON_DIMENSION,
    "terminos": TERMS,
    "abreviaturas": ABBREVIATIONS,
}
