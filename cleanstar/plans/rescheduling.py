"""The rescheduling job: history and work-order master in, reason dimension and fact out.

Every history row of a maintenance work order after its first scheduling is a
rescheduling. Reasons are trimmed, missing ones are filled from the most frequent
reason of the row's activity, else of its state, and the rows become a fact table
numbered per work order, keyed to a reason dimension whose ids follow first
appearance.

Internally the rows travel *weighted*: each has a ``copies`` count, every vote, count and
number is weighted, and copies are expanded only in row-level outputs. Identical records
may come as several rows; they are combined where many of them would meet in one task.
Hot work orders are handled by the partial aggregations and range-partitioned numbering of
:mod:`cleanstar.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.operators import dimensions, impute, rows, sequence
from cleanstar.operators.sequence import COPIES
from cleanstar.schemas import RESCHEDULING_FACT
from cleanstar.session import materialize

# Source column -> extract column, in extract order.
EXTRACT_COLUMNS = {
    "row_id": "row_id",
    "nombre_faena": "nombre_faena",
    "codigo_interno": "equipo_desc",
    "actividad": "actividad",
    "estado_actividad": "estado_actividad",
    "fecha_original": "fecha_original",
    "numero_otm": "otm_desc",
    "fecha_inicio": "fecha_inicio",
    "motivo_no_cumplimiento": "motivo_reprogramacion_desc",
}

# Work-order numbers of maintenance orders start with this prefix (case-sensitive).
MAINTENANCE_PREFIX = "M"

# Imputation levels in fallback order, with the label each gives as a source.
IMPUTATION_LEVELS = [("actividad", "actividad"), ("estado_actividad", "estado")]
OBSERVED = "observado"
NO_REASON = "ninguno"
SOURCES = [OBSERVED, "actividad", "estado", NO_REASON]

DIM_ID = "motivo_reprogramacion_id"
DIM_DESC = "motivo_reprogramacion_desc"

# Extract columns that order the rows, always read, and those that imputation needs.
KEY_COLUMNS = ["row_id", "otm_desc", "fecha_inicio"]
CLEAN_REASON, HAS_REASON = "motivo_limpio", "con_motivo"
IMPUTATION_COLUMNS = ["actividad", "estado_actividad", CLEAN_REASON]


def history_order(number_col: str) -> Column:
    """Struct ordering history rows by work order, start date (NULL last) and row id."""
    return sequence.order_struct(number_col, "fecha_inicio", "row_id", nulls_last=["fecha_inicio"])


def occurrence_order() -> Column:
    """Struct ordering rows of one work order: start date (NULL last), then row id."""
    return sequence.order_struct("fecha_inicio", "row_id", nulls_last=["fecha_inicio"])


def extract_rows(history: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Maintenance-order rows after each order's first scheduling, renamed, with ``copies``.

    Rows are filtered on the 'M' prefix (pushed to the scan), and one copy of each
    order's earliest row is removed. ``columns`` names
    the extract columns wanted beside the keys (KEY_COLUMNS); the others are not read.
    ``motivo_limpio`` is the trimmed reason (blank as NULL), ``con_motivo`` whether there
    was a reason before trimming. The rows are written once
    to the work folder, so results may read them several times.
    """
    return sequence.drop_first_occurrence(maintenance_rows(history, columns), ["otm_desc"], occurrence_order())


def maintenance_rows(history: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """The rows of :func:`extract_rows` with each order's first scheduling still among them; nothing is shuffled."""
    offered = [*EXTRACT_COLUMNS.values(), CLEAN_REASON, HAS_REASON]
    kept = [c for c in offered if columns is None or c in columns or c in KEY_COLUMNS]
    maint = rows.prefix_filter(history, "numero_otm", MAINTENANCE_PREFIX)
    named = rows.blank_to_null(rows.project_rename(maint, EXTRACT_COLUMNS), DIM_DESC, CLEAN_REASON)
    named = named.withColumn(HAS_REASON, F.col(DIM_DESC).isNotNull())
    return named.select(*kept, F.lit(1).cast("long").alias(COPIES))


def extract_counts(scheduled: DataFrame, columns: Collection[str]) -> DataFrame:
    """Extracted rows per combination of ``columns``, from ``maintenance_rows``, with or without their reasons filled in."""
    return sequence.counts_after_first(scheduled, ["otm_desc"], occurrence_order(), list(columns))


def observed_reasons(history: DataFrame) -> DataFrame:
    """The reasons that extracted rows carry themselves, as weighted ``motivo`` rows."""
    counts = extract_counts(maintenance_rows(history, [CLEAN_REASON]), [CLEAN_REASON])
    observed = counts.where(F.col(CLEAN_REASON).isNotNull())
    return observed.select(F.col(CLEAN_REASON).alias("motivo"), COPIES)


def weighted_imputation(extract: DataFrame, voters: DataFrame | None = None) -> DataFrame:
    """Adds ``motivo`` (observed or imputed) and ``fuente`` (where it came from) to the extract.

    The modes come from ``voters``, else from the extract itself.
    """
    return impute.impute_by_mode(
        extract, "motivo_limpio", IMPUTATION_LEVELS, "motivo", "fuente", COPIES, OBSERVED, NO_REASON, voters
    )


def imputed_schedulings(history: DataFrame, *more: str) -> DataFrame:
    """``maintenance_rows`` with their reasons as the extract has them: first schedulings have no vote.

    Only the counted votes are shuffled and written. ``more`` names further extract columns.
    """
    scheduled = maintenance_rows(history, [*IMPUTATION_COLUMNS, *more])
    return weighted_imputation(scheduled, extract_counts(scheduled, IMPUTATION_COLUMNS))


def reason_modes(extract: DataFrame, level: str) -> DataFrame:
    """Mode of the observed cleaned reason per value of ``level``: (level, modo, votos, total)."""
    return impute.group_mode(extract, level, "motivo_limpio", COPIES)


def master_keys(work_orders: DataFrame) -> DataFrame:
    """Non-NULL master numbers with how many master rows hold each."""
    return (
        work_orders.where(F.col("otm_desc").isNotNull())
        .groupBy(F.col("otm_desc").alias("_master_desc"))
        .agg(F.count(F.lit(1)).alias("_master_rows"))
    )


def loaded_rows(imputed: DataFrame, work_orders: DataFrame) -> DataFrame:
    """The weighted rows behind the fact, with their master id: enough wherever numbers don't matter."""
    with_reason = rows.require_present(imputed, ["motivo"])
    return rows.parent_lookup(with_reason, work_orders, "otm_desc", "otm_desc", "otm_id")


def numbered_rows(imputed: DataFrame, previous: Mapping[str, str] | None = None) -> DataFrame:
    """Number each order's reschedulings with a reason 1..n by start date (NULL last) and row id.

    ``imputed`` holds the first schedulings too (see :func:`imputed_schedulings`); they get no
    number and drop out here, so that the rows of an order meet only once. A master id has one
    order number, so these are also the numbers per master id.
    """
    order = sequence.sort_key("fecha_inicio", "row_id")
    with_reason = F.col("motivo").isNotNull()
    return sequence.number_after_first(
        imputed, ["otm_desc"], order, occurrence_order(), with_reason, "n_reprogramacion", previous=previous
    )


def load_counts(scheduled: DataFrame, numbered: DataFrame, dimension: DataFrame, work_orders: DataFrame) -> DataFrame:
    """One row: extracted, unimputed, orphans, dimension_rows and loaded.

    Rows are summed per order number before they meet the master.
    """
    extracted = scheduled.groupBy("otm_desc").agg((F.sum(COPIES) - 1).alias("_all"))
    reasoned = numbered.groupBy(F.col("otm_desc").alias("_number")).agg(F.count(F.lit(1)).alias("_n"))
    per_number = extracted.join(reasoned, F.col("otm_desc") == F.col("_number"), "left").withColumn("_with", F.coalesce("_n", F.lit(0)))
    tagged = per_number.join(master_keys(work_orders), F.col("otm_desc") == F.col("_master_desc"), "left")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    sums = tagged.agg(
        total(F.col("_all")).alias("extracted"),
        total(F.col("_all") - F.col("_with")).alias("unimputed"),
        total(F.when(F.col("_master_rows").isNull(), F.col("_with"))).alias("orphans"),
        total(F.col("_with") * F.col("_master_rows")).alias("loaded"),
    )
    reasons = dimension.agg(F.count(F.lit(1)).alias("dimension_rows"))
    return sums.crossJoin(reasons).select("extracted", "unimputed", "orphans", "dimension_rows", "loaded")


def numbered_reasons(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The schedulings, the numbered reschedulings and the reason dimension of a run.

    The dimension has the distinct reasons with ids 1..n in order of first appearance in the
    extract. Rows carry the short ``_reason`` instead of the text wherever they are shuffled.
    """
    scheduled = maintenance_rows(history, IMPUTATION_COLUMNS)
    votes = extract_counts(scheduled, IMPUTATION_COLUMNS)
    reasons = materialize(dimensions.sorted_catalog(votes, CLEAN_REASON, "_reason", "_text"))
    imputed = weighted_imputation(scheduled, votes).join(reasons, F.col("motivo") == F.col("_text"), "left")
    imputed = imputed.select("otm_desc", "row_id", "fecha_inicio", F.col("_reason").alias("motivo"))
    numbered = materialize(numbered_rows(imputed).select("otm_desc", "fecha_inicio", F.col("motivo").alias("_reason"), "n_reprogramacion"))
    # Within an order, the numbers follow the extract's order.
    seen = dimensions.first_seen_catalog(numbered, "_reason", F.struct("otm_desc", "n_reprogramacion"), DIM_ID)
    dimension = materialize(seen.join(reasons, "_reason").select(DIM_ID, F.col("_text").alias(DIM_DESC), "_reason"))
    return scheduled, numbered, dimension


@dataclass
class ReschedulingResult:
    """Outputs of one rescheduling run; ``report`` is the fact with its order numbers and reason texts."""

    dimension: DataFrame
    fact: DataFrame
    counts: DataFrame
    report: DataFrame


def run_rescheduling(history: DataFrame, work_orders: DataFrame) -> ReschedulingResult:
    """Compute dimension, fact and counts; no target is written.

    Rows are shuffled once, to be numbered within their order, and written with their numbers.
    All outputs read them from there.
    """
    scheduled, numbered, dimension = numbered_reasons(history)
    report = rows.parent_lookup(numbered.join(dimension, "_reason"), work_orders, "otm_desc", "otm_desc", "otm_id")
    counts = load_counts(scheduled, numbered, dimension, work_orders)
    return ReschedulingResult(dimension.select(DIM_ID, DIM_DESC), rows.fact_projection(report, RESCHEDULING_FACT), counts, report)


def expanded(df: DataFrame, cols: list[str], index: str | None = None) -> DataFrame:
    """Row-level view of the weighted extract or imputed rows: each row repeated ``copies`` times.

    These frames are scans of the written extract with broadcast lookups, so the
    expansion reads them directly instead of writing them again.
    """
    return sequence.expand_copies(df.select(*cols, COPIES), COPIES, index, cheap_input=True)
