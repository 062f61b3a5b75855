"""Rescheduling job outputs and checks as queries over a data folder.

Each function takes a session and the folder holding the input tables and returns a
DataFrame; nothing is collected. Row-level results expand the weighted rows of
:mod:`cleanstar.plans.rescheduling` back into one row per source record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.functions.text import month_start
from cleanstar.operators import rows, sequence
from cleanstar.operators.sequence import COPIES
from cleanstar.plans import rescheduling as job
from cleanstar.sources import read_input


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "historico_ot")


def _work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "orden_man")


def imputed_rows(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Weighted rows with their reason and its source; ``more`` names further extract columns."""
    return job.weighted_imputation(job.extract_rows(_history(spark, data_dir), [*job.IMPUTATION_COLUMNS, *more]))


def imputed_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Extracted rows with their reason filled in, as ``copies`` per combination of ``columns``.

    These may be extract columns, ``motivo``, ``fuente`` and ``mes``, the month of the new start.
    """
    imputed = job.imputed_schedulings(_history(spark, data_dir), *columns)
    return job.extract_counts(imputed.withColumn("mes", month_start(F.col("fecha_inicio"))), columns)


def history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance-order history rows after each order's first scheduling, renamed and ordered."""
    cols = list(job.EXTRACT_COLUMNS.values())
    extract = job.extract_rows(_history(spark, data_dir), cols)
    out = job.expanded(extract, cols, index="_copy")
    return out.orderBy(
        F.col("otm_desc").asc(), F.col("fecha_inicio").asc_nulls_last(), F.col("row_id").asc(), F.col("_copy")
    ).drop("_copy")


def work_order_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with a work-order number, numbered 1..n within its number."""
    history = _history(spark, data_dir).where(F.col("numero_otm").isNotNull())
    weighted = history.select("numero_otm", "row_id", "fecha_inicio", F.lit(1).cast("long").alias(COPIES))
    numbered = sequence.number_rows(
        weighted, ["numero_otm"], sequence.sort_key("fecha_inicio", "row_id"), "rn", weight=COPIES
    )
    return numbered.select("numero_otm", F.col("rn").cast("int").alias("rn"), "row_id", "fecha_inicio")


def first_schedule_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest row of each maintenance work order: the scheduling the job drops."""
    maint = rows.prefix_filter(_history(spark, data_dir), "numero_otm", job.MAINTENANCE_PREFIX)
    order = sequence.order_struct(
        "fecha_inicio", "row_id", F.col("motivo_no_cumplimiento"), nulls_last=["fecha_inicio"]
    )
    firsts = sequence.first_occurrence(maint, ["numero_otm"], order)
    return firsts.select(
        "numero_otm",
        F.col("_first._v1").alias("row_id"),
        F.col("_first._v0").alias("fecha_inicio"),
        F.col("_first._v2").alias("motivo_no_cumplimiento"),
    )


def reason_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted row with its cleaned or imputed reason and where it came from."""
    imputed = imputed_rows(spark, data_dir)
    return job.expanded(imputed, ["row_id", "otm_desc", "actividad", "estado_actividad", "motivo", "fuente"])


def reason_mode_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent observed reason per activity, with its votes and the activity's voters."""
    columns = ["actividad", job.CLEAN_REASON]
    return job.reason_modes(job.extract_counts(job.maintenance_rows(_history(spark, data_dir), columns), columns), "actividad")


def reason_mode_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent observed reason per activity state, with its votes and the state's voters."""
    columns = ["estado_actividad", job.CLEAN_REASON]
    return job.reason_modes(job.extract_counts(job.maintenance_rows(_history(spark, data_dir), columns), columns), "estado_actividad")


def rescheduling_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered rescheduling fact of a run (computed, not written)."""
    return job.run_rescheduling(_history(spark, data_dir), _work_orders(spark, data_dir)).fact


def rescheduling_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counts: extracted, unimputed, orphans, dimension rows and loaded rows."""
    return job.run_rescheduling(_history(spark, data_dir), _work_orders(spark, data_dir)).counts


def imputation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted rows per reason source, always the four sources."""
    imputed = imputed_counts(spark, data_dir, "fuente")
    counts = imputed.withColumnRenamed(COPIES, "_n")
    spark_ = imputed.sparkSession
    sources = spark_.createDataFrame([(s,) for s in job.SOURCES], "fuente string")
    out = sources.join(counts, "fuente", "left")
    return out.select("fuente", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("filas"))


def unimputed_reschedulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted rows left without a reason: none observed and no mode to fill one."""
    imputed = imputed_rows(spark, data_dir).where(F.col("fuente") == job.NO_REASON)
    return job.expanded(imputed, ["row_id", "otm_desc", "actividad", "estado_actividad", "fecha_inicio"])


def orphan_reschedulings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a reason whose work-order number is missing from the master."""
    imputed = rows.require_present(imputed_rows(spark, data_dir), ["motivo"])
    orphans = rows.without_parent(imputed, _work_orders(spark, data_dir), "otm_desc", "otm_desc")
    return job.expanded(orphans, ["row_id", "otm_desc", "fecha_inicio", "motivo"])


def reason_cleaning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons present before cleaning, after trimming and after imputation (one row)."""
    imputed = imputed_counts(spark, data_dir, "fuente", job.HAS_REASON)
    w = F.col(COPIES)
    src = F.col("fuente")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    out = imputed.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("filas"),
        total(F.col(job.HAS_REASON)).alias("crudos"),
        total(src == job.OBSERVED).alias("limpios"),
        total(src.isin("actividad", "estado")).alias("imputados"),
        total(src == job.NO_REASON).alias("sin_motivo"),
    )
    return out.select(
        "filas", "crudos", "limpios", (F.col("crudos") - F.col("limpios")).alias("blancos"), "imputados", "sin_motivo"
    )


def duplicate_master_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master numbers held by several ids, and the rescheduling rows each would multiply."""
    master = _work_orders(spark, data_dir).where(F.col("otm_desc").isNotNull())
    dups = (
        master.groupBy("otm_desc")
        .agg(F.count(F.lit(1)).cast("int").alias("n_ids"), F.array_sort(F.collect_list("otm_id")).alias("otm_ids"))
        .where(F.col("n_ids") >= 2)
    )
    imputed = rows.require_present(imputed_rows(spark, data_dir), ["motivo"])
    per_number = imputed.groupBy(F.col("otm_desc").alias("_d")).agg(F.sum(COPIES).alias("_n"))
    out = dups.join(per_number, dups["otm_desc"] == per_number["_d"], "left")
    return out.select("otm_desc", "n_ids", "otm_ids", F.coalesce("_n", F.lit(0)).cast("long").alias("reprogramaciones"))


def reason_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed reasons that differ only in letter case."""
    per_reason = job.observed_reasons(_history(spark, data_dir)).groupBy("motivo").agg(F.sum(COPIES).alias("_n"))
    grouped = per_reason.groupBy(F.lower("motivo").alias("clave")).agg(
        F.array_sort(F.collect_list("motivo")).alias("variantes"),
        F.sum("_n").cast("long").alias("filas"),
    )
    return grouped.where(F.size("variantes") >= 2)


def history_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source records delivered more than once, with their number of copies."""
    history = _history(spark, data_dir)
    counts = history.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copias"), F.any_value("numero_otm").alias("numero_otm")
    )
    return counts.where(F.col("copias") >= 2).select("row_id", "numero_otm", "copias")


def history_prefix_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the maintenance filter leaves out, by the number's first character."""
    history = _history(spark, data_dir)
    number = F.col("numero_otm")
    left_out = history.where(number.isNull() | ~number.startswith(job.MAINTENANCE_PREFIX))
    return left_out.groupBy(F.substring(number, 1, 1).alias("prefijo")).agg(
        F.count(F.lit(1)).alias("filas"), F.count_distinct(number).alias("numeros")
    )
