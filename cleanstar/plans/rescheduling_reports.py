"""Reports over the rescheduling job's rows, fact and dimension.

Aggregations are weighted by ``copies`` and combine map-side. Nothing here uses a
window partitioned by work order over row-level data: gaps between consecutive
reschedulings come from an equi-join on (work order, number), the latest row of an
order from a ``max_by`` aggregation, and ranks from windows over small aggregated
tables only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.functions.text import month_start
from cleanstar.operators import rows, sequence
from cleanstar.operators.sequence import COPIES, expand_copies
from cleanstar.plans import rescheduling as job
from cleanstar.plans import rescheduling_queries as rq
from cleanstar.session import materialize
from cleanstar.sources import read_input

MICROS_PER_DAY = 86_400_000_000
LATE_AFTER_SECONDS = 604_800
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (error about 1/accuracy of the count).
QUANTILE_ACCURACY = 10_000
# Most reasons reported, and values that the sketch keeps track of.
HEAVY_HITTERS, HEAVY_HITTER_COUNTERS = 200, 10_000
HEAVY_HITTER_SHARE = 0.0075


def _days_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / MICROS_PER_DAY


def _extract(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The weighted extract with its keys and ``columns`` only, read once by each report."""
    return job.extract_rows(read_input(spark, data_dir, "historico_ot"), columns)


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted rows behind the fact, for reports that don't need their numbers."""
    return job.loaded_rows(rq.imputed_rows(spark, data_dir), read_input(spark, data_dir, "orden_man"))


def top_rescheduled_work_orders(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The work orders rescheduled most often, with their numbers."""
    counts = _loaded(spark, data_dir).groupBy("otm_id").agg(F.sum(COPIES).cast("long").alias("reprogramaciones"))
    best = counts.orderBy(F.col("reprogramaciones").desc(), F.col("otm_id").asc()).limit(top)
    master = read_input(spark, data_dir, "orden_man").select("otm_id", "otm_desc")
    named = best.join(master, "otm_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("reprogramaciones").desc(), F.col("otm_id").asc()))
    return named.select(rank.cast("int").alias("rango"), "otm_id", "otm_desc", "reprogramaciones")


def reschedulings_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reschedulings and rescheduled orders per site and month of the new start date."""
    extract = _extract(spark, data_dir, "nombre_faena").where(F.col("fecha_inicio").isNotNull())
    return extract.groupBy("nombre_faena", month_start(F.col("fecha_inicio")).alias("mes")).agg(
        F.sum(COPIES).cast("long").alias("reprogramaciones"),F.count_distinct("otm_desc").alias("ordenes")
    )


def approx_distinct_orders_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like reschedulings_by_site_month, with the distinct orders estimated by HyperLogLog++."""
    extract = _extract(spark, data_dir, "nombre_faena").where(F.col("fecha_inicio").isNotNull())
    return extract.groupBy("nombre_faena", month_start(F.col("fecha_inicio")).alias("mes")).agg(
        F.sum(COPIES).cast("long").alias("filas"),
        F.approx_count_distinct("otm_desc", rsd=DISTINCT_RSD).cast("double").alias("ordenes_aprox"),
    )


def approx_reschedule_quantiles_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: work orders, and approximate median and 90th percentile of reschedulings per order."""
    extract = _extract(spark, data_dir, "nombre_faena").where(F.col("nombre_faena").isNotNull())
    per_order = extract.groupBy("nombre_faena", "otm_desc").agg(F.sum(COPIES).alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9], QUANTILE_ACCURACY)
    out = per_order.groupBy("nombre_faena").agg(F.count(F.lit(1)).alias("ordenes"), q.alias("_q"))
    return out.select(
        "nombre_faena", "ordenes", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def approx_frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed reasons holding about 1% or more of all observed reasons, with their counts.

    One pass with a frequent-items sketch: every reason with 1% of the rows is reported,
    and none under 0.5% can be.
    """
    observed = job.observed_reasons(read_input(spark, data_dir, "historico_ot"))
    top = F.expr(f"approx_top_k(motivo, {HEAVY_HITTERS}, {HEAVY_HITTER_COUNTERS})").alias("top")
    found = expand_copies(observed, COPIES).agg(top, F.count("motivo").alias("n"))
    heavy = found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * HEAVY_HITTER_SHARE)
    return heavy.select(F.col("t.item").alias("motivo"), F.col("t.count").alias("filas_aprox"))


def reason_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each reason within each site, after cleaning and imputation."""
    imputed = rows.require_present(rq.imputed_counts(spark, data_dir, "nombre_faena", "motivo"), ["motivo"])
    counts = imputed.groupBy("nombre_faena", "motivo").agg(F.sum(COPIES).cast("long").alias("filas"))
    totals = counts.groupBy(F.col("nombre_faena").alias("_site")).agg(F.sum("filas").alias("_total"))
    shared = counts.join(totals, F.col("nombre_faena").eqNullSafe(F.col("_site")))
    return shared.select("nombre_faena", "motivo", "filas", (F.col("filas") / F.col("_total")).alias("share"))


def equipment_reschedule_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment ranked within each site by reschedulings (dense rank, most first).

    The rank window runs over the distinct counts of a site, not over its equipment.
    """
    extract = _extract(spark, data_dir, "nombre_faena", "equipo_desc").where(F.col("equipo_desc").isNotNull())
    counts = extract.groupBy("nombre_faena", "equipo_desc").agg(F.sum(COPIES).cast("long").alias("reprogramaciones"))
    counts = materialize(counts)
    levels = counts.select(F.col("nombre_faena").alias("_site"), F.col("reprogramaciones").alias("_n")).distinct()
    ranked = levels.withColumn(
        "rango", F.dense_rank().over(Window.partitionBy("_site").orderBy(F.col("_n").desc())).cast("int")
    )
    cond = counts["nombre_faena"].eqNullSafe(ranked["_site"]) & (counts["reprogramaciones"] == ranked["_n"])
    out = counts.join(ranked, cond)
    return out.select("nombre_faena", "equipo_desc", "reprogramaciones", "rango")


def reschedule_delay_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the original planned date to the new start, per activity: mean and largest."""
    extract = _extract(spark, data_dir, "actividad", "fecha_original")
    extract = rows.require_present(extract, ["actividad", "fecha_original", "fecha_inicio"])
    delay = _days_between("fecha_original", "fecha_inicio")
    w = F.col(COPIES)
    out = extract.groupBy("actividad").agg(
        F.sum(w).cast("long").alias("filas"),
        (F.sum(delay * w) / F.sum(w)).alias("atraso_medio"),
        F.max(delay).alias("atraso_max"),
    )
    return out


def reschedule_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive reschedulings of each loaded work order.

    The previous date is taken over while the rows are numbered.
    """
    imputed = job.imputed_schedulings(read_input(spark, data_dir, "historico_ot"))
    has_reason = F.when(F.col("motivo").isNotNull(), True).alias("motivo")
    numbered = job.numbered_rows(imputed.select("otm_desc", "row_id", "fecha_inicio", has_reason), {"fecha_inicio": "anterior"})
    gaps = numbered.select(
        "otm_desc", F.col("n_reprogramacion").cast("int"), _days_between("anterior", "fecha_inicio").alias("dias")
    )
    loaded = rows.parent_lookup(gaps, read_input(spark, data_dir, "orden_man"), "otm_desc", "otm_desc", "otm_id")
    return loaded.select("otm_id", "n_reprogramacion", "dias")


def work_order_last_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rescheduling of each loaded work order: start date and reason text."""
    last = F.max_by(F.struct("fecha_inicio", "motivo"), job.occurrence_order()).alias("_last")
    found = _loaded(spark, data_dir).groupBy("otm_id").agg(last)
    return found.select("otm_id", F.col("_last.fecha_inicio").alias("ultima_fecha"), F.col("_last.motivo").alias("ultimo_motivo"))


def reschedulings_per_work_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded work order: reschedulings, first and last start, distinct reasons."""
    return _loaded(spark, data_dir).groupBy("otm_id").agg(
        F.sum(COPIES).cast("long").alias("reprogramaciones"),
        F.min("fecha_inicio").alias("primera"),
        F.max("fecha_inicio").alias("ultima"),
        F.count_distinct("motivo").alias("motivos"),
    )


def rescheduling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with work-order number and reason text resolved."""
    result = job.run_rescheduling(read_input(spark, data_dir, "historico_ot"), read_input(spark, data_dir, "orden_man"))
    number = F.col("n_reprogramacion").cast("int").alias("n_reprogramacion")
    return result.report.select("otm_id", "otm_desc", number, "fecha_inicio", job.DIM_DESC)


def activity_reschedule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per activity: rows, work orders, imputed reasons and reasons left missing."""
    imputed = rq.imputed_rows(spark, data_dir)
    w = F.col(COPIES)
    src = F.col("fuente")
    return imputed.groupBy("actividad").agg(
        F.sum(w).cast("long").alias("filas"),
        F.count_distinct("otm_desc").alias("ordenes"),
        F.coalesce(F.sum(F.when(src.isin("actividad", "estado"), w)), F.lit(0)).cast("long").alias("imputadas"),
        F.coalesce(F.sum(F.when(src == job.NO_REASON, w)), F.lit(0)).cast("long").alias("sin_motivo"),
    )


def master_orders_never_rescheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master work orders without any loaded rescheduling."""
    loaded = _loaded(spark, data_dir).select(F.col("otm_id").alias("_id")).distinct()
    master = read_input(spark, data_dir, "orden_man")
    return master.join(loaded, master["otm_id"] == loaded["_id"], "left_anti").select("otm_id", "otm_desc")


def work_order_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per master work order: loaded reschedulings next to its purchase-request lines."""
    resched = _loaded(spark, data_dir).groupBy(F.col("otm_id").alias("_rid")).agg(F.sum(COPIES).alias("_r"))
    lines = read_input(spark, data_dir, "solicitud_items").where(F.col("numero_ot").isNotNull())
    per_number = lines.groupBy(F.col("numero_ot").alias("_num")).agg(F.count(F.lit(1)).alias("_l"))
    master = read_input(spark, data_dir, "orden_man")
    out = master.join(resched, master["otm_id"] == resched["_rid"], "left").join(
        per_number, master["otm_desc"] == per_number["_num"], "left"
    )
    out = out.select(
        "otm_id",
        "otm_desc",
        F.coalesce("_r", F.lit(0)).cast("long").alias("reprogramaciones"),
        F.coalesce("_l", F.lit(0)).cast("long").alias("lineas_compra"),
    )
    return out.where((F.col("reprogramaciones") > 0) | (F.col("lineas_compra") > 0))


def late_arrivals_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reached the extract more than seven days after their start, per site and month."""
    history = read_input(spark, data_dir, "historico_ot").where(F.col("fecha_inicio").isNotNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("fecha_inicio"), F.col("cargado_en"))
    late = lag_us > LATE_AFTER_SECONDS * 1_000_000
    out = history.groupBy("nombre_faena", month_start(F.col("fecha_inicio")).alias("mes")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(late).alias("tardias"),
        F.max(F.when(late, lag_us / MICROS_PER_DAY)).alias("retraso_max_dias"),
    )
    return out.where(F.col("tardias") > 0)


def reason_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons per calendar month of the start date, and how many were imputed."""
    imputed = rows.require_present(rq.imputed_counts(spark, data_dir, "mes", "motivo", "fuente"), ["mes", "motivo"])
    w = F.col(COPIES)
    return imputed.groupBy("mes", "motivo").agg(
        F.sum(w).cast("long").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("fuente").isin("actividad", "estado"), w)), F.lit(0)).cast("long").alias("imputadas"),
    )


def history_sample_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of history rows, each chosen by a seeded hash of its id.

    The sample doesn't depend on how the table is stored or split. Copies of a record are
    numbered and chosen one by one, so that a record with many copies has its share.
    """
    history = read_input(spark, data_dir, "historico_ot")
    chosen = lambda copy: F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), "row_id", copy), F.lit(1_000_000)) < int(SAMPLE_FRACTION * 1_000_000)
    repeated = materialize(history.groupBy("row_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    single = history.where(chosen(F.lit(0).cast("long"))).join(repeated, "row_id", "left_anti")
    copies = sequence.expand_copies(repeated, "_n", index="_copy", cheap_input=True).where(chosen(F.col("_copy").cast("long")))
    kept = copies.groupBy("row_id").agg(F.count(F.lit(1)).alias("_kept"))
    records = history.join(kept, "row_id").dropDuplicates(["row_id"])
    return single.select(*history.columns).unionByName(sequence.expand_copies(records.select(*history.columns, "_kept"), "_kept"))
