"""Loading jobs: compute results first, then publish the target tables whole.

The rescheduling job publishes the reason dimension and the fact as one unit, the
purchase job its two catalogs. Results are checkpointed before anything is written,
so a failure while computing leaves the published tables as they were, and a rerun
publishes a complete new version rather than appending.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanstar.operators import dimensions
from cleanstar.plans import purchases as pjob
from cleanstar.plans import rescheduling as rjob
from cleanstar.schemas import RESCHEDULING_FACT
from cleanstar.session import materialize, scratch_dir
from cleanstar.sinks.publish import overwrite_parts, publish, read_published, read_published_unit
from cleanstar.sources import read_input

log = logging.getLogger(__name__)

REASON_TABLE = "motivo_reprogramacion"
FACT_TABLE = "reprogramacion_otm"
REASON_CATALOG_TABLE = "motivo_compra"
ITEM_CATALOG_TABLE = "item"
PURCHASE_FACT_TABLE = "solicitud_compra"

FACT_KEY = ["otm_id", "n_reprogramacion"]
FACT_VALUES = ["fecha_inicio", "motivo_reprogramacion_id"]
# A merged fact is kept in parts of so many work-order ids. Only changed parts are written again.
PART, PART_ORDERS = "parte", 1000


@dataclass
class LoadOutcome:
    version: str
    counts: dict[str, int]


def load_rescheduling(spark: SparkSession, data_dir: str, target_root: str) -> LoadOutcome:
    """Run the rescheduling job and publish dimension and fact together; returns the run counts."""
    history = read_input(spark, data_dir, "historico_ot")
    work_orders = read_input(spark, data_dir, "orden_man")
    result = rjob.run_rescheduling(history, work_orders)
    counts = result.counts.first().asDict()
    version = publish(spark, target_root, {REASON_TABLE: result.dimension, FACT_TABLE: result.fact})
    log.info("rescheduling load %s: %s", version, counts)
    return LoadOutcome(version, counts)


def load_purchases(spark: SparkSession, data_dir: str, target_root: str) -> LoadOutcome:
    """Run the purchase job and publish both catalogs together; returns the run counts."""
    lines = read_input(spark, data_dir, "solicitud_items")
    vocab = pjob.load_vocabularies(read_input(spark, data_dir, "terminos"), read_input(spark, data_dir, "abreviaturas"))
    result = pjob.run_purchases(lines, vocab)
    counts = result.counts.first().asDict()
    tables = {REASON_CATALOG_TABLE: result.reason_catalog, ITEM_CATALOG_TABLE: result.item_catalog}
    version = publish(spark, target_root, tables)
    log.info("purchase load %s: %s", version, counts)
    return LoadOutcome(version, counts)


def published_catalogs(spark: SparkSession, root: str) -> DataFrame:
    return pjob.catalogs_long(*read_published_unit(spark, root, [REASON_CATALOG_TABLE, ITEM_CATALOG_TABLE]))


def purchase_fact(lines: DataFrame, work_orders: DataFrame, vocab: pjob.Vocabularies, catalogs: list[DataFrame]) -> DataFrame:
    """One row per purchase line and matching work order, with the ids of its two concepts.

    Copies of a line count once. A line without a known work order keeps one row. ``catalogs``
    are the reason and the item catalog.
    """
    fact = pjob.tag_concepts(lines.dropDuplicates(["solicitud_item_id"]), vocab)
    sides = (
        (catalogs[0], pjob.REASON_CATALOG_DESC, pjob.REASON_CONCEPT, "motivo_compra_id"),
        (catalogs[1], pjob.ITEM_CATALOG_DESC, pjob.ITEM_CONCEPT, "item_id"),
    )
    for catalog, desc, concept, id_col in sides:
        ids = catalog.select(F.col(desc).alias("_desc"), F.col("id").alias(id_col))
        fact = fact.join(ids, fact[concept] == ids["_desc"], "left").drop("_desc")
    orders = work_orders.where(F.col("otm_desc").isNotNull()).select("otm_id", "otm_desc").distinct()
    fact = fact.join(orders, fact["numero_ot"] == orders["otm_desc"], "left")
    return fact.select("solicitud_item_id", "otm_id", "fecha_solicitud", "motivo_compra_id", "item_id", "cantidad")


def purchase_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both purchase catalogs and the purchase fact into a new target folder; returns the published fact."""
    root = scratch_dir(spark, "purchase-fact")
    lines = read_input(spark, data_dir, "solicitud_items")
    vocab = pjob.load_vocabularies(read_input(spark, data_dir, "terminos"), read_input(spark, data_dir, "abreviaturas"))
    result = pjob.run_purchases(lines, vocab)
    catalogs = [materialize(result.reason_catalog), materialize(result.item_catalog)]
    fact = purchase_fact(lines, read_input(spark, data_dir, "orden_man"), vocab, catalogs)
    publish(spark, root, {REASON_CATALOG_TABLE: catalogs[0], ITEM_CATALOG_TABLE: catalogs[1], PURCHASE_FACT_TABLE: fact})
    return read_published(spark, root, PURCHASE_FACT_TABLE)


def rescheduling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rescheduling job into a new target folder; returns the published fact rows."""
    root = scratch_dir(spark, "rescheduling")
    load_rescheduling(spark, data_dir, root)
    return read_published(spark, root, FACT_TABLE)


def purchase_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole purchase job into a new target folder; returns both published catalogs."""
    root = scratch_dir(spark, "purchases")
    load_purchases(spark, data_dir, root)
    return published_catalogs(spark, root)


def rescheduling_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then run again on the same inputs as a rerun would; returns the published fact.

    The rerun publishes a complete new version; readers never see a mix of runs.
    """
    root = scratch_dir(spark, "rescheduling-restart")
    load_rescheduling(spark, data_dir, root)
    load_rescheduling(spark, data_dir, root)
    return read_published(spark, root, FACT_TABLE)


def purchase_catalog_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogs, then rerun on the same inputs; returns the published catalogs."""
    root = scratch_dir(spark, "purchases-restart")
    load_purchases(spark, data_dir, root)
    load_purchases(spark, data_dir, root)
    return published_catalogs(spark, root)


def run_all(spark: SparkSession, data_dir: str, target_root: str) -> list[tuple[str, bool, int | None]]:
    """Run the rescheduling job, then the purchase job, each isolated from the other's failure."""
    outcomes: list[tuple[str, bool, int | None]] = []
    try:
        outcome = load_rescheduling(spark, data_dir, f"{target_root.rstrip('/')}/reprogramacion")
        outcomes.append(("reprogramacion", True, int(outcome.counts["loaded"])))
    except Exception:
        log.exception("rescheduling job failed")
        outcomes.append(("reprogramacion", False, None))
    try:
        outcome = load_purchases(spark, data_dir, f"{target_root.rstrip('/')}/compras")
        rows = int(outcome.counts["motivo_catalog_rows"]) + int(outcome.counts["item_catalog_rows"])
        outcomes.append(("compras", True, rows))
    except Exception:
        log.exception("purchase job failed")
        outcomes.append(("compras", False, None))
    return outcomes


def etl_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs into a new target folder, one outcome row per job."""
    outcomes = run_all(spark, data_dir, scratch_dir(spark, "etl"))
    return spark.createDataFrame(outcomes, "job string, ok boolean, rows_loaded bigint")


def run_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_input(spark, data_dir, "historico_ot")
    return rjob.numbered_reasons(history)[-1].select(rjob.DIM_ID, rjob.DIM_DESC)


def reason_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's reasons with ids by first appearance, published to a new target folder and read back."""
    root = scratch_dir(spark, "reason-dimension")
    publish(spark, root, {REASON_TABLE: run_dimension(spark, data_dir)})
    return read_published(spark, root, REASON_TABLE)


def reason_dimension_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's reasons against the loaded dimension: new, retired and kept."""
    run = run_dimension(spark, data_dir).select(
        F.col(rjob.DIM_DESC).alias("descripcion"), F.col(rjob.DIM_ID).alias("id_nuevo")
    )
    current = (
        read_input(spark, data_dir, "motivo_vigente")
        .groupBy(F.col(rjob.DIM_DESC).alias("descripcion"))
        .agg(F.min(rjob.DIM_ID).alias("id_vigente"))
    )
    both = run.join(current, "descripcion", "full_outer")
    estado = (
        F.when(F.col("id_vigente").isNull(), F.lit("nuevo"))
        .when(F.col("id_nuevo").isNull(), F.lit("retirado"))
        .otherwise(F.lit("vigente"))
    )
    return both.select("descripcion", estado.alias("estado"), "id_vigente", "id_nuevo")


def reason_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's new reasons to a target table that holds the loaded dimension.

    Returns the target table, with ``nuevo`` true for the appended rows.
    """
    existing = read_input(spark, data_dir, "motivo_vigente")
    target = scratch_dir(spark, "reason-upsert")
    existing.write.parquet(target)
    last = existing.agg(F.coalesce(F.max(rjob.DIM_ID), F.lit(0))).first()[0]
    append_new_reasons(spark, existing, run_dimension(spark, data_dir), target)
    merged = spark.read.schema(existing.schema).parquet(target)
    return merged.select(rjob.DIM_ID, rjob.DIM_DESC, (F.col(rjob.DIM_ID) > last).alias("nuevo"))


def append_new_reasons(spark: SparkSession, existing: DataFrame, incoming: DataFrame, target_path: str) -> DataFrame:
    """Append the reasons of ``incoming`` missing from ``existing`` to the table at ``target_path``.

    Existing rows are never rewritten; returns the appended rows.
    """
    appended, _ = dimensions.upsert_dimension(existing, incoming, rjob.DIM_ID, rjob.DIM_DESC)
    appended = materialize(appended)
    appended.write.mode("append").parquet(target_path)
    return appended


def fact_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keyed diff of two fact tables: one row per key with ``accion`` insert/update/delete/keep."""
    old = existing.select(*FACT_KEY, *[F.col(c).alias(f"_old_{c}") for c in FACT_VALUES])
    both = incoming.join(old, FACT_KEY, "full_outer")
    new_missing = F.col(FACT_VALUES[1]).isNull()
    old_missing = F.col(f"_old_{FACT_VALUES[1]}").isNull()
    same = F.lit(True)
    for c in FACT_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    action = (
        F.when(old_missing, F.lit("insert"))
        .when(new_missing, F.lit("delete"))
        .when(same, F.lit("keep"))
        .otherwise(F.lit("update"))
    )
    return both.withColumn("accion", action)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The fact that :func:`merge_fact` keeps under ``root``; empty before the first merge."""
    schema = T.StructType([*RESCHEDULING_FACT, T.StructField(PART, T.LongType())])
    path = f"{root.rstrip('/')}/{FACT_TABLE}"
    spark.createDataFrame([], schema).write.mode("append").partitionBy(PART).parquet(path)  # makes the folder
    return spark.read.schema(schema).parquet(path).select(*RESCHEDULING_FACT.fieldNames())


def merge_fact(spark: SparkSession, root: str, incoming: DataFrame, dimension: DataFrame) -> dict[str, int]:
    """Bring the fact under ``root`` up to date with ``incoming`` by keyed merge.

    The dimension of the same run is written first. Only parts with an inserted, updated or
    deleted row are written again; if one of them has lost all its rows, the whole table is.
    A merge that was stopped is completed by merging again. Returns the number of rows inserted,
    updated, deleted and kept.
    """
    part = F.expr(f"otm_id div {PART_ORDERS}")
    changes = materialize(fact_changes(read_merged(spark, root), incoming).withColumn(PART, part))
    dimension.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{REASON_TABLE}")
    rows = changes.where("accion != 'delete'").select(*incoming.columns, PART)
    stays = F.count_if(F.col("accion") != "delete")
    changed = changes.groupBy(PART).agg(stays.alias("_stays"), F.count_if(F.col("accion") != "keep").alias("_new")).where("_new > 0")
    changed = materialize(changed)
    path = f"{root.rstrip('/')}/{FACT_TABLE}"
    if changed.where("_stays = 0").isEmpty():
        overwrite_parts(rows.join(changed.select(PART), PART, "left_semi").select(*rows.columns), path, [PART])
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(PART).parquet(path)
    return {r["accion"]: r["count"] for r in changes.groupBy("accion").count().collect()}


def rescheduling_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up a target with the history's last day of arrivals; returns the merged fact.

    The target first gets the fact as it stood before that day, then the whole history's
    fact is merged into it.
    """
    root = scratch_dir(spark, "fact-merge")
    history = read_input(spark, data_dir, "historico_ot")
    work_orders = read_input(spark, data_dir, "orden_man")
    last_day = history.agg(F.date_trunc("day", F.max("cargado_en")).cast("timestamp_ntz")).first()[0]
    for arrived in (history.where(F.col("cargado_en") < F.lit(last_day).cast("timestamp_ntz")), history):
        result = rjob.run_rescheduling(arrived, work_orders)
        merge_fact(spark, root, result.fact, result.dimension)
    return read_merged(spark, root)
