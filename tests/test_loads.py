"""Publishing whole tables, reruns, keyed merges and the run-all entry point."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cleanstar.plans import loads, purchase_queries, rescheduling_queries


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rescheduling_load_and_restart_match_the_computed_fact(spark, odd):
    fact = rescheduling_queries.rescheduling_fact(spark, odd)
    assert same(loads.rescheduling_load(spark, odd), fact)
    assert same(loads.rescheduling_load_restart(spark, odd), fact)


def test_purchase_load_and_restart(spark, sf001):
    catalogs = purchase_queries.purchase_catalogs(spark, sf001)
    loaded = loads.purchase_catalog_load(spark, sf001)
    assert same(loaded, catalogs)
    assert same(loads.purchase_catalog_restart(spark, sf001), catalogs)
    for name in ("motivo_compra", "item"):
        ids = sorted(r["id"] for r in loaded.where(F.col("catalogo") == name).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_fact_merge_updates_inserts_and_deletes(spark, sf001):
    fact = rescheduling_queries.rescheduling_fact(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-merge-")
    dim = spark.createDataFrame([], "motivo_reprogramacion_id long, motivo_reprogramacion_desc string")
    # An earlier table: one key removed, one value changed, one key that no longer exists.
    earlier = fact.where(~((F.col("otm_id") == fact.first()["otm_id"]) & (F.col("n_reprogramacion") == 1)))
    earlier = earlier.withColumn(
        "motivo_reprogramacion_id",
        F.when(F.col("n_reprogramacion") == 2, F.lit(-1)).otherwise(F.col("motivo_reprogramacion_id")),
    ).unionByName(spark.createDataFrame([(-5, 1, None, 1)], fact.schema))
    loads.merge_fact(spark, root, earlier, dim)
    changes = loads.merge_fact(spark, root, fact, dim)
    assert changes["insert"] == 1 and changes["delete"] == 1 and changes["update"] > 0
    assert same(loads.read_merged(spark, root), fact)
    again = loads.merge_fact(spark, root, fact, dim)
    assert set(again) == {"keep"}


def test_run_all_isolates_failures(spark, sf001, monkeypatch):
    def broken(*_args, **_kwargs):
        raise RuntimeError("simulated failure")

    monkeypatch.setattr(loads, "load_rescheduling", broken)
    outcomes = loads.run_all(spark, sf001, tempfile.mkdtemp(prefix="run-all-"))
    assert outcomes[0] == ("reprogramacion", False, None)
    assert outcomes[1][0] == "compras" and outcomes[1][1] is True and outcomes[1][2] > 0


def test_etl_run_all(spark, sf001):
    rows = {r["job"]: r for r in loads.etl_run_all(spark, sf001).collect()}
    assert rows["reprogramacion"]["ok"] and rows["compras"]["ok"]
    assert rows["reprogramacion"]["rows_loaded"] == rescheduling_queries.rescheduling_fact(spark, sf001).count()


def test_dimension_upsert_keeps_ids_and_is_idempotent(spark, sf001):
    merged = loads.reason_dimension_upsert(spark, sf001)
    existing = spark.read.parquet(os.path.join(sf001, "motivo_vigente.parquet"))
    kept = merged.where(~F.col("nuevo")).select("motivo_reprogramacion_id", "motivo_reprogramacion_desc")
    assert same(kept, existing)
    ids = [r[0] for r in merged.select("motivo_reprogramacion_id").collect()]
    assert len(ids) == len(set(ids))
    top = existing.agg(F.max("motivo_reprogramacion_id")).first()[0]
    new_ids = sorted(r[0] for r in merged.where(F.col("nuevo")).select("motivo_reprogramacion_id").collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    target = tempfile.mkdtemp(prefix="run-upsert-") + "/dim"
    existing.write.parquet(target)
    run = loads.run_dimension(spark, sf001)
    loads.append_new_reasons(spark, spark.read.parquet(target), run, target)
    assert loads.append_new_reasons(spark, spark.read.parquet(target), run, target).count() == 0


def test_merge_writes_only_changed_parts(spark, tmp_path):
    dim = spark.createDataFrame([(1, "Clima")], "motivo_reprogramacion_id long, motivo_reprogramacion_desc string")
    schema = "otm_id long, n_reprogramacion int, fecha_inicio timestamp_ntz, motivo_reprogramacion_id long"
    fact = spark.createDataFrame([(i * 500, 1, None, 1) for i in range(20)], schema)
    files = lambda: {(f.parent.name, f.name) for f in (tmp_path / loads.FACT_TABLE).glob("parte=*/*.parquet")}
    root = str(tmp_path)
    loads.merge_fact(spark, root, fact, dim)
    before = files()
    changed = fact.where("otm_id <> 3500").withColumn("motivo_reprogramacion_id", F.when(F.col("otm_id") == 4000, 2).otherwise(1).cast("long"))
    assert loads.merge_fact(spark, root, changed, dim) == {"keep": 18, "update": 1, "delete": 1}
    assert {part for part, _ in files() ^ before} == {"parte=3", "parte=4"}
    assert same(loads.read_merged(spark, root), changed)
    loads.merge_fact(spark, root, changed.where("otm_id >= 1000"), dim)  # a part without rows
    assert same(loads.read_merged(spark, root), changed.where("otm_id >= 1000"))
    loads.merge_fact(spark, root, changed.limit(0), dim)
    assert loads.read_merged(spark, root).count() == 0
    loads.merge_fact(spark, root, fact, dim)
    assert same(loads.read_merged(spark, root), fact)


def test_catching_up_gives_the_whole_fact(spark, odd):
    assert same(loads.rescheduling_fact_merge(spark, odd), rescheduling_queries.rescheduling_fact(spark, odd))


def test_purchase_fact_has_every_line_and_known_ids(spark, odd):
    fact = loads.purchase_fact_load(spark, odd).collect()
    keys = [(r["solicitud_item_id"], r["otm_id"]) for r in fact]
    assert len(keys) == len(set(keys))
    tagged = {r["solicitud_item_id"]: r for r in purchase_queries.tag_purchase_lines(spark, odd).collect()}
    assert {k for k, _ in keys} == set(tagged)
    names = {(r["catalogo"], r["id"]): r["descripcion"] for r in purchase_queries.purchase_catalogs(spark, odd).collect()}
    for row in fact:
        line = tagged[row["solicitud_item_id"]]
        assert names.get(("motivo_compra", row["motivo_compra_id"])) == line["motivo_compra_limpio"]
        assert names.get(("item", row["item_id"])) == line["item_limpio"]
    orders = defaultdict(set)
    for row in spark.read.parquet(os.path.join(odd, "orden_man.parquet")).collect():
        orders[row["otm_desc"]].add(row["otm_id"])
    wanted = set()
    for row in spark.read.parquet(os.path.join(odd, "solicitud_items.parquet")).collect():
        ids = orders[row["numero_ot"]] if row["numero_ot"] is not None else set()
        wanted |= {(row["solicitud_item_id"], i) for i in ids or {None}}
    assert set(keys) == wanted
