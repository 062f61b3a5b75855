"""Variant grouping against a brute-force union-find, and the learned imputation's held-out accuracy."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from cleanstar.operators import classify, graph, impute
from cleanstar.plans import reason_models as rm
from cleanstar.plans import rescheduling as job
from cleanstar.plans import rescheduling_queries as rq
from cleanstar.schemas import INPUT_SCHEMAS
from cleanstar.sources import read_input


def within_one(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def py_key(s: str) -> str:
    t = s.lower().translate(str.maketrans("áéíóúüñ", "aeiouun"))
    return " ".join(t.split())


def test_variant_groups_match_union_find(spark, odd):
    observed = rq.imputed_rows(spark, odd).where(F.col("fuente") == job.OBSERVED)
    weights = {r[0]: r[1] for r in observed.groupBy("motivo").agg(F.sum("copies")).collect()}
    reasons = sorted(weights)
    parent = {r: r for r in reasons}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {r: py_key(r) for r in reasons}
    for i, a in enumerate(reasons):
        for b in reasons[i + 1 :]:
            if within_one(keys[a], keys[b]):
                parent[find(a)] = find(b)
    groups: dict[str, list[str]] = {}
    for r in reasons:
        groups.setdefault(find(r), []).append(r)
    want = {}
    for members in groups.values():
        best = min(members, key=lambda m: (-weights[m], m))
        total = sum(weights[m] for m in members)
        for m in members:
            want[m] = (best, total)
    got = {r["motivo"]: (r["canonico"], r["grupo_filas"]) for r in rm.reason_variant_clustering(spark, odd).collect()}
    assert got == want


def test_near_duplicate_groups_small(spark):
    words = ["clima", "climas", "clma", "lluvia", "lluvias", "viento", "vientos", "xyz", "ab", "ba"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    comps = {r["w"]: r["component"] for r in graph.near_duplicate_groups(df, "w").collect()}
    assert comps["clima"] == comps["climas"] == comps["clma"]
    assert comps["lluvia"] == comps["lluvias"] != comps["clima"]
    assert comps["ab"] != comps["ba"]
    assert len({comps["xyz"], comps["viento"], comps["ab"]}) == 3


def test_learned_imputation_beats_mode_rule_on_held_out_rows(spark, sf001):
    data = rm.labelled_rows(job.extract_rows(read_input(spark, sf001, "historico_ot")))
    labelled = data.where(F.col("motivo_limpio").isNotNull())
    held = (F.abs(F.xxhash64("row_id", F.lit(11))) % 100) < 20
    train, test = labelled.where(~held), labelled.where(held)
    model = rm.fit_reason_model(train)
    test_rows = test.dropDuplicates(["row_id"])
    learned = classify.accuracy(classify.predict_backoff(test_rows, model, "p", "c"), "p", "motivo_limpio").first()[0]
    blind = train.unionByName(test.withColumn("motivo_limpio", F.lit(None).cast("string")))
    baseline = impute.impute_by_mode(blind, "motivo_limpio", job.IMPUTATION_LEVELS, "p", "f", "copies")
    truth = test_rows.select("row_id", F.col("motivo_limpio").alias("truth"))
    scored = baseline.join(truth, "row_id").dropDuplicates(["row_id"])
    rule = classify.accuracy(scored, "p", "truth").first()[0]
    assert learned >= rule


def test_learned_imputation_output(spark, sf001):
    out = rm.learned_reason_imputation(spark, sf001)
    rows_ = out.collect()
    assert len(rows_) == len({r["row_id"] for r in rows_})
    assert all(r["motivo_predicho"] is not None and 0 <= r["confianza"] <= 1 for r in rows_)
    observed = {
        r[0] for r in rq.imputed_rows(spark, sf001).where(F.col("fuente") == job.OBSERVED).select("motivo").collect()
    }
    assert {r["motivo_predicho"] for r in rows_} <= observed



def test_canonical_reason_dimension(spark, odd):
    dim = rm.canonical_reason_dimension(spark, odd).orderBy("motivo_canonico_id").collect()
    groups = rm.reason_variant_clustering(spark, odd).collect()
    assert [r["motivo_canonico_id"] for r in dim] == list(range(1, len(dim) + 1))
    assert [r["motivo_canonico"] for r in dim] == sorted({g["canonico"] for g in groups})
    sizes = {}
    for g in groups:
        sizes[g["canonico"]] = sizes.get(g["canonico"], 0) + 1
    assert {r["motivo_canonico"]: r["variantes"] for r in dim} == sizes
    observed = rq.imputed_rows(spark, odd).where(F.col("fuente") == job.OBSERVED).agg(F.sum("copies")).first()[0]
    assert sum(r["filas"] for r in dim) == observed


def test_components_of_a_long_chain(spark):
    # Made-up chain of 300 nodes and a node tied only to itself.
    edges = spark.range(299).selectExpr("299 - id as src", "298 - id as dst").union(spark.createDataFrame([(900, 900)]))
    got = {r[0]: r[1] for r in graph.connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 900: 900}


def test_imputation_backtest_hides_each_row(spark, odd):
    from cleanstar.plans.rescheduling_queries import reason_imputation

    rows = [r for r in reason_imputation(spark, odd).collect() if r["fuente"] == "observado"]
    groups = defaultdict(Counter)
    for row in rows:
        for level in ("actividad", "estado_actividad"):
            groups[level, row[level]][row["motivo"]] += 1
            groups[level, row[level], row["row_id"]][row["motivo"]] += 1
    wanted = Counter()
    for row in rows:
        guess, source = None, "ninguno"
        for level, label in (("estado_actividad", "estado"), ("actividad", "actividad")):
            votes = groups[level, row[level]] - groups[level, row[level], row["row_id"]]
            if row[level] is not None and votes:
                guess, source = min(votes, key=lambda m: (-votes[m], m)), label
        wanted[row["actividad"], source, "filas"] += 1
        wanted[row["actividad"], source, "aciertos"] += guess == row["motivo"]
    got = Counter()
    for r in rm.imputation_backtest(spark, odd).collect():
        got[r["actividad"], r["fuente"], "filas"] = r["filas"]
        got[r["actividad"], r["fuente"], "aciertos"] = r["aciertos"]
    assert got == wanted


def test_imputation_backtest_keeps_combinations_not_rows(spark, tmp_path, monkeypatch):
    # Made-up history: four orders, three reasons, and one row_id whose two rows differ.
    rows = [(i, "Cambio", "Abierta", f"M{i % 4}", datetime(2024, 1, 1 + i % 28), ("Clima", "Clima", "Repuesto")[i % 3]) for i in range(300)]
    rows += [(299, "Cambio", "Cerrada", "M3", datetime(2024, 1, 31), "Personal")]
    names = "row_id long, actividad string, estado_actividad string, numero_otm string, fecha_inicio timestamp_ntz, motivo_no_cumplimiento string"
    history = spark.createDataFrame(rows, names)
    schema = INPUT_SCHEMAS["historico_ot"]
    history = history.select(*[(F.col(f.name) if f.name in history.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    history.write.parquet(str(tmp_path / "historico_ot.parquet"))
    written, plain = [], rm.materialize
    monkeypatch.setattr(rm, "materialize", lambda df: written.append(plain(df)) or written[-1])
    got = {(r["fuente"], r["filas"], r["aciertos"]) for r in rm.imputation_backtest(spark, str(tmp_path)).collect()}
    # The first scheduling of each order is left out.
    left = sorted(rows, key=lambda r: (r[3], r[4], r[0]))
    left = [r for before, r in zip([None, *left], left) if before and before[3] == r[3]]
    assert got == {("actividad", len(left), sum(r[5] == "Clima" for r in left))}
    assert max(df.count() for df in written) < 20
