"""Purchase reports against a plain-Python computation over the dirty tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest

from cleanstar.plans import purchase_queries as pq
from tests.texts import CleanTexts


@pytest.fixture(scope="module")
def texts(spark, odd):
    return CleanTexts(spark, odd)


@pytest.fixture(scope="module")
def tagged(spark, odd, texts):
    lines = spark.read.parquet(f"{odd}/solicitud_items.parquet").collect()
    out = []
    for r in lines:
        m = texts.reason(r["motivo_compra"])
        i = texts.item(r["item_material_o_servicio"])
        out.append((r, m, i))
    return out


def test_tag_purchase_lines(spark, odd, tagged):
    want = Counter((r["solicitud_item_id"], r["numero_ot"], m, i) for r, m, i in tagged)
    got = Counter(tuple(r) for r in pq.tag_purchase_lines(spark, odd).collect())
    assert got == want


def test_concept_pair_counts(spark, odd, tagged):
    lines = Counter()
    orders = defaultdict(set)
    for r, m, i in tagged:
        if m is not None and i is not None:
            lines[(m, i)] += 1
            if r["numero_ot"] is not None:
                orders[(m, i)].add(r["numero_ot"])
    want = {k: (n, len(orders[k])) for k, n in lines.items()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in pq.concept_pair_counts(spark, odd).collect()}
    assert got == want


def test_item_concept_by_month(spark, odd, tagged):
    lines = Counter()
    qty = {}
    for r, _, i in tagged:
        if i is None:
            continue
        key = (date(r["fecha_solicitud"].year, r["fecha_solicitud"].month, 1), i)
        lines[key] += 1
        if r["cantidad"] is not None:
            qty[key] = qty.get(key, 0.0) + r["cantidad"]
    got = {(r[0], r[1]): (r[2], r[3]) for r in pq.item_concept_by_month(spark, odd).collect()}
    assert set(got) == set(lines)
    for key, n in lines.items():
        assert got[key][0] == n
        assert (got[key][1] is None and key not in qty) or abs(got[key][1] - qty[key]) < 1e-6


def test_work_order_purchase_summary(spark, odd, tagged):
    master = spark.read.parquet(f"{odd}/orden_man.parquet").collect()
    per_number = defaultdict(list)
    for r, _, i in tagged:
        if r["numero_ot"] is not None:
            per_number[r["numero_ot"]].append((i, r["cantidad"]))
    want = {}
    for m in master:
        rows = per_number.get(m["otm_desc"]) if m["otm_desc"] is not None else None
        if rows:
            qs = [q for _, q in rows if q is not None]
            want[m["otm_id"]] = (m["otm_desc"], len(rows), len({i for i, _ in rows if i is not None}), sum(qs) if qs else None)
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in pq.work_order_purchase_summary(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (d, n, items, q) in want.items():
        assert got[k][:3] == (d, n, items)
        assert (got[k][3] is None and q is None) or abs(got[k][3] - q) < 1e-6


def test_cleaning_counts(spark, odd, tagged):
    pairs = {}
    for r, m, i in tagged:
        key = (r["motivo_compra"], r["item_material_o_servicio"])
        if key != (None, None):
            pairs[key] = (m, i)
    want = {
        "extracted": len(pairs),
        "motivos_before": sum(1 for k in pairs if k[0] is not None),
        "motivos_after": sum(1 for v in pairs.values() if v[0] is not None),
        "items_before": sum(1 for k in pairs if k[1] is not None),
        "items_after": sum(1 for v in pairs.values() if v[1] is not None),
        "motivo_catalog_rows": len({v[0] for v in pairs.values() if v[0] is not None}),
        "item_catalog_rows": len({v[1] for v in pairs.values() if v[1] is not None}),
    }
    want["motivos_discarded"] = want["motivos_before"] - want["motivos_after"]
    want["items_discarded"] = want["items_before"] - want["items_after"]
    assert pq.purchase_cleaning_counts(spark, odd).first().asDict() == want


def test_normalized_text_catalog_ids(spark, odd, texts):
    lines = spark.read.parquet(f"{odd}/solicitud_items.parquet").collect()
    raw = {t for r in lines for t in (r["motivo_compra"], r["item_material_o_servicio"]) if t is not None}
    want = sorted({n for t in raw if (n := texts.normalized[t]) is not None})
    got = sorted((r["id"], r["normalizado"]) for r in pq.normalized_text_catalog(spark, odd).collect())
    assert got == list(enumerate(want, start=1))


def test_expansion_keeps_the_number_of_words(spark, odd):
    known = {r[0]: r[1] for r in spark.read.parquet(f"{odd}/abreviaturas.parquet").collect()}
    for normalized, expanded in pq.expand_abbreviations(spark, odd).select("normalizado", "expandido").collect():
        pairs = list(zip(normalized.split(" "), expanded.split(" "), strict=True))
        assert all(b == known[a] if a in known else a == b for a, b in pairs)
