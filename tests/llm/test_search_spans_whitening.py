"""Lexical search, repeated passages and whitening on small made-up rows, against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanstar.llm import ranked_search, repeated_spans, whitening

WORDS = [a + b for a in "ba co du fe gi lo mu na pe ri".split() for b in "l n r s t ra mo ki".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


# Passages: copies, overlaps, a chain of shared parts, runs of one word, and odd rows.


def texts_with_passages() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    shared = [prose(rng, n) for n in (49, 50, 51, 80, 400)]
    texts = [f"{prose(rng, rng.randint(0, 60))} {rng.choice(shared)}\n {rng.choice(shared)}\t{prose(rng, 30)}" for _ in range(40)]
    cut = shared[4].split()
    texts += [" ".join(cut[k : k + 90]) for k in (0, 30, 60, 200)] + [" ".join([*cut[:70], "other", *cut[70:200]])]
    texts += [None, "", "one", "x " * 300, "x " * 90, texts[0], texts[0], texts[0].upper(), prose(rng, 20_000)]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return [*rows, rows[1], (rows[2][0], rows[3][1]), (None, rows[4][1])]


def without_repeats(rows, span: int) -> Counter:
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict = {}
    for i, w in words:
        for p in range(len(w) - span + 1) if i is not None else ():
            key = tuple(w[p : p + span])
            first[key] = min(first.get(key, i), i)
    found: Counter = Counter()
    for i, w in words:
        gone = set()
        for p in range(len(w) - span + 1) if i is not None else ():
            if first[tuple(w[p : p + span])] < i:
                gone.update(range(p, p + span))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        found[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("span", [50, 7])
def test_repeated_passages_match_plain_search(spark, span):
    rows = texts_with_passages()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit(1), "version": F.lit("own")})
    got = repeated_spans.removed_words(docs.repartition(5), span)
    assert Counter(tuple(r) for r in got.collect()) == without_repeats(rows, span)


def test_texts_without_repeats_keep_their_columns(spark):
    rows = texts_with_passages()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit("own"))
    got = repeated_spans.remove_repeated_spans(docs)
    assert got.columns == docs.columns and {r["at"] for r in got.collect()} == {"own"}
    hashed = Counter((r["doc_id"], hashlib.sha256(" ".join((r["text"] or "").split()).encode()).hexdigest()) for r in got.collect())
    assert hashed == Counter((i, sha) for i, _, _, sha in without_repeats(rows, 50).elements())
    empty = spark.createDataFrame([], docs.schema)
    assert repeated_spans.remove_repeated_spans(empty).count() == repeated_spans.removed_words(empty).count() == 0


# Search.


def plain_search(docs, items, top: int) -> set:
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 100 - 75 + (75 * c.total() * n) // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            s = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            scores += [(-s, i)] if s > 0 and i is not None else []
        found |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("block", [ranked_search.BLOCK_CHARS, 200])
def test_search_matches_plain_scores(spark, monkeypatch, block):
    rng = random.Random(4)
    docs = [(i, prose(rng, rng.choice([1, 5, 40, 200]))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "ÉTÉ été Bal-bal_BAL"), (903, docs[0][1]), (904, docs[0][1]), (None, docs[0][1]), (905, prose(rng, 9000))]
    items = [(i, prose(rng, 12)) for i in range(8)] + [(20, docs[0][1]), (21, None), (22, "?!"), (23, "unseen"), (24, "bal Bal été"), (25, "bal")]
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(ranked_search, "BUCKET_CELLS", 2000)
    found = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"size": F.lit(-1), "term": F.lit("own")})
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("query", F.lit(7))
    got = ranked_search.search(found.repartition(6), asked).collect()
    assert {tuple(r) for r in got} == plain_search(docs, items, 10) and len(got) == len({tuple(r) for r in got})


def test_search_on_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id string, text string"
    none = spark.createDataFrame([], docs)
    assert ranked_search.search(none, spark.createDataFrame([("a", "bal")], items)).count() == 0
    assert ranked_search.search(spark.createDataFrame([(1, "bal")], docs), spark.createDataFrame([], items)).count() == 0


# Whitening.


@pytest.mark.parametrize("width", [1, 3, 20])
def test_rank_one_updates_match_a_direct_solution(width):
    rng = np.random.default_rng(width)
    rows = rng.normal(size=(400, width)) * np.linspace(1, 9, width) + 1e5
    rows[:, -1] = rows[:, 0]  # equal and empty directions
    parts = [whitening.Spectrum(width) for _ in range(3)]
    for part, some in zip(parts, (rows[:1], rows[1:150], rows[150:])):
        for i in range(0, len(some), 60):
            part.add_rows(some[i : i + 60])
    parts[0].merge(parts[1])
    parts[0].merge(parts[2])
    scatter = np.cov(rows.T, bias=True).reshape(width, width) * len(rows)
    found = parts[0]
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-8 * np.trace(scatter))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(width), atol=1e-9) and found.n == 400


def test_whitening_matches_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) / 9).round(4).tolist()
    odd = [None, [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], []]
    rows = [(i, v) for i, v in enumerate([*vectors, vectors[0], *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"x": F.lit("own"), "n": F.lit(1)})
    got = whitening.whiten(table.repartition(40)).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * np.array([*vectors, vectors[0]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :8]
    white = np.array([r["whitened"] for r in got]).reshape(n, 8)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert [r["deviation"] for r in got[::8]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in got[:8]], values[::-1][:8] / values.sum()) and got[0]["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    kind = "vec_id string, embedding array<float>"
    same = whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0])], kind)).collect()
    assert [(r["component"], r["whitened"], r["deviation"]) for r in same] == [(1, 0.0, 0), (2, 0.0, 0)] * 2
    assert whitening.whiten(spark.createDataFrame([("a", None)], kind)).count() == 0
