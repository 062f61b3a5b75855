"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its character 3- and 4-grams (UTF-8 bytes,
inside words, word boundaries included), hashed into a fixed number of buckets. A
linear softmax over that mean gives the languages' probabilities. Embeddings and
softmax are trained together by stochastic gradient descent. One temperature, fitted
on texts that training left out, calibrates the probabilities, and the rejection
limit is the least probability at which accepted texts reach the wanted precision.

Training reads at most ``max_rows`` labelled rows, chosen by a hash of their id.
Prediction covers every row in Arrow batches without a shuffle. Texts without a
letter, null texts, and all texts of a model without training rows are ``und`` with
score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
DIMENSIONS = 12
MAX_TRAIN_ROWS = 6_000
EPOCHS = 4
LEARNING_RATE = 0.5
# Share of right answers wanted among accepted texts.
ACCEPTED_PRECISION = 0.99
UNKNOWN = "und"

# ASCII letters in lower case and non-ASCII bytes stay; all else becomes a blank.
_TO_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(raw: bytes) -> bool:
    return bool(_ASCII_LETTER.search(raw)) or (not raw.isascii() and any(map(str.isalpha, raw.decode("utf-8"))))


def subword_buckets(raw: bytes, bits: int = BUCKET_BITS) -> np.ndarray:
    """Buckets of the 3- and 4-grams whose inner bytes lie inside one word, repeats included."""
    b = np.frombuffer(b" " + raw.translate(_TO_LETTERS) + b"  ", np.uint8).astype(np.uint32)
    two = b[:-1] | b[1:] << np.uint32(8)
    three = two[:-1] | b[2:] << np.uint32(16)
    four = three[:-1] | b[3:] << np.uint32(24)
    inner = b != 32
    three = three[inner[1:-1]]
    four = four[inner[1:-2] & inner[2:-1]]
    shift = np.uint32(32 - bits)
    return np.concatenate([three * np.uint32(0x9E3779B1) >> shift, four * np.uint32(0x85EBCA6B) >> shift])


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to each language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language(rows: list[tuple[np.ndarray, np.ndarray]], langs: list[str]) -> LanguageModel:
    """Fit on (distinct buckets, counts) per text; every tenth text only calibrates."""
    names = sorted(set(langs))
    rng = np.random.default_rng(0)
    size = 1 << BUCKET_BITS
    emb = (rng.random((size, DIMENSIONS), np.float32) - 0.5) / DIMENSIONS
    out, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    target = np.array([names.index(x) for x in langs], np.int64)
    used = np.array([len(at) > 0 for at, _ in rows], bool) if rows else np.zeros(0, bool)
    held = used & (np.arange(len(rows)) % 10 == 9)
    fit = np.flatnonzero(used & ~held)
    share = [(c / c.sum()).astype(np.float32) if len(c) else c for _, c in rows]
    steps, done = max(1, EPOCHS * len(fit)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(fit):
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            done += 1
            at = rows[i][0]
            mean = share[i] @ emb[at]
            error = _softmax(mean @ out + bias)
            error[target[i]] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            bias -= rate * error
            # A text's buckets share one gradient; scaled up so rare buckets learn too.
            emb[at] -= (rate * len(at)) * share[i][:, None] * back
    table = emb @ out
    temperature, reject_below = 1.0, 0.0
    held = np.flatnonzero(held)
    if len(held):
        logits = np.array([share[i] @ table[rows[i][0]] + bias for i in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), target[held]] + 1e-9).mean()
        temperature = min(np.geomspace(0.25, 8, 41), key=loss)
        p = _softmax(logits / temperature)
        right = p.argmax(axis=1) == target[held]
        best = p.max(axis=1)
        order = np.argsort(-best, kind="stable")
        precision = np.cumsum(right[order]) / np.arange(1, len(held) + 1)
        good = np.flatnonzero(precision >= ACCEPTED_PRECISION)
        # All held-out texts accepted: reject only what is no better than a guess.
        if len(good) == 0:
            reject_below = 1.0
        elif good[-1] == len(held) - 1:
            reject_below = 1.0 / len(names)
        else:
            reject_below = float(best[order[good[-1]]])
    return LanguageModel(names, table, bias, float(temperature), reject_below)


def train_language(docs: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> LanguageModel:
    """Fit on the (doc_id, text, lang) rows of ``docs`` that have all three."""
    known = docs.select("doc_id", "text", "lang").dropna()
    sample = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.arrow_udf("struct<at:array<int>,n:array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        pairs = [np.unique(subword_buckets(t), return_counts=True) for t in texts.cast(pa.binary()).to_pylist()]
        ints = pa.list_(pa.int32())
        at, n = ([p[k].astype(np.int32) for p in pairs] for k in (0, 1))
        return pa.StructArray.from_arrays([pa.array(at, ints), pa.array(n, ints)], ["at", "n"])

    chosen = known.join(F.broadcast(sample), "doc_id").select("doc_id", "lang", counted("text").alias("f"))
    table = chosen.select("doc_id", "lang", "f.at", "f.n").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    rows = [(np.asarray(a.values, np.int64), np.asarray(n.values)) for a, n in zip(table["at"], table["n"])]
    return fit_language(rows, table["lang"].to_pylist())


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score, accepted) for a text column."""

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def one(raw: bytes | None) -> tuple[str, float, bool]:
            if not model.languages or raw is None or not has_letter(raw):
                return UNKNOWN, 0.0, False
            # By steps, so a very long text needs no table of all its n-grams at once.
            total, n = np.zeros(len(model.languages)), 0
            for i in range(0, len(raw), 1 << 18):
                at = subword_buckets(raw[i : i + (1 << 18)])
                total += np.take(model.table, at, axis=0).sum(axis=0, dtype=np.float64)
                n += len(at)
            p = _softmax((total / max(n, 1) + model.bias) / model.temperature)
            k = int(p.argmax())
            return model.languages[k], float(p[k]), bool(p[k] >= model.reject_below)

        kinds = (pa.string(), pa.float64(), pa.bool_())
        names = ["lang_pred", "score", "accepted"]
        for texts in batches:
            found = [one(t) for t in texts.cast(pa.binary()).to_pylist()]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(columns, names)

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, accepted), one row per input row."""
    return docs.select("doc_id", language_of(F.col("text"), model).alias("p")).select("doc_id", "p.*")
