"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams.

Features are the presence of words, word pairs and pairs that skip one word, hashed
into a fixed number of buckets. Follow-the-regularized-leader keeps a learning rate
per coordinate and drives most weights to exactly 0 (L1), so the model is a short
list of buckets and weights that travels with the scoring function.

Training reads at most ``max_rows`` labelled rows, chosen by a hash of their id, and
runs in the calling process on their hashed features. Scoring covers every row in
Arrow batches without a shuffle. A null text counts as empty and gets the score of the
bias alone; a model without training rows scores everything 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 20
# Most labelled rows that training reads.
MAX_TRAIN_ROWS = 20_000
EPOCHS = 3
# Learning rate, its smoothing, and the L1 and L2 penalties. L1 silences what few texts have.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 5.0, 0.01

# Maps bytes to lower case and everything but letters, digits and non-ASCII bytes to a blank.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def hashed_features(raw: bytes, bits: int = BUCKET_BITS) -> np.ndarray:
    """Buckets of a text's words, word pairs and one-word skip pairs, repeats included."""
    words = raw.translate(_TO_WORDS).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    mixed = h * np.uint32(0x9E3779B1)
    parts = [mixed, (mixed[:-1] ^ (h[1:] + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)]
    parts.append((mixed[:-2] ^ (h[2:] + np.uint32(0x3C6EF372))) * np.uint32(0xC2B2AE35))
    return np.concatenate(parts) >> np.uint32(32 - bits)


@dataclass
class ToxicityModel:
    """Sparse weights: sorted bucket numbers, their weights, and the bias (None: never trained)."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float | None


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, bits: int = BUCKET_BITS) -> ToxicityModel:
    """Fit on the distinct buckets of each text; the last coordinate is the unpenalized bias."""
    if not len(rows):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float64), None)
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    l1 = np.full(size + 1, L1)
    l1[size] = 0.0

    def weights(at):
        zs = z[at]
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - l1[at], 0.0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], size)
            w = weights(at)
            p = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35)))
            g = p - labels[i]
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / ALPHA * w
    w = weights(np.arange(size + 1))
    used = np.flatnonzero(w[:size])
    return ToxicityModel(used, w[used], float(w[size]))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAIN_ROWS) -> ToxicityModel:
    """Fit on texts of ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, toxic).

    Rows with a null id or label are left out. The sample holds at most ``max_rows``
    ids, so it is broadcast to the scan of the texts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    bits = BUCKET_BITS

    @F.arrow_udf("array<int>")
    def distinct_features(texts: pa.Array) -> pa.Array:
        found = [np.unique(hashed_features(t or b"", bits)).astype(np.int32) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(found, pa.list_(pa.int32()))

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = chosen.select("doc_id", "toxic", distinct_features("text").alias("at")).toArrow().sort_by("doc_id")
    rows = [np.asarray(x.values) for x in table["at"]]
    return fit_ftrl(rows, np.asarray(table["toxic"], np.float64), bits=bits)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from 0 to 1."""
    bits = BUCKET_BITS

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros(1 << bits, np.float32)
        dense[model.buckets] = model.weights

        def one(raw: bytes) -> float:
            at = hashed_features(raw, bits)
            at = np.unique(at[dense[at] != 0])
            return 1.0 / (1.0 + np.exp(-np.clip(dense[at].sum(dtype=np.float64) + model.bias, -35, 35)))

        for texts in batches:
            raws = texts.cast(pa.binary()).to_pylist()
            yield pa.array([0.0 if model.bias is None else one(t or b"") for t in raws], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted), one row per input row; predicted is 1 from ``threshold`` on."""
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
