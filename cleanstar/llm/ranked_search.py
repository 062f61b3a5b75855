"""The best documents for each query by lexical score, found without scoring all of them.

The score is a sum over the query's terms of the term's rarity times its impact in the
document, in whole numbers (see ``impacts`` and ``rarity``). That is an inner product, so
the search can leave out most documents by their vectors' lengths:

1. Every text becomes a sparse vector of the impacts of the queries' terms. The vectors are
   written in falling order of length, so that neighbouring rows form buckets.
2. The longest vectors are searched first. The score that a query's last wanted document has
   there is a bound that all better documents must reach.
3. A bucket is passed over for a query if even its longest vector times the query's length stays
   below the bound (Cauchy-Schwarz). The least length that any query needs is a filter on the
   scan, so whole parts of the table are never read.
4. Inside a bucket, the query's heaviest terms are multiplied out, and only the rest is
   estimated by lengths. Documents that may still reach the bound are scored exactly.

Queries are taken in blocks of bounded text size, each against all documents. What a task
keeps is the best documents so far. Null texts have no terms. Documents without a doc_id
count in the statistics but are not returned; rows that share one are documents of their own.
Equal queries are searched once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cleanstar.session import materialize

TOP = 10
# Characters of queries that are searched in one pass over the documents.
BLOCK_CHARS = 2_000_000
# Share of the documents, by falling vector length, that give the first bounds.
FIRST_SHARE = 0.02
# A query's terms that are multiplied out before documents are left out.
HEAVY_TERMS = 8
# Cells of the matrix that holds a bucket.
BUCKET_CELLS = 1 << 21
# Room for rounding when a bound is compared.
SLACK = 1.0001

# Only ASCII letters and digits and bytes above 127 belong to terms; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def rarity(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of the ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(tf: np.ndarray, size: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Impact of a term that occurs ``tf`` times among the ``size`` terms of a document.

    It grows with ``tf``, slower and slower, and less in documents longer than the average.
    """
    m = 25 + 75 * size * documents // total
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, size, term, tf) per document: its number of terms, and how often it has each of ``terms``, by place."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, none = {t: i for i, t in enumerate(terms)}, len(terms)
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                split = [terms_of(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
                sizes = np.array([len(words) for words in split], np.int64)
                found = np.fromiter(map(place.get, chain.from_iterable(split), repeat(none)), np.int64, sizes.sum())
                cell, tf = np.unique(np.repeat(np.arange(len(split)), sizes) * (none + 1) + found, return_counts=True)
                doc, term = np.divmod(cell, none + 1)
                doc, term, tf = (x[term < none] for x in (doc, term, tf))
                ends = pa.array(np.searchsorted(doc, np.arange(len(split) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (term, tf)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "size", "term", "tf"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, size long, term array<int>, tf array<int>")


def impact_vectors(counts: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """(doc_id, length, term, impact) in falling order of length; ``weights`` are the terms' rarities."""
    kind = counts.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, tf = (np.asarray(batch.column(c).flatten(), np.int64) for c in ("term", "tf"))
            held = np.asarray(batch.column("term").value_lengths(), np.int64)
            impact = impacts(tf, np.repeat(np.asarray(batch.column("size")), held), documents, total)
            square = np.concatenate([[0.0], np.cumsum(weights[term] * impact.astype(np.float64) ** 2)])
            ends = np.cumsum(np.append(0, held))
            length = np.sqrt(np.maximum(square[ends[1:]] - square[ends[:-1]], 0)) * SLACK
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(impact.astype(np.int32)))
            columns = [batch.column("doc_id"), pa.array(length), batch.column("term"), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "term", "impact"])

    held = counts.where(F.col("doc_id").isNotNull() & (F.size("term") > 0))
    vectors = held.mapInArrow(weigh, f"doc_id {kind}, length double, term array<int>, impact array<int>")
    ordered = vectors.repartitionByRange(F.desc("length"), "doc_id")  # the id parts groups of copies
    return materialize(ordered.sortWithinPartitions(F.desc("length")))


class Queries:
    """Queries as vectors over their terms."""

    def __init__(self, counts: list[dict[int, int]], weights: np.ndarray) -> None:
        self.terms = [np.array(sorted(c), np.int64) for c in counts]
        self.weights = [np.array([c[t] for t in sorted(c)], np.int64) * weights[sorted(c)] for c in counts]
        self.root = np.sqrt(weights.astype(np.float64))
        vectors = [w / np.maximum(self.root[t], 1e-9) for t, w in zip(self.terms, self.weights)]
        self.length = np.array([np.sqrt(v @ v) for v in vectors])
        heaviest = [np.argsort(-v, kind="stable")[:HEAVY_TERMS] for v in vectors]
        self.heavy = np.unique(np.concatenate([t[h] for t, h in zip(self.terms, heaviest)]))
        self.part = np.zeros((len(counts), len(self.heavy)), np.float32)
        for q, (t, v, h) in enumerate(zip(self.terms, vectors, heaviest)):
            self.part[q, np.searchsorted(self.heavy, t[h])] = v[h]
        self.rest = np.sqrt(np.maximum(self.length**2 - (self.part.astype(np.float64) ** 2).sum(axis=1), 0))


def search_vectors(vectors: DataFrame, queries: Queries, bounds: np.ndarray, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task that reach the queries' ``bounds``."""
    kind = vectors.schema["doc_id"].dataType.simpleString()
    width = len(queries.root)
    rows = max(16, BUCKET_CELLS // width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.maximum(bounds, 1)
        best: list[list[tuple]] = [[] for _ in least]
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for start in range(0, len(batch), rows):
                bucket = batch.slice(start, rows)
                length = np.asarray(bucket.column("length"))
                active = np.flatnonzero(queries.length * length.max() >= least)
                if not len(active):
                    continue
                term, impact = (np.asarray(bucket.column(c).flatten(), np.int64) for c in ("term", "impact"))
                doc = np.repeat(np.arange(len(bucket)), np.asarray(bucket.column("term").value_lengths()))
                matrix = np.zeros((len(bucket), width), np.int32)
                matrix[doc, term] = impact
                heavy = (matrix[:, queries.heavy] * queries.root[queries.heavy]).astype(np.float32)
                part = queries.part[active].T
                rest = np.maximum(length[:, None] ** 2 - heavy**2 @ (part > 0).astype(np.float32) / SLACK, 0)
                likely = (heavy @ part + np.sqrt(rest) * queries.rest[active]) * SLACK >= least[active]
                ids = bucket.column("doc_id").to_pylist()
                for q, docs in zip(active.tolist(), likely.T):
                    docs = np.flatnonzero(docs)
                    scores = matrix[np.ix_(docs, queries.terms[q])].astype(np.int64) @ queries.weights[q]
                    good = scores >= least[q]
                    if good.any():
                        found = [(-s, ids[d]) for s, d in zip(scores[good].tolist(), docs[good].tolist())]
                        best[q] = sorted(best[q] + found)[:top]
                        if len(best[q]) == top:
                            least[q] = max(least[q], -best[q][-1][0])
        found = [(q, doc, -s) for q, docs in enumerate(best) for s, doc in docs]
        if found:
            query, doc, score = zip(*found)
            columns = [pa.array(query, pa.int32()), pa.array(doc, id_type), pa.array(score, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, f"query int, doc_id {kind}, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: list[Row], top: int) -> DataFrame:
    """(query, rank, doc_id, score) for a list of (item_id, text) rows; ``query`` is the place in it."""
    counted = [Counter(terms_of(row["text"].encode())) for row in block]
    terms = sorted(set().union(*counted))
    place = {t: i for i, t in enumerate(terms)}
    counts = materialize(count_terms(docs, terms))
    documents, total = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for row in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # one row a term
        holding[row["term"]] = row["count"]
    weights = np.array([rarity(documents, h) for h in holding.tolist()], np.int64)
    queries = Queries([{place[t]: n for t, n in c.items()} for c in counted], weights)
    vectors = impact_vectors(counts, weights, documents, max(total, 1))
    cut = vectors.agg(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
    first = materialize(_ranked(search_vectors(vectors.where(F.col("length") >= cut), queries, np.zeros(len(block)), top), top))
    bounds = np.zeros(len(block), np.int64)
    for row in first.where(F.col("rank") == top).select("query", "score").collect():  # one row a query
        bounds[row["query"]] = row["score"]
    needed = float((bounds / np.maximum(queries.length, 1e-9)).min())
    others = vectors.where((F.col("length") < cut) & (F.col("length") >= needed))
    return _ranked(first.drop("rank").unionByName(search_vectors(others, queries, bounds, top)), top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Documents with a score of 0 are left out, and equal scores are ordered by doc_id.
    """
    spark = docs.sparkSession
    kinds = {name: table.schema[name].dataType.simpleString() for table, name in ((items, "item_id"), (docs, "doc_id"))}
    items = items.select("item_id", "text").where(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    results = []
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        if block:
            named = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query int, item_id {kinds['item_id']}")
            results.append(_search_block(docs, block, top).join(named, "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"item_id {kinds['item_id']}, rank int, doc_id {kinds['doc_id']}, score long")
    return reduce(DataFrame.unionByName, results)
