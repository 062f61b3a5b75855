"""Removal of long passages that an earlier document holds word for word.

A passage counts from ``span`` words on. Every word inside a run of ``span`` words that also
occurs in a document with a smaller id is removed.

1. The texts form a sparse De Bruijn graph. Its nodes are runs of a good half of ``span``
   words, chosen so that every run of ``span`` words holds one: the run with the least
   hash. Each step of a document from one node to the next is an edge, and since
   neighbouring nodes touch, an edge stands for all words it spans.
2. An aggregation over the nodes tells which ones occur in several documents and which
   have only one way in or out. A join brings that back to the places in the documents, where
   stretches without branches compact into one path. All documents that hold a part of a
   path hold the whole of it.
3. Paths of ``span`` words or more, and the single windows around branches, are looked up
   in the source texts at their coordinates. The checksums of their words decide which are in an
   earlier document.
4. The covered words are removed. Documents without a repeated node never get that far.

The work grows with the number of words, however often a passage occurs: no documents are
paired. Null texts have no words. Rows without a doc_id, and rows that share one, are not
earlier than each other; rows without a doc_id stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cleanstar.session import materialize

SPAN_WORDS = 50
# Bytes of text that are hashed together; a longer text is hashed on its own.
HASHED_TOGETHER = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x5851F42D4C957F2D
_BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _ODD[0] + b
    x ^= x >> np.uint64(29)
    return x * _ODD[1]


def over_runs(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every run of ``length`` values, by doubling."""
    if len(values) < length:
        return values[:0]
    done, found, size, part = 0, None, 1, values
    while True:
        if length & size:
            left = len(values) - done - size + 1
            found = part[:left] if found is None else combine(found[:left], part[done : done + left])
            done += size
        if done == length:
            return found
        part = combine(part[:-size], part[size:])
        size *= 2


class SpanReader:
    """The words of some texts one after the other, with the windows and nodes inside each text."""

    def __init__(self, span: int) -> None:
        self.span, self.node = span, span // 2 + 1
        self.powers = [np.ones(1, np.uint64)] * 2

    def read(self, texts: list[bytes]) -> None:
        self.data = b"\n".join([*texts, b""])
        data = np.frombuffer(self.data, np.uint8)
        space = np.concatenate([[True], _SPACE[data]])
        # Where each word begins and ends in ``data``, and the first word of each text.
        self.begin, self.end = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
        self.first = np.searchsorted(self.begin, np.cumsum([0] + [len(t) + 1 for t in texts]))
        h = self._word_hashes(data)
        # Hashes of all runs of ``node`` words, and the least one in every window of ``span`` words.
        self.runs = over_runs(h, self.node, _mixed)
        self.least = over_runs(self.runs, self.span - self.node + 1, np.minimum).copy()
        if len(self.least):
            text = np.repeat(np.arange(len(texts)), np.diff(self.first))
            self.least[text[: len(self.least)] != text[self.span - 1 :]] = 0  # not inside one text

    def _word_hashes(self, data: np.ndarray) -> np.ndarray:
        """Polynomials over the words' bytes, as differences of one running sum."""
        if len(self.powers[0]) <= len(data):
            bases = (_BASE, pow(_BASE, -1, 1 << 64))
            self.powers = [np.cumprod(np.append([np.uint64(1)], np.full(len(data), b, np.uint64))) for b in bases]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * self.powers[0][: len(data)])])
        h = (total[self.end] - total[self.begin]) * self.powers[1][self.begin]
        return _mixed(h, h >> np.uint64(32))

    def nodes(self) -> np.ndarray:
        """Places of the runs that are the least of some window."""
        if not len(self.least):
            return np.zeros(0, np.int64)
        pad = np.zeros(self.span - self.node, np.uint64)
        best = over_runs(np.concatenate([pad, self.least, pad]), len(pad) + 1, np.maximum)
        return np.flatnonzero((best == self.runs) & (best > 0))


def _together(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts to be hashed in one go."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > HASHED_TOGETHER:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def _longs(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values).cast(kind))


def read_nodes(docs: DataFrame, span: int) -> DataFrame:
    """(doc_id, version, n_words, sha256, node, at) per row of ``docs``.

    ``node`` and ``at`` are the nodes on the text's way and their word positions, ``sha256``
    covers its words joined by one space, and ``version`` tells texts with equal ids apart.
    """

    @F.arrow_udf("n_words long, sha256 string, node array<long>, at array<int>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = SpanReader(span)
        for column in batches:
            texts = [b" ".join((t or b"").split()) for t in column.cast(pa.binary()).to_pylist()]
            sizes, nodes, places = [], [], []
            for i, j in _together(texts):
                reader.read(texts[i:j])
                at = reader.nodes()
                cuts = np.searchsorted(at, reader.first)
                sizes.append(np.diff(reader.first))
                nodes += np.split(reader.runs[at].view(np.int64), cuts[1:-1])
                places += np.split(at - np.repeat(reader.first[:-1], np.diff(cuts)), cuts[1:-1])
            columns = [
                pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                _longs(nodes, pa.int64()),
                _longs(places, pa.int32()),
            ]
            yield pa.StructArray.from_arrays(columns, ["n_words", "sha256", "node", "at"])

    return docs.select("doc_id", F.xxhash64("text").alias("version"), found("text").alias("f")).select("doc_id", "version", "f.*")


def repeated_nodes(ways: DataFrame) -> DataFrame:
    """(doc_id, version, nodes): each text's nodes that other documents have too.

    A node's ``one_in`` and ``one_out`` say whether all texts reach and leave it alike.
    """
    edge = lambda i, j: F.xxhash64(F.get("node", j), F.get("at", j) - F.get("at", i))
    step = lambda i: F.struct(
        F.get("node", i).alias("node"), F.get("at", i).alias("at"), edge(i, i - 1).alias("left"), edge(i, i + 1).alias("right")
    )
    ways = ways.where(F.col("doc_id").isNotNull() & (F.size("node") > 0))
    places = ways.select("doc_id", "version", F.inline(F.transform(F.sequence(F.lit(0), F.size("node") - 1), step)))
    alike = lambda c: F.min(c) == F.max(c)
    shared = places.groupBy("node").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("_shared"), alike("left").alias("one_in"), alike("right").alias("one_out")
    )
    shared = materialize(shared.where("_shared").drop("_shared"))
    marked = places.select("doc_id", "version", "node", "at").join(shared, "node")
    return marked.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "one_in", "one_out")).alias("nodes"))


def _to_compare(reader: SpanReader, k: int, nodes: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the paths, and of the windows outside them, that may be repeated in text ``k``."""
    first, last = reader.first[k], reader.first[k + 1]
    at, one_in, one_out = (np.array([n[c] for n in nodes]) for c in ("at", "one_in", "one_out"))
    order = np.argsort(at)
    at, one_in, one_out = at[order], one_in[order], one_out[order]
    least = reader.least[first : max(first, last - reader.span + 1)]
    open_windows = np.isin(least, reader.runs[first + at])
    cuts = np.flatnonzero(~(one_out[:-1] & one_in[1:])) + 1
    begin, size = at[np.append(0, cuts)], at[np.append(cuts, len(at)) - 1] + reader.node - at[np.append(0, cuts)]
    begin, size = begin[size >= reader.span], size[size >= reader.span]
    for b, n in zip(begin.tolist(), size.tolist()):
        open_windows[b : b + n - reader.span + 1] = False
    single = np.flatnonzero(open_windows)
    return np.concatenate([begin, single]), np.concatenate([size, np.full(len(single), reader.span)])


_SPAN = "array<struct<a: long, b: long, at: int, n: int>>"


def spans_to_compare(docs: DataFrame, nodes: DataFrame, span: int) -> DataFrame:
    """(doc_id, version, text, spans) of the texts with ``nodes``; ``a`` and ``b`` are the checksum of a span's words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SpanReader(span)
        for batch in batches:
            texts = [b" ".join(t.split()) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            nodes = batch.column("nodes").to_pylist()
            sums, begins, sizes = [], [], []
            for i, j in _together(texts):
                reader.read(texts[i:j])
                view = memoryview(reader.data)
                for k in range(j - i):
                    at, n = _to_compare(reader, k, nodes[i + k])
                    word = reader.first[k] + at
                    parts = zip(reader.begin[word].tolist(), reader.end[word + n - 1].tolist())
                    sums.append(np.frombuffer(b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in parts]), "<i8"))
                    begins.append(at)
                    sizes.append(n)
            ends = pa.array(np.cumsum([0] + [len(a) for a in begins]).astype(np.int32))
            pair = np.concatenate(sums).reshape(-1, 2) if sums else np.zeros((0, 2), np.int64)
            whole = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.int32())
            rows = [pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy()), whole(begins), whole(sizes)]
            spans = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(rows, ["a", "b", "at", "n"]))
            columns = [batch.column("doc_id"), batch.column("version"), pa.array(texts, pa.binary()).cast(pa.string()), spans]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "text", "spans"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    joined = texts.join(nodes.hint("merge"), ["doc_id", "version"])  # grows with the documents, so never broadcast
    return materialize(joined.mapInArrow(look, f"doc_id {kind}, version long, text string, spans {_SPAN}"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc_id, version, spans): what an earlier document holds too, as (at, n) word ranges."""
    spans = texts.select("doc_id", "version", F.inline("spans"))
    firsts = spans.groupBy("a", "b").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    firsts = materialize(firsts.where("_first < _last").drop("_last"))
    later = spans.join(firsts, ["a", "b"]).where("_first < doc_id")
    return later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "n")).alias("gone"))


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_removed", LongType())]))
def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, spans in zip(texts.cast(pa.binary()).to_pylist(), gone.to_pylist()):
        words = text.split()
        change = np.zeros(len(words) + 1, np.int64)
        at, n = np.array([(s["at"], s["n"]) for s in spans]).T
        np.add.at(change, at, 1)
        np.add.at(change, at + n, -1)
        stays = np.cumsum(change[:-1]) == 0
        kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()]))
        removed.append(len(words) - int(stays.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())], ["text", "n_removed"])


def _changed(docs: DataFrame, ways: DataFrame, span: int) -> DataFrame:
    """(doc_id, version, text, n_removed) of the texts that lose words, once each."""
    texts = spans_to_compare(docs, repeated_nodes(ways), span)
    gone = repeated_spans(texts).hint("merge")
    texts = texts.select("doc_id", "version", "text").join(gone, ["doc_id", "version"])
    changed = texts.select("doc_id", "version", _without("text", "gone").alias("f")).select("doc_id", "version", "f.*")
    return changed.dropDuplicates(["doc_id", "version"])


def remove_repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """The rows of ``docs``, each text without the words that an earlier document repeats.

    Changed texts have one space between words; all others, and all other columns, stay as they are.
    """
    changed = _changed(docs, materialize(read_nodes(docs, span)), span)
    changed = changed.select(F.col("doc_id").alias("_cut_id"), F.col("version").alias("_cut_version"), F.col("text").alias("_cut_text"))
    same = docs["doc_id"].eqNullSafe(changed["_cut_id"]) & (F.xxhash64(docs["text"]) == changed["_cut_version"])
    joined = docs.join(changed.hint("merge"), same, "left")
    text = F.coalesce(F.col("_cut_text"), docs["text"]).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def removed_words(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256), one row per row of ``docs``, without moving unchanged texts."""
    ways = materialize(read_nodes(docs, span))
    changed = _changed(docs, ways, span)
    changed = changed.select("doc_id", "version", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("_sha"))
    joined = ways.select("doc_id", "version", "n_words", "sha256").join(materialize(changed), ["doc_id", "version"], "left")
    n_removed = F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed")
    return joined.select("doc_id", "n_words", n_removed, F.coalesce("_sha", "sha256").alias("kept_sha256"))
