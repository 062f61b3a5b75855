"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Every text becomes a set of hashed word shingles and a SetSketch of it: per register,
   the minimum of exponential variables over the set, truncated to a logarithmic scale.
   Sketches merge by taking the greater register, and equal registers tell similar sets.
2. Documents with equal sets form a class, and only one of each class goes on.
3. Bands of registers put similar sets into the same buckets. Each member is tied to one
   member of its bucket, chosen by a hash that differs from band to band, if the joint
   likelihood of the two sketches doesn't rule similarity out. That gives groups that
   hold every likely link, without listing pairs.
4. Inside the groups, the full sets are compared exactly. A large group is cut into blocks.
   Each block is compared within itself and with a few guides, which tie near copies in
   different blocks together. Only documents that this leaves outside the largest linked
   part of their group are then compared with the whole group. Each task ties the documents
   that its confirmed links connect to the smallest of them, never more edges than documents.
5. Connected components of the confirmed links give the result.

With 32 bands of 4 registers, a pair at similarity 0.8 shares no bucket with a probability
of 5e-8. Nothing is capped: buckets, groups and classes may have any size.

Null and empty texts have no shingles and are linked with nothing. Texts shorter than a
shingle count as one shingle. Rows that share a doc_id are one document to the links.
Rows without a doc_id take the component of a document with an equal set, if there is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.operators.graph import connected_components
from cleanstar.session import materialize

BANDS, BAND_REGISTERS = 32, 4
# Base of the registers' logarithmic scale and rate of the exponential variables.
SKETCH_BASE, SKETCH_RATE = 1.001, 20.0
# Sketches below this estimated similarity are not tied; far below any wanted threshold.
LOOSE_SIMILARITY = 0.35
# Documents and shingles per block of a large group.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 21
REMEMBERED_WORDS = 300_000
# Members of a large group that are compared with all others first.
GUIDES = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(raw: bytes, words_per_shingle: int, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case."""
    words = raw.lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - words_per_shingle + 1) if len(h) else 0
    mixed = np.full(n, min(len(h), words_per_shingle), np.uint64)
    for k in range(min(words_per_shingle, len(h))):
        mixed = (mixed ^ h[k : k + n]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(shingles: np.ndarray, registers: int, seed: int = 1) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes; the empty set has zeros."""
    if not len(shingles):
        return np.zeros(registers, np.uint16)
    rng = np.random.default_rng(seed)
    factor = rng.integers(0, 1 << 63, registers, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, registers, np.uint64)
    least = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i : i + 512, None] * factor + shift).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-12)) / SKETCH_RATE
    level = np.floor(1 - np.log(exponential) / np.log(SKETCH_BASE))
    return np.clip(level, 0, 65535).astype(np.uint16)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given their sketches (rows) and sizes."""
    greater, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - greater - less
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    most = np.minimum(u / v, v / u)
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    above = lambda x: -np.log1p(-x * (SKETCH_BASE - 1) / SKETCH_BASE) / np.log(SKETCH_BASE)
    for share in np.linspace(0, 1, 41):
        j = share * most
        p = np.clip(above(u - v * j), 1e-9, 1)
        q = np.clip(above(v - u * j), 1e-9, 1)
        value = greater * np.log(p) + less * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
        found = np.where(value > best, j, found)
        best = np.maximum(best, value)
    return found


def sketch_documents(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, registers) per row; set_key tells equal sets, null if empty."""
    registers = BANDS * BAND_REGISTERS

    @F.arrow_udf("n_shingles long, set_key binary, registers binary")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()
        for texts in batches:
            sizes, keys, sketches = [], [], []
            for raw in texts.cast(pa.binary()).to_pylist():
                found = shingle_set(raw or b"", words_per_shingle, hashes)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(sketch(found, registers).tobytes() if len(found) else None)
            if len(hashes) > REMEMBERED_WORDS:
                hashes.clear()
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "registers"])

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def likely_links(classes: DataFrame) -> DataFrame:
    """(src, dst): each (doc_id, n_shingles, registers) row tied to one similar row per shared bucket."""
    width = 2 * BAND_REGISTERS
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    keys = F.transform(bands, lambda b: F.xxhash64(b, F.substring(F.col("registers"), b * width + 1, F.lit(width))))
    members = classes.select("doc_id", F.explode(keys).alias("bucket"))
    # The hub of a bucket is its member with the least hash; another one in each bucket.
    rank = F.struct(F.xxhash64("doc_id", "bucket"), "doc_id")
    hubs = members.groupBy("bucket").agg(F.min(rank).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hubs = hubs.select("bucket", F.col("hub.doc_id").alias("dst"))
    # Buckets and sketches grow with the documents, so they are never broadcast.
    pairs = members.join(hubs.hint("merge"), "bucket").where(F.col("doc_id") != F.col("dst"))
    pairs = pairs.select(F.col("doc_id").alias("src"), "dst").distinct()
    sides = [classes.select(F.col("doc_id").alias(c), F.struct("n_shingles", "registers").alias(f"_{c}")) for c in ("src", "dst")]

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.float64())
        rows = [np.frombuffer(b"".join(x.field("registers").to_pylist()), np.uint16).reshape(len(x), -1) for x in (a, b)]
        sizes = [np.asarray(x.field("n_shingles"), np.float64) for x in (a, b)]
        parts = range(0, len(a), 4096)
        found = [joint_similarity(*(x[i : i + 4096] for x in (*rows, *sizes))) for i in parts]
        return pa.array(np.concatenate(found))

    sketched = pairs.join(sides[0].hint("merge"), "src").join(sides[1].hint("merge"), "dst")
    return sketched.where(similarity("_src", "_dst") >= LOOSE_SIMILARITY).select("src", "dst")


def _forest(ids: list, sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple]:
    """(id, smallest id) of the components of all pairs of sets with 100 * shared >= percent * all.

    With two blocks, only pairs across them count; pairs inside one are compared elsewhere.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets], np.int64)
    shingle, count = np.unique(np.concatenate(sets), return_counts=True)
    shared = shingle[count > 1]
    rows = np.repeat(np.arange(n), sizes)
    at = np.searchsorted(shared, np.concatenate(sets))
    known = at < len(shared)
    known[known] = shared[at[known]] == np.concatenate(sets)[known]
    rows, at = rows[known], at[known]
    order = np.argsort(at, kind="stable")
    rows, at = rows[order], at[order]
    two = block.min() != block.max()
    left = np.flatnonzero(block == block.min()) if two else np.arange(n)
    right = np.flatnonzero(block != block.min()) if two else left
    place = np.empty(n, np.int64)
    place[left] = np.arange(len(left))
    both = np.zeros((len(left), len(right)), np.float32)
    step = 2048
    for i in range(0, len(shared), step):
        a, b = np.searchsorted(at, (i, i + step))
        marks = np.zeros((n, step), np.float32)
        marks[rows[a:b], at[a:b] - i] = 1
        both += marks[left] @ marks[right].T
    linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
    found, waiting = [], set(range(n))
    index = {int(v): k for k, v in enumerate(left)}, {int(v): k for k, v in enumerate(right)}
    while waiting:
        todo = [waiting.pop()]
        reached = list(todo)
        while todo:
            i = todo.pop()
            near = []
            if i in index[0]:
                near.append(right[linked[index[0][i]]])
            if two and i in index[1]:
                near.append(left[linked[:, index[1][i]]])
            for j in np.concatenate(near).tolist() if near else []:
                if j in waiting:
                    waiting.remove(j)
                    todo.append(j)
                    reached.append(j)
        least = min(ids[i] for i in reached)
        found += [(ids[i], least) for i in reached if ids[i] != least]
    return found


def _blocks(n: Column, shingles: Column) -> Column:
    """Number of blocks that ``n`` documents with so many shingles are cut into."""
    return F.greatest(F.ceil(n / BLOCK_DOCS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _meeting(i: Column, j: Column, side: int) -> Column:
    return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(side).alias("side"))


def first_meetings(groups: DataFrame) -> DataFrame:
    """(member, component, n_shingles, block, blocks, meetings) of the groups' documents.

    A document meets its own block. A large group also has some guides that meet all its blocks.
    """
    totals = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    totals = totals.where("n > 1").select("component", _blocks(F.col("n"), F.col("size")).alias("blocks"))
    placed = groups.join(totals, "component").withColumn("block", F.pmod(F.hash("doc_id"), F.col("blocks")))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(GUIDES)).alias("slot")
    guides = placed.where("blocks > 1").groupBy("component", slot).agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("guide"))
    placed = placed.join(guides.select("guide"), F.col("doc_id") == F.col("guide"), "left")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = F.when(F.col("guide").isNotNull(), all_blocks).otherwise(F.array("block"))
    meetings = F.transform(met, lambda i: _meeting(i, F.lit(0), 0)).alias("meetings")
    return placed.select(F.col("doc_id").alias("member"), "component", "n_shingles", "block", "blocks", meetings)


def second_meetings(placed: DataFrame, links: DataFrame) -> DataFrame:
    """(member, component, meetings) for what the first links leave apart in large groups.

    The documents outside the largest linked part of their group meet all its documents.
    """
    large = placed.where("blocks > 1").drop("meetings")
    inside = links.join(large.select(F.col("member").alias("src")), "src", "left_semi")
    parts = connected_components(inside).select(F.col("node").alias("member"), F.col("component").alias("_part"))
    members = large.join(parts, "member", "left").withColumn("part", F.coalesce("_part", "member")).drop("_part")
    sizes = members.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    main = sizes.groupBy("component").agg(F.max(F.struct("n", "size", "part")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    rest = _blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size"))
    main = main.where(F.col("n") > F.col("main.n")).select("component", F.col("main.part").alias("main"), rest.alias("rests"))
    members = members.join(main, "component")
    rests, blocks = F.sequence(F.lit(0), F.col("rests") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    as_member = F.transform(rests, lambda i: _meeting(i, F.col("block"), 1))
    own = F.pmod(F.xxhash64("member"), F.col("rests"))
    as_rest = F.when(F.col("part") != F.col("main"), F.transform(blocks, lambda j: _meeting(own, j, 0)))
    return members.select("member", "component", F.concat(as_member, F.coalesce(as_rest, F.array())).alias("meetings"))


def links_of_meetings(docs: DataFrame, placed: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """(src, dst) links that span the true components of the documents that meet."""

    @F.arrow_udf("binary")
    def full_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()
        for texts in batches:
            raws = texts.cast(pa.binary()).to_pylist()
            yield pa.array([shingle_set(raw or b"", words_per_shingle, hashes).tobytes() for raw in raws], pa.binary())
            if len(hashes) > REMEMBERED_WORDS:
                hashes.clear()

    # The members grow with the documents, so they are never broadcast.
    members = placed.select("member", "component", "meetings").hint("merge")
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("member"))
    sets = texts.select("doc_id", "component", "meetings", full_set("text").alias("shingles"))
    met = sets.select("doc_id", "component", "shingles", F.explode("meetings").alias("m")).select("*", "m.*").drop("m")

    def compare(table: pa.Table) -> pa.Table:
        # Rows that share an id keep the union of their links by meeting as equal ids.
        ids, sets = table["doc_id"].to_pylist(), [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        links = _forest(ids, sets, np.asarray(table["side"]), percent) if len(ids) > 1 else []
        src, dst = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return met.groupBy("component", "i", "j").applyInArrow(compare, "src long, dst long")


def confirmed_links(docs: DataFrame, groups: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """(src, dst) links that span the true components inside each group.

    ``groups`` has (doc_id, component, n_shingles) of the documents to compare.
    """
    placed = materialize(first_meetings(groups))
    # Most documents are in no group. The others' texts are picked once, for both comparisons.
    members = placed.select("member").hint("merge")
    docs = materialize(docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("member"), "left_semi"))
    links = materialize(links_of_meetings(docs, placed, words_per_shingle, percent))
    if placed.where("blocks > 1").isEmpty():
        return links
    apart = materialize(second_meetings(placed, links))
    if apart.isEmpty():
        return links
    return links.unionByName(materialize(links_of_meetings(docs, apart, words_per_shingle, percent)))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets share at least ``percent`` % of their
    union. ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that bears it.
    """
    sketched = materialize(sketch_documents(docs, words_per_shingle))
    filled = sketched.where(F.col("set_key").isNotNull())
    classes = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = materialize(classes.where(F.col("doc_id").isNotNull()))
    groups = connected_components(likely_links(classes)).withColumnRenamed("node", "doc_id")
    groups = groups.join(classes.select("doc_id", "n_shingles"), "doc_id")
    found = connected_components(confirmed_links(docs, groups, words_per_shingle, percent))
    merged = classes.select("set_key", F.col("doc_id").alias("node")).join(found, "node", "left")
    merged = merged.select(F.col("set_key").alias("_key"), F.coalesce("component", "node").alias("_component"))
    joined = sketched.join(merged, F.col("set_key") == F.col("_key"), "left")
    component = F.coalesce(F.col("_component"), F.col("doc_id")).alias("component_id")
    return joined.select("doc_id", "n_shingles", component).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those whose group has a smaller doc_id."""
    groups = near_duplicate_groups(docs, words_per_shingle, percent)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped_id")).distinct()
    dropped = dropped.hint("merge")  # grows with the documents, so never broadcast
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
