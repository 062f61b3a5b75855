"""Connected components and near-duplicate grouping of strings.

Components are found by rewiring the edge list to stars around the smallest node of
each component. Every pass is made of joins and partial aggregations, and its edges
are written between passes, so the plan stays flat.

Strings at edit distance 0 or 1 are linked without comparing pairs:

* strings equal after deleting the character at position ``i`` differ at most by a
  substitution there, so all strings sharing a (deletion, position) signature form
  an exact clique, kept as a star around its smallest member;
* a string equal to a one-character deletion of another is one insertion away, found
  by joining deletion signatures with the strings themselves.

Signatures are 64-bit polynomial hashes of the deleted strings (with position and
length), all computed in one pass over each string, so a string of length L adds L
small rows and O(L) work instead of L copies of itself. Every proposed link is then
confirmed with a bounded edit-distance check, so a hash collision cannot join two
groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanstar.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an undirected edge list; component = smallest node id.

    Alternates two steps until only stars are left: every node ties its larger neighbours
    to its smallest one, then ties its smaller neighbours and itself to it. Paths at least
    halve with each pass, so long chains need few passes, and the number of edges never
    grows. Null ends are left out; an edge from a node to itself only names the node.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    ends = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    pairs = ends.where(F.col("a") != F.col("b"))
    while not _only_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")
        )
        pairs = materialize(small.distinct())
    nodes = ends.select(F.col("a").alias("node")).unionByName(ends.select(F.col("b").alias("node"))).distinct()
    named = nodes.join(pairs, nodes["node"] == pairs["a"], "left")
    return named.select("node", F.coalesce(F.col("b"), F.col("node")).alias("component"))


def _only_stars(pairs: DataFrame) -> bool:
    """Whether every larger end ``a`` has one smaller end ``b`` that is itself no larger end."""
    ups = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    downs = pairs.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    roles = ups.unionByName(downs).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where(F.col("up") + F.col("down") * F.least("up", F.lit(1)) > 1).agg(F.count(F.lit(1))).first()[0] == 0


# Odd multiplier of the polynomial string hash (arithmetic modulo 2**64).
HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INV = pow(HASH_BASE, -1, 2**64)


def _signature_functions():
    """The per-string hashing and its Arrow-batched wrapper.

    Defined inside a function so they are shipped to the workers by value: they need
    numpy and pandas there, not this package.
    """
    base, base_inv = np.uint64(HASH_BASE), np.uint64(_HASH_BASE_INV)

    def signature_arrays(text: str) -> tuple[int, list[int]]:
        """Polynomial hash of ``text`` and of each one-character deletion of it, in O(len).

        With weights B^(n-1-t), deleting position i keeps the suffix weights and
        divides the prefix weights by B, so every deletion hash comes from two
        running sums.
        """
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        n = len(codes)
        if n == 0:
            return 0, []
        with np.errstate(over="ignore"):
            powers = np.ones(n, dtype=np.uint64)
            if n > 1:
                powers[1:] = base
                powers = np.cumprod(powers, dtype=np.uint64)[::-1]
            weighted = codes * powers
            before = np.cumsum(weighted, dtype=np.uint64) - weighted
            total = np.sum(weighted, dtype=np.uint64)
            after = total - before - weighted
            deletions = before * base_inv + after
        return int(total.astype(np.int64)), deletions.astype(np.int64).tolist()

    def signatures(texts: pd.Series) -> pd.DataFrame:
        pairs = [signature_arrays(t) for t in texts]
        return pd.DataFrame({"whole": [p[0] for p in pairs], "deletions": [p[1] for p in pairs]})

    return signature_arrays, signatures


_SIGNATURES = T.StructType(
    [T.StructField("whole", T.LongType()), T.StructField("deletions", T.ArrayType(T.LongType()))]
)

signature_arrays, _signatures_batch = _signature_functions()

# Hash of each string and of each of its one-character deletions, in Arrow batches.
string_signatures = F.pandas_udf(_signatures_batch, _SIGNATURES)


def _deletion_signatures(keys: DataFrame, key: str, key_id: str) -> DataFrame:
    """(key id, length, whole hash, position, signature) per one-character deletion of each key.

    Rows carry the key's id, not the key, so their size does not grow with it.
    """
    signed = keys.select(key_id, F.length(F.col(key)).alias("len"), string_signatures(F.col(key)).alias("_s"))
    return signed.select(
        key_id, "len", F.col("_s.whole").alias("whole"), F.posexplode("_s.deletions").alias("pos", "sig")
    )


def near_duplicate_groups(keys: DataFrame, key: str) -> DataFrame:
    """(key, component) grouping distinct strings linked transitively by edit distance <= 1."""
    from cleanstar.operators.sequence import consecutive_ids

    keys = consecutive_ids(keys.select(key).distinct(), [F.col(key).asc()], "_kid")
    sigs = materialize(_deletion_signatures(keys, key, "_kid"))
    # Strings sharing a (deletion, position) signature form a clique of substitutions;
    # each member is tied to the smallest one, which keeps it connected without pairs.
    hubs = (
        sigs.groupBy("sig", "pos", "len")
        .agg(F.min("_kid").alias("_root"), F.count(F.lit(1)).alias("_members"))
        .where(F.col("_members") >= 2)
    )
    substitution = sigs.join(hubs, ["sig", "pos", "len"]).where(F.col("_kid") != F.col("_root"))
    substitution = substitution.select(F.col("_kid").alias("src"), F.col("_root").alias("dst"))
    # A string equal to a deletion of another is one insertion away from it.
    whole = sigs.select(F.col("_kid").alias("_wid"), F.col("whole").alias("_h")).distinct()
    insertion = sigs.join(whole, sigs["sig"] == whole["_h"]).select(
        F.col("_kid").alias("src"), F.col("_wid").alias("dst")
    )
    # Confirm every proposed link on the strings themselves.
    left = keys.select(F.col("_kid").alias("src"), F.col(key).alias("_a"))
    right = keys.select(F.col("_kid").alias("dst"), F.col(key).alias("_b"))
    proposed = substitution.unionByName(insertion).join(left, "src").join(right, "dst")
    confirmed = proposed.where(F.levenshtein(F.col("_a"), F.col("_b"), 1) == 1).select("src", "dst")
    self_edges = keys.select(F.col("_kid").alias("src"), F.col("_kid").alias("dst"))
    comps = connected_components(confirmed.unionByName(self_edges))
    named = comps.join(keys, comps["node"] == keys["_kid"])
    return named.select(key, "component")
