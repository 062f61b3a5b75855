"""Mixing sources to target weights by fitting each source's word budget.

Each source gets a share of all words by its weight, at most ``max_repeats`` times its
own words; what it can't take is shared again among the others. A source takes all its
documents as often as its target allows. What remains of the target is a subset-sum
problem over the source's documents counted by exact length:

* every length gives the same share of its documents. Parts of a document that are owed are
  passed on to the next shorter length, so that short and long documents stay in proportion;
* the last few documents' worth of words is fitted by dynamic programming over the remaining
  counts, taking the lengths in a seeded order.

The selected number of documents of a length is then filled in the order of a seeded
hash, so reruns agree. Large groups of equal length are cut into cells by that hash:
whole cells are taken by their counts, and only the last one is ranked.

A source with W words has fewer than sqrt(2 W) + 1 different lengths, which bounds the
histogram that one task fits. A null source is a source of its own. Null texts have no
words; documents without words are taken as often as the full repeats say. Rows that
repeat count as documents of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.operators.sequence import consecutive_ids
from cleanstar.session import materialize

MAX_REPEATS = 3
# Documents of one source and length that are ranked in one task.
CELL_ROWS = 5_000
# Average documents' worth of words that dynamic programming fits exactly.
FITTED_DOCS = 12


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """``sizes`` with a ``weight`` 1, 2 ... ``cycle``, repeating, in code-point order of source, null last."""
    ranked = consecutive_ids(sizes, [F.col("source").asc_nulls_last()], "_rank")
    return ranked.withColumn("weight", ((F.col("_rank") - 1) % cycle + 1).cast("double")).drop("_rank")


def source_targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): words by weight, capped and shared again."""
    weighted = materialize(weighted)
    limit = F.col("source_size") * max_repeats
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        capped = limit <= F.col("weight") * level
        fixed, free = weighted.agg(
            F.coalesce(F.sum(F.when(capped, limit)), F.lit(0)).cast("double"),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)),
        ).first()
        raised = (total - fixed) / free if free else level
        if raised <= level:
            break
        level = raised
    return weighted.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 17) -> np.ndarray:
    """How many documents of each length to take so that their words come close to ``budget`` from below.

    Budgets of up to FITTED_DOCS average documents are met as closely as the lengths allow.
    """
    total, n = int(lengths @ counts), int(counts.sum())
    if budget >= total:
        return counts.copy()
    shared = max(0, budget - FITTED_DOCS * total // n)
    taken, owed = np.zeros(len(lengths), np.int64), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        owed += int(counts[k]) * int(lengths[k]) * shared  # words, times ``total`` to stay whole
        taken[k] = min(int(counts[k]), owed // (int(lengths[k]) * total))
        owed -= int(taken[k]) * int(lengths[k]) * total
    left_fit = budget - int(lengths @ taken)
    # used[k][b]: documents of the k-th length in some selection of b words, -1 if none.
    order = np.random.default_rng(seed).permutation(len(lengths)).tolist()
    usable = [k for k in order if lengths[k] <= left_fit and counts[k] > taken[k]]
    reached = np.zeros(left_fit + 1, bool)
    reached[0] = True
    layers = []
    for k in usable:
        length, most = int(lengths[k]), int(counts[k] - taken[k])
        rows = -(-(left_fit + 1) // length)
        grid = np.zeros(rows * length, bool)
        grid[: left_fit + 1] = reached
        grid = grid.reshape(rows, length)
        # Steps since the last sum that earlier lengths reach, in jumps of this length.
        steps = np.arange(rows)[:, None]
        last = np.maximum.accumulate(np.where(grid, steps, -(most + 1)), axis=0)
        used = (steps - last).reshape(-1)[: left_fit + 1]
        layers.append((k, np.where(used <= most, used, -1).astype(np.min_scalar_type(-rows - 1))))
        reached = layers[-1][1] >= 0
        if reached[left_fit]:
            break
    at = int(np.flatnonzero(reached)[-1])
    for k, used in reversed(layers):
        taken[k] += int(used[at])
        at -= int(used[at]) * int(lengths[k])
    return taken


_PLAN = "source string, size long, n long, full int, extra long"


def _fit_source(table: pa.Table) -> pa.Table:
    table = table.sort_by("size")
    size, n = (np.asarray(table[c], np.int64) for c in ("size", "n"))
    whole = int(size @ n)
    target = int(round(table["target"][0].as_py()))
    full, budget = divmod(target, whole) if whole else (1, 0)
    extra = np.zeros(len(n), np.int64)
    if budget:
        words = size > 0
        extra[words] = fit_budget(size[words], n[words], budget)
    return pa.table(
        {"source": table["source"], "size": size, "n": n, "full": pa.array([full] * len(n), pa.int32()), "extra": extra}
    )


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 17, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(doc_id, source, size, repeats) for (doc_id, source, size) rows and (source, target) rows.

    ``repeats`` says how often the mix takes the document.
    """
    docs = docs.select("doc_id", "source", "size")
    lengths = docs.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    goal = targets.select(F.col("source").alias("_source"), "target")
    fitted = lengths.join(goal, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = materialize(fitted.groupBy("source").applyInArrow(_fit_source, _PLAN))
    p = plan.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "full", "extra")
    matched = docs.join(p, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    # A cell is a range of the hash, sized so that it holds about cell_rows documents.
    order = F.xxhash64("doc_id", F.lit(seed))
    cells = F.ceil(F.col("n") / cell_rows)
    cell = F.floor(F.pmod(order, F.lit(1 << 30)) * cells / (1 << 30))
    matched = matched.drop("_source", "_size").withColumns({"_order": order, "_cell": cell})
    partial = (F.col("extra") > 0) & (F.col("extra") < F.col("n"))
    counts = matched.where(partial).groupBy("source", "size", "_cell").agg(F.count(F.lit(1)).alias("_in_cell"))
    earlier = Window.partitionBy("source", "size").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_in_cell").over(earlier), F.lit(0)))
    starts = starts.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_cell").alias("_of"), "_before")
    inside = Window.partitionBy("source", "size", "_cell").orderBy("_order", "doc_id")
    ranked = matched.where(partial).withColumn("_rank", F.row_number().over(inside))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_cell") == F.col("_of"))
    chosen = ranked.join(starts, same).withColumn("_extra", (F.col("_rank") + F.col("_before") <= F.col("extra")).cast("int"))
    rest = matched.where(~partial).withColumn("_extra", (F.col("extra") > 0).cast("int"))
    columns = ["doc_id", "source", "size", (F.col("full") + F.col("_extra")).alias("repeats")]
    return chosen.select(*columns).unionByName(rest.select(*columns))


def plan_mix(docs: DataFrame, max_repeats: int = MAX_REPEATS, cycle: int = 3) -> tuple[DataFrame, DataFrame]:
    """Sized documents and the sources' targets, with weights 1 to ``cycle`` in turn."""
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, materialize(source_targets(cycled_weights(sizes, cycle), max_repeats))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document; taken counts repeats."""
    sized, targets = plan_mix(docs)
    mixed = mix_sources(sized, targets)
    t = targets.select(F.col("source").alias("_source"), "source_size", "target")
    joined = mixed.join(t, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, as often as the mix takes them.

    Documents are told apart by doc_id; of rows that share one, each is repeated as
    often as the largest of their counts.
    """
    sized, targets = plan_mix(docs)
    times = mix_sources(sized, targets).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("repeats").alias("_mixed_n"))
    times = times.hint("merge")  # grows with the documents, so never broadcast
    joined = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_mixed_id"))).where(F.col("_mixed_n") > 0)
    copies = joined.withColumn("_mixed_copy", F.explode(F.sequence(F.lit(1), F.col("_mixed_n"))))
    return copies.select(*[docs[c] for c in docs.columns])
