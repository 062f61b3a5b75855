"""Ordering, numbering and first-occurrence operators that survive hot keys.

A single work order, or a single group of identical records, may hold a large share
of all rows. A window partitioned by that key would send all of it to one task, so
these operators avoid ``Window.partitionBy(key)`` over row-level data:

* Rows carry a ``copies`` weight. Where a large group is numbered, identical records are
  first combined into one row (:func:`collapse_copies`, a partial aggregation).
* The first row of each group comes from a ``min`` over a sort struct, again a
  partial aggregation (:func:`first_occurrence`).
* Consecutive numbers within a hot group come from a range-partitioned sort: the range
  partitioner splits the group over many partitions, each partition numbers its
  rows locally, and small per-(group, partition) totals give the offsets. All other
  groups take a plain window (:func:`positions`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.session import materialize

COPIES = "copies"

# Copies of one record expanded by one task; heavier records are split into chunks first.
EXPAND_CHUNK = 100_000


def sort_key(date_col: str, tiebreak: str) -> list[Column]:
    """Sort by a date ascending with NULL last, then by a tiebreak column."""
    return [F.col(date_col).asc_nulls_last(), F.col(tiebreak).asc()]


def order_struct(*cols: str | Column, nulls_last: Sequence[str] = ()) -> Column:
    """A struct whose natural ordering is the given column order, NULLs of ``nulls_last`` last."""
    fields: list[Column] = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str) and c in nulls_last:
            fields.append(col.isNull().alias(f"_n{i}"))
        fields.append(col.alias(f"_v{i}"))
    return F.struct(*fields)


def collapse_copies(df: DataFrame, weight: str = COPIES) -> DataFrame:
    """One row per distinct record with the number of identical records in ``weight``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


def expand_copies(
    df: DataFrame,
    weight: str = COPIES,
    index: str | None = None,
    chunk: int | None = EXPAND_CHUNK,
    cheap_input: bool = False,
) -> DataFrame:
    """Turn each weighted row back into ``weight`` identical rows.

    ``index`` (0-based copy number) is added when given. The input is read by two
    branches: ordinary rows expand in place, while rows heavier than ``chunk`` are
    first cut into chunks that are spread over tasks, so one huge group of copies is
    neither generated by a single task nor held as one array. The input is written
    once first unless ``cheap_input`` says it is already cheap to read twice (for
    example a scan of a written table with broadcast lookups). With ``chunk`` None all
    rows expand in place, which suits rows known to have few copies.
    """
    base = df if cheap_input or chunk is None else materialize(df)
    w = F.col(weight)
    light = base if chunk is None else base.where(w <= chunk)
    light = light.select("*", F.posexplode(F.array_repeat(F.lit(0), w.cast("int"))).alias("_k", "_zero"))
    if chunk is None:
        out = light.drop("_zero", weight)
        return out.withColumnRenamed("_k", index) if index else out.drop("_k")
    heavy = base.where(w > chunk)
    chunks = heavy.select("*", F.explode(F.sequence(F.lit(0), ((w - 1) / chunk).cast("long"))).alias("_chunk"))
    chunks = chunks.repartition("_chunk", *df.columns)
    size = F.least(F.lit(chunk).cast("long"), w - F.col("_chunk") * chunk)
    heavy = chunks.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_j", "_zero")
    ).withColumn("_k", F.col("_chunk") * chunk + F.col("_j"))
    cols = df.columns + ["_k"]
    out = light.select(*cols).unionByName(heavy.select(*cols))
    if index is None:
        return out.drop("_k", weight)
    return out.withColumnRenamed("_k", index).drop(weight)


def first_occurrence(
    df: DataFrame, keys: Sequence[str], order: Column, out: str = "_first"
) -> DataFrame:
    """Per group of ``keys``, the smallest value of the ``order`` struct."""
    return df.groupBy(*keys).agg(F.min(order).alias(out))


def drop_first_occurrence(
    df: DataFrame, keys: Sequence[str], order: Column, weight: str = COPIES
) -> DataFrame:
    """Remove one copy of the first row of each group and keep the rest.

    Groups with a single row vanish. The first rows come from a partial aggregation over
    the columns of ``keys`` and ``order`` only. They meet the rows in an equi-join on the
    keys *and* the order struct. That key identifies one record, so the rows of a hot group
    hash to many tasks instead of one. The join is the only time that whole rows are
    shuffled, at every size. Its result is written once and cheap to read several times;
    only the copies of first rows are combined afterwards.
    """
    firsts = first_occurrence(df, keys, order).select(*[F.col(k).alias(f"_f_{k}") for k in keys], "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in keys] + [order.eqNullSafe(F.col("_first"))]
    marked = df.join(firsts.hint("shuffle_hash"), cond, "left")
    marked = materialize(marked.select(*df.columns, F.col("_first").isNotNull().alias("_is_first")))
    held = marked.where(F.col("_is_first")).groupBy(*[c for c in df.columns if c != weight])
    left = materialize(held.agg((F.sum(weight) - 1).alias(weight)).where(F.col(weight) > 0))
    return marked.where(~F.col("_is_first")).select(*df.columns).unionByName(left)


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits that tell combinations of ``columns`` apart, NULLs included."""
    values = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(F.lit(1), *values).alias("mark_a"), F.xxhash64(F.lit(2), *values).alias("mark_b"))


def counts_after_first(
    df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str], weight: str = COPIES
) -> DataFrame:
    """(columns..., weight): what :func:`drop_first_occurrence` leaves, counted per combination of ``columns``.

    For results that don't need single rows. All rows are counted where they are read, and the
    first row of each group is taken off its combination again. So no row is shuffled whole:
    a first row is known by its keys, its order and a fingerprint of its combination.
    """
    counts = df.groupBy(*columns).agg(F.sum(weight).alias("_all")).withColumn("_mark", fingerprint(columns))
    marked = df.select(*keys, order.alias("_order"), fingerprint(columns).alias("_mark"))
    marked = marked.select(*keys, F.struct("_order.*", "_mark.*").alias("_row"))
    firsts = marked.groupBy(*keys).agg(F.min("_row").alias("_row"))
    taken = firsts.groupBy(F.struct("_row.mark_a", "_row.mark_b").alias("_taken")).agg(F.count(F.lit(1)).alias("_firsts"))
    left = counts.join(taken, F.col("_mark") == F.col("_taken"), "left")
    left = left.select(*columns, (F.col("_all") - F.coalesce("_firsts", F.lit(0))).alias(weight))
    return materialize(left.where(F.col(weight) > 0))


# Largest group (in rows, copies included) numbered by one task with a plain window.
MAX_GROUP_ROWS_PER_TASK = 2_000_000


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str,
    weight: str | None = None,
    num_partitions: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS_PER_TASK,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """``out`` = 1 + total weight of the rows before this one in its group.

    ``previous`` maps columns to new ones that hold the value of the row before in the
    group, NULL for the first. It is found while numbering, without a join of rows.

    Without ``weight`` this is ``row_number()``; with it, the first number taken by a
    weighted row, whose copies take ``out .. out + weight - 1``. The order must be
    total within a group, but for copies. Groups may be arbitrarily large. A partial
    aggregation finds those of more than ``max_group_rows`` rows; all others are numbered
    by a plain window partitioned by the keys. With no ``keys`` the numbering is global,
    which gives consecutive ids to a sorted dimension of any size.

    The rows of a large group are range-partitioned on (keys, order) (``num_partitions``,
    else ``spark.sql.shuffle.partitions`` sized for the cluster, merged by adaptive execution
    when small), so that it spans several partitions; local running totals per (group, partition)
    plus offsets from the preceding partitions give the global numbers.
    """
    if not keys:
        return _ranged_positions(df, keys, order, out, weight, num_partitions, previous)
    small, large = _by_group_size(df, keys, weight, max_group_rows)
    placed = _window_positions(small, keys, order, out, weight, previous)
    if large is None:
        return placed
    return placed.unionByName(_ranged_positions(large, keys, order, out, weight, num_partitions, previous))


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1).cast("long")


def _by_group_size(
    df: DataFrame, keys: Sequence[str], weight: str | None, max_group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that one task can number, and those of larger groups if there are any.

    Copies in the larger groups are combined. There are few such groups: no more than
    the rows divided by ``max_group_rows``.
    """
    df = materialize(df)  # measured and numbered from one computation
    return _split_groups(df, keys, weight, max_group_rows)


def _split_groups(
    df: DataFrame, keys: Sequence[str], weight: str | None, max_group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """:func:`_by_group_size` for rows that are cheap to read twice."""
    counts = [F.sum(_weight(weight)).alias("_n"), F.count(F.lit(1)).alias("_rows")]
    sizes = materialize(df.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(*counts))
    is_large = F.col("_n") > max_group_rows
    small_rows = sizes.where(~is_large).agg(F.sum("_rows")).first()[0] or 0
    large = sizes.where(is_large).drop("_n", "_rows")
    if large.isEmpty():
        return _dealt(df, keys, small_rows, max_group_rows), None
    cond = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    rest, rows = (df.join(F.broadcast(large), cond, how) for how in ("left_anti", "left_semi"))
    if weight:
        rows = rows.groupBy(*[c for c in df.columns if c != weight]).agg(F.sum(weight).alias(weight))
    return _dealt(rest, keys, small_rows, max_group_rows), rows


def _dealt(df: DataFrame, keys: Sequence[str], n_rows: int, max_rows: int) -> DataFrame:
    """``df`` for a window by ``keys``: where the session's partitions would hold more than ``max_rows`` rows each, it gets more."""
    wanted = -(-n_rows // max_rows)
    if wanted <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(wanted, *keys)


def _window_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str, weight: str | None, previous: Mapping[str, str] | None
) -> DataFrame:
    """:func:`positions` where every group fits one task: a single shuffle by key and a running sum."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    before = F.sum(_weight(weight)).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    earlier = {name: F.lag(c).over(ordered) for c, name in (previous or {}).items()}
    return df.withColumns({out: (F.coalesce(before, F.lit(0)) + 1).cast("long"), **earlier})


def _ranged_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str,
    weight: str | None,
    num_partitions: int | None,
    previous: Mapping[str, str] | None,
) -> DataFrame:
    """:func:`positions` for groups of any size, each spread over neighbouring ranges."""
    w = _weight(weight)
    key_cols = [F.col(k) for k in keys]
    sort_cols = key_cols + list(order)
    # Without a fixed count the adaptive planner may merge neighbouring ranges, which
    # keeps partition ids in range order.
    ranged = df.repartitionByRange(num_partitions, *sort_cols) if num_partitions else df.repartitionByRange(*sort_cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    # The range bounds come from sampling, so every consumer must read the same
    # assignment: checkpoint once to the shared folder (this also cuts the lineage).
    ranged = materialize(ranged)
    local_w = Window.partitionBy(*key_cols, F.col("_pid")).orderBy(*order)
    local = ranged.withColumn(
        "_before", F.coalesce(F.sum(w).over(local_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    totals = [F.sum(w).alias("_total")]
    if previous:
        # A range's first row of a group takes the value from the last row of the range before.
        row = F.struct(*[F.col(c).alias(name) for c, name in previous.items()])
        local = local.withColumns({"_near": F.lag(row).over(local_w), "_place": F.row_number().over(local_w)})
        totals.append(F.max_by(row, "_place").alias("_last"))
    totals = (local if previous else ranged).groupBy(*keys, "_pid").agg(*totals)
    prior = Window.partitionBy(*key_cols).orderBy("_pid")
    offset = F.coalesce(F.sum("_total").over(prior.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    carried = [F.lag("_last").over(prior).alias("_carried")] if previous else []
    offsets = totals.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_pid").alias("_o_pid"), offset, *carried)
    cond = [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys] + [local["_pid"] == offsets["_o_pid"]]
    joined = local.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    result = joined.withColumn(out, (F.col("_offset") + F.col("_before") + 1).cast("long"))
    if previous:
        earlier = F.coalesce("_near", "_carried")
        result = result.withColumns({name: earlier[name] for name in previous.values()}).drop("_near", "_place", "_carried")
    return result.drop("_pid", "_before", "_offset", "_o_pid", *[f"_o_{k}" for k in keys])


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str,
    weight: str | None = None,
    num_partitions: int | None = None,
    max_group_rows: int = MAX_GROUP_ROWS_PER_TASK,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Consecutive numbers 1..n per group, one row per output row.

    With ``weight`` each weighted row is expanded into its copies, which get
    consecutive numbers; without it this equals ``row_number()`` over the group.
    ``previous`` adds values of the row before (see :func:`positions`); for all copies
    but the first, that is the copy before.
    """
    if weight is None:
        return positions(df, keys, order, out, None, num_partitions, max_group_rows, previous)
    small, large = _by_group_size(df, keys, weight, max_group_rows) if keys else (None, df)
    parts = []
    if small is not None:
        # One task holds the group anyway, so its copies are made where they are.
        placed = _window_positions(small, keys, order, "_start", weight, previous)
        parts.append(expand_copies(placed, weight, index="_copy", chunk=None))
    if large is not None:
        parts.append(expand_copies(_ranged_positions(large, keys, order, "_start", weight, num_partitions, previous), weight, index="_copy"))
    expanded = reduce(DataFrame.unionByName, parts)
    if previous:
        first = F.col("_copy") == 0
        expanded = expanded.withColumns({name: F.when(first, F.col(name)).otherwise(F.col(c)) for c, name in previous.items()})
    return expanded.withColumn(out, F.col("_start") + F.col("_copy")).drop("_start", "_copy")


def number_after_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    first: Column,
    numbered: Column,
    out: str,
    max_group_rows: int = MAX_GROUP_ROWS_PER_TASK,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop the first row of each group, keep the rows that are ``numbered`` and number those 1..n.

    The same as :func:`drop_first_occurrence`, a filter and :func:`number_rows`, for rows that
    stand for one record each. ``first`` is ``order`` as a struct. A group that one task can hold
    is shuffled once for all three. ``df`` is read twice, the first time for the sizes of the groups
    only, so it should be cheap to read, such as a scan with broadcast lookups.
    """
    small, large = _split_groups(df, keys, None, max_group_rows)
    later = small.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    later = later.where(F.col("_rank") > 1).drop("_rank").where(numbered)
    placed = _window_positions(later, keys, order, out, None, previous)
    if large is None:
        return placed
    rest = drop_first_occurrence(large.withColumn(COPIES, F.lit(1).cast("long")), keys, first).where(numbered)
    rest = number_rows(rest, keys, order, out, COPIES, max_group_rows=max_group_rows, previous=previous)
    return placed.unionByName(rest)


# Frames up to this many rows are numbered by one task after a size check.
SMALL_FRAME_ROWS = 100_000


def consecutive_ids(df: DataFrame, order: Sequence[Column], out: str, num_partitions: int | None = None) -> DataFrame:
    """Ids 1..n over the whole frame in ``order``.

    The frame is written once and its size checked with a bounded count: a small
    frame is numbered by a single-task window, a larger one by :func:`positions`,
    which never gathers it into one task.
    """
    df = materialize(df)
    if df.limit(SMALL_FRAME_ROWS + 1).count() <= SMALL_FRAME_ROWS:
        return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return positions(df, [], order, out, None, num_partitions)
