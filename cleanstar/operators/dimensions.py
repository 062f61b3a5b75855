"""Catalogs and dimensions with repeatable surrogate keys.

Catalog values are deduplicated by aggregation (combining map-side), and ids are
given by :func:`cleanstar.operators.sequence.consecutive_ids`, which numbers a
range-partitioned frame without gathering it into one task, so a dimension of any
size gets ids 1..n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.operators.sequence import consecutive_ids


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL equals NULL."""
    return df.select(*cols).distinct()


# Largest catalog numbered by a single-task window when its size bound is known.
MAX_BOUNDED_CATALOG = 100_000


def sorted_catalog(
    df: DataFrame, col: str, id_col: str = "id", desc_col: str | None = None, max_rows: int | None = None
) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 1..n in code-point order.

    ``max_rows`` is a proven bound on the number of distinct values (for example the
    size of the vocabulary they come from); a small bound lets one task number them.
    Without it the range-partitioned numbering handles a catalog of any size.
    """
    desc_col = desc_col or col
    values = df.select(F.col(col).alias(desc_col)).where(F.col(desc_col).isNotNull()).distinct()
    if max_rows is not None and max_rows <= MAX_BOUNDED_CATALOG:
        ids = values.withColumn(id_col, F.row_number().over(Window.orderBy(F.col(desc_col).asc())).cast("long"))
    else:
        ids = consecutive_ids(values, [F.col(desc_col).asc()], id_col)
    return ids.select(id_col, desc_col)


def first_seen_catalog(
    df: DataFrame, col: str, order: Column, id_col: str, desc_col: str | None = None
) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 1..n by first appearance in ``order``.

    The first appearance of each value is a ``min`` over the order struct, a partial
    aggregation, so neither a hot value nor the size of the input matters.
    """
    desc_col = desc_col or col
    firsts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(desc_col))
        .agg(F.min(order).alias("_first"))
    )
    ids = consecutive_ids(firsts, [F.col("_first").asc()], id_col)
    return ids.select(id_col, desc_col)


def surrogate_keys(catalog: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Consecutive ids 1..n for catalog rows in ``order``; restarts at 1 on every run."""
    return consecutive_ids(catalog, order, id_col)


def upsert_dimension(
    existing: DataFrame, incoming: DataFrame, id_col: str, desc_col: str, flag_col: str = "nuevo"
) -> tuple[DataFrame, DataFrame]:
    """Merge ``incoming`` (id, desc) into ``existing``, keeping every existing row and id.

    Incoming descriptions equal to no existing one (exact comparison) get ids after
    the largest existing id, in incoming id order. Returns ``(appended, merged)``;
    ``merged`` has ``flag_col`` true for appended rows.
    """
    known = existing.select(F.col(desc_col).alias("_d")).distinct()
    fresh = incoming.join(known, incoming[desc_col] == known["_d"], "left_anti")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_top"))
    numbered = consecutive_ids(fresh.select(F.col(id_col).alias("_in"), desc_col), [F.col("_in").asc()], "_rank")
    # One-row frame of the current top id, attached through a constant key.
    appended = (
        numbered.withColumn("_one", F.lit(1))
        .join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one")
        .select((F.col("_top") + F.col("_rank")).cast("long").alias(id_col), desc_col)
    )
    merged = existing.select(id_col, desc_col, F.lit(False).alias(flag_col)).unionByName(
        appended.select(id_col, desc_col, F.lit(True).alias(flag_col))
    )
    return appended, merged
