"""Group modes and mode-based imputation with ordered fallbacks.

Modes are computed in two partial aggregations: votes per (group, value) and then
the best value per group, picked by ``min(struct(-votes, value))`` so that ties go
to the smallest value in code-point order. Both aggregations combine map-side, so a
hot group or a hot value never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_mode(
    df: DataFrame, key: str, value: str, weight: str | None = None, mode_col: str = "modo"
) -> DataFrame:
    """Most frequent non-NULL ``value`` per non-NULL ``key``: (key, modo, votos, total).

    ``votos`` counts the rows voting for the mode and ``total`` all voting rows of
    the group; ``weight`` gives the number of rows each input row stands for.
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    voters = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    votes = voters.groupBy(key, value).agg(F.sum(w).alias("_votes"))
    best = votes.groupBy(key).agg(
        F.min(F.struct((-F.col("_votes")).alias("neg"), F.col(value).alias("v"))).alias("_best"),
        F.sum("_votes").alias("total"),
    )
    return best.select(
        key,
        F.col("_best.v").alias(mode_col),
        (-F.col("_best.neg")).alias("votos"),
        F.col("total"),
    )


def mode_lookup(df: DataFrame, modes: DataFrame, key: str, mode_col: str, out: str) -> DataFrame:
    """Attach the mode of each row's group; NULL or unknown keys get none (plain equality)."""
    m = modes.select(F.col(key).alias("_mk"), F.col(mode_col).alias(out))
    return df.join(m, df[key] == m["_mk"], "left").drop("_mk")


def impute_by_mode(
    df: DataFrame,
    value: str,
    levels: Sequence[tuple[str, str]],
    out: str,
    source_col: str,
    weight: str | None = None,
    observed_label: str = "observado",
    none_label: str = "ninguno",
    voters: DataFrame | None = None,
) -> DataFrame:
    """Fill NULL ``value`` from the mode of the first level that has one.

    ``levels`` lists ``(key column, label)`` pairs in fallback order. All modes are
    learned from observed values only, so an imputed value never votes. The rows of ``df`` vote,
    or those of ``voters`` if given. ``source_col``
    tells where each value came from: ``observed_label``, a level's label, or
    ``none_label`` when no level had a mode. There is no global fallback.

    Each mode table (one row per group) is written once to the work folder, so every
    later reader of the result attaches it with a broadcast lookup instead of
    aggregating the input again.
    """
    from cleanstar.session import materialize

    result = df
    mode_cols = []
    for i, (level, label) in enumerate(levels):
        modes = materialize(group_mode(df if voters is None else voters, level, value, weight))
        col = f"_mode{i}"
        result = mode_lookup(result, modes, level, "modo", col)
        mode_cols.append((label, col))
    v = F.col(value)
    result = result.withColumn(out, F.coalesce(v, *[F.col(c) for _, c in mode_cols]))
    src = F.when(v.isNotNull(), F.lit(observed_label))
    for label, col in mode_cols:
        src = src.when(F.col(col).isNotNull(), F.lit(label))
    result = result.withColumn(source_col, src.otherwise(F.lit(none_label)))
    return result.drop(*[c for _, c in mode_cols])
