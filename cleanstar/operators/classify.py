"""A back-off mode classifier for categorical labels.

The model is a list of context levels, most specific first (for example activity and
state, then activity, then state, then no context). Fitting is one weighted mode
aggregation per level; predicting attaches each level's mode with a join and takes
the first level whose context has enough voters, falling back to the global mode, so
every row gets one of the observed labels. Confidence is the share of the context's
voters that chose the predicted label. Everything is aggregations and joins; no
labelled row is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class BackoffModel:
    levels: list[list[str]]
    modes: list[DataFrame]
    min_support: int


def level_modes(df: DataFrame, keys: Sequence[str], label: str, weight: str | None = None) -> DataFrame:
    """(keys..., _mode, _votes, _total) for contexts with all keys present."""
    w = F.col(weight) if weight else F.lit(1).cast("long")
    voters = df.where(F.col(label).isNotNull())
    for k in keys:
        voters = voters.where(F.col(k).isNotNull())
    votes = voters.groupBy(*keys, label).agg(F.sum(w).alias("_v"))
    best = votes.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_v")).alias("neg"), F.col(label).alias("v"))).alias("_b"), F.sum("_v").alias("_total")
    )
    return best.select(*keys, F.col("_b.v").alias("_mode"), (-F.col("_b.neg")).alias("_votes"), "_total")


def fit_backoff(
    df: DataFrame, levels: Sequence[Sequence[str]], label: str, weight: str | None = None, min_support: int = 1
) -> BackoffModel:
    """Modes of ``label`` for each context level; an empty level gives the global mode."""
    all_levels = [list(lv) for lv in levels]
    if [] not in all_levels:
        all_levels.append([])
    return BackoffModel(all_levels, [level_modes(df, lv, label, weight) for lv in all_levels], min_support)


def predict_backoff(df: DataFrame, model: BackoffModel, out: str, confidence: str) -> DataFrame:
    """Add the predicted label and its confidence to every row of ``df``."""
    result = df
    picks = []
    for i, (keys, modes) in enumerate(zip(model.levels, model.modes)):
        m = modes.select(
            *[F.col(k).alias(f"_l{i}_{k}") for k in keys],
            F.col("_mode").alias(f"_m{i}"),
            (F.col("_votes") / F.col("_total")).alias(f"_c{i}"),
            F.col("_total").alias(f"_t{i}"),
        )
        if keys:
            cond = None
            for k in keys:
                c = result[k] == m[f"_l{i}_{k}"]
                cond = c if cond is None else cond & c
            result = result.join(m, cond, "left").drop(*[f"_l{i}_{k}" for k in keys])
        else:
            # The global level is a single row, attached through a constant key.
            m = m.withColumn("_one", F.lit(1))
            result = result.withColumn("_one", F.lit(1)).join(F.broadcast(m), "_one", "left").drop("_one")
        ok = F.col(f"_t{i}") >= model.min_support if keys else F.col(f"_m{i}").isNotNull()
        picks.append((ok, i))
    pred = F.lit(None).cast("string")
    conf = F.lit(None).cast("double")
    for ok, i in reversed(picks):
        pred = F.when(ok, F.col(f"_m{i}")).otherwise(pred)
        conf = F.when(ok, F.col(f"_c{i}")).otherwise(conf)
    result = result.withColumn(out, pred).withColumn(confidence, conf)
    return result.drop(*[c for i in range(len(model.levels)) for c in (f"_m{i}", f"_c{i}", f"_t{i}")])


def accuracy(df: DataFrame, predicted: str, truth: str) -> DataFrame:
    """One row: share of rows whose prediction equals the truth exactly."""
    return df.agg(F.avg(F.when(F.col(predicted).eqNullSafe(F.col(truth)), 1.0).otherwise(0.0)).alias("accuracy"))
