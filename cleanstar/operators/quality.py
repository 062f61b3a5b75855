"""Cleaning yield and run counts as one-row DataFrames.

Each report is a single aggregation pass (``count`` ignores NULLs), so the figures
come from the same scan that feeds the job and nothing is collected row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cleaning_yield(df: DataFrame, column_pairs: Sequence[tuple[str, str]], weight: str | None = None) -> DataFrame:
    """Per (raw, clean) pair: present before, present after and discarded, in one row.

    Output columns are ``<raw>_before``, ``<raw>_after`` and ``<raw>_discarded``;
    ``weight`` gives the number of rows each input row stands for.
    """
    w = F.col(weight) if weight else F.lit(1).cast("long")
    aggs = []
    for raw, clean in column_pairs:
        aggs.append(F.coalesce(F.sum(F.when(F.col(raw).isNotNull(), w)), F.lit(0)).cast("long").alias(f"{raw}_before"))
        aggs.append(F.coalesce(F.sum(F.when(F.col(clean).isNotNull(), w)), F.lit(0)).cast("long").alias(f"{raw}_after"))
    out = df.agg(*aggs)
    return out.select(
        "*", *[(F.col(f"{raw}_before") - F.col(f"{raw}_after")).alias(f"{raw}_discarded") for raw, _ in column_pairs]
    )


def load_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of several stages as one row, one column per stage.

    Each stage is counted by its own aggregation; the counts are stacked and pivoted
    into a single row, with no join between the stages.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n") for name, df in stages.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy().pivot("stage", list(stages)).agg(F.first("n"))
