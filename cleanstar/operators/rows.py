"""Row-level projections, filters and lookups.

All are narrow transformations or single-column equi-joins. Filters are written so
Catalyst can push them to the scan (``startswith`` reaches Parquet as a
``StringStartsWith`` filter), and lookups are plain joins whose strategy the adaptive
planner picks from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanstar.functions import text as tx


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapping's columns, in its order, renamed ``source -> target``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def prefix_filter(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose value starts with ``prefix``; case-sensitive, NULL dropped."""
    return df.where(F.col(col).startswith(prefix))


def any_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of ``cols`` is not NULL; '' counts as present."""
    return df.dropna(how="all", subset=list(cols))


def require_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def blank_to_null(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Strip Unicode whitespace and turn the empty result into NULL; case is kept."""
    return df.withColumn(out or col, tx.blank_to_null(F.col(col)))


def fact_projection(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick the schema's columns, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dimension_lookup(df: DataFrame, dim: DataFrame, on: str, id_col: str) -> DataFrame:
    """Left join that attaches a dimension id by its description."""
    d = dim.select(F.col(on).alias("_dk"), F.col(id_col))
    return df.join(d, df[on] == d["_dk"], "left").drop("_dk")


def parent_lookup(df: DataFrame, parent: DataFrame, on: str, parent_key: str, id_col: str) -> DataFrame:
    """Attach the parent id of every parent row whose key equals ``on``; unmatched rows drop.

    A key held by k parent rows yields k rows.
    """
    p = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk"), F.col(id_col))
    return df.join(p, df[on] == p["_pk"], "inner").drop("_pk")


def without_parent(df: DataFrame, parent: DataFrame, on: str, parent_key: str) -> DataFrame:
    """Rows whose ``on`` value equals no non-NULL parent key."""
    p = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk"))
    return df.join(p, df[on] == p["_pk"], "left_anti")
