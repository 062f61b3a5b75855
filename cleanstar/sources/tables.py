"""Readers for the source and lookup tables.

Every reader applies a declared schema. Parquet folders (one file or folder per
table) and JDBC relations are supported; column selection and filters written
after the read reach the scan, so only the needed columns are fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanstar.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_scan(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    columns: list[str] | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Load a source relation with a declared schema.

    ``source`` is a Parquet path, or a table or ``(query) alias`` when
    ``jdbc_options`` (``url``, ``user``, ``password``, ``partitionColumn`` ...)
    are given. JDBC types are pinned with ``customSchema`` and the result is
    cast to the declared schema.
    """
    if jdbc_options is None:
        missing = set(schema.fieldNames()) - set(spark.read.parquet(source).columns)
        if missing:
            raise ValueError(f"{source} lacks the columns {', '.join(sorted(missing))}")
        df = spark.read.schema(schema).parquet(source)
    else:
        custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        reader = spark.read.format("jdbc").option("dbtable", source).option("customSchema", custom)
        for key, value in jdbc_options.items():
            reader = reader.option(key, value)
        df = reader.load().select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


# Inputs whose rows go through costly row-level work (regular expressions on free
# text) before any shuffle; the others meet a shuffle first, which spreads them anyway.
ROW_WORK_INPUTS = {"solicitud_items"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from a data folder with its declared schema."""
    df = source_scan(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])
    return spread(df) if name in ROW_WORK_INPUTS else df


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A table stored as a few large row groups is read by as many tasks, which would
    leave most cores idle for the row-level work before the first shuffle. Large
    tables split into many row groups already have enough partitions, and this is a
    no-op for them. Filters and projections written later still reach the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def lookup_scan(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    id_col: str,
    key_col: str,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read (id, key) pairs back from a destination table, e.g. the work-order master."""
    return source_scan(spark, source, schema, [id_col, key_col], jdbc_options)
