"""Session settings, shared work folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins (broadcasting a
# side only when its measured size is below the threshold) and splits skewed join
# partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "cleanstar", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf``; the web UI stays off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cleanstar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage with one job (an eager ``checkpoint()`` computes its plan
    twice), keeps the data columnar and compressed, and lets later filters and
    projections reach the scan. Used for frames that feed several consumers, so the
    upstream runs once and a lost executor does not force recomputation from the
    sources.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
