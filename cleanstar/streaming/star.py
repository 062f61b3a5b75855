"""The rescheduling star, kept up to date batch by batch.

A batch of history rows changes little of the star, but a late row can change it anywhere. So
the stored tables hold what doesn't depend on rows elsewhere, and ids and imputed reasons are
looked up when the star is read:

* ``historia``: the maintenance-order rows as they arrived.
* ``primeras``: the earliest row of each order in each batch. The earliest of them all is the
  order's original scheduling. When an earlier row arrives, it takes that place, and the old one
  becomes a rescheduling.
* ``votos``: how many votes each batch adds to a reason, per activity and per state. Their
  sums give the modes without reading old history. The earliest rows don't vote, so a
  replaced one adds its vote late.
* ``apariciones``: the first rescheduling with each reason, or with none, per activity and state.
* ``reprogramaciones``: the numbered reschedulings, with their own reason or else their activity and state.

The last two are kept in parts by the beginning of the order number, which new orders extend.
A batch rewrites the parts of its orders, and those where a row without a reason gets one for
the first time. Other parts keep their files. A changed mode rewrites nothing.

All other writes go to the batch's own partitions. A batch that is repeated after a stop
overwrites those and comes to the same result. The tables belong to one stream and its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.operators import dimensions, impute, rows, sequence
from cleanstar.operators.sequence import COPIES
from cleanstar.plans import rescheduling as rjob
from cleanstar.schemas import RESCHEDULING_FACT
from cleanstar.session import materialize
from cleanstar.sinks.publish import overwrite_parts

# First characters of an order number that name its part: a thousand orders each.
PART_CHARS = 5
PART, BATCH = "parte", "lote"

LEVELS = [level for level, _ in rjob.IMPUTATION_LEVELS]
_REASON = f"{', '.join(f'{level} string' for level in LEVELS)}, {rjob.CLEAN_REASON} string"
_ROW = f"otm_desc string, fecha_inicio timestamp_ntz, row_id long, {_REASON}"
# Columns of the stored tables and what they are partitioned by.
TABLES = {
    "historia": (_ROW, [PART, BATCH]),
    "primeras": (_ROW, [PART, BATCH]),
    "votos": ("nivel string, clave string, motivo string, votos long", [BATCH]),
    "apariciones": (_ROW, [PART]),
    "reprogramaciones": (f"otm_id long, n_reprogramacion int, fecha_inicio timestamp_ntz, {_REASON}", [PART]),
}
_PARTITION_TYPES = {PART: "string", BATCH: "long"}


def _schema(table: str) -> str:
    columns, parts = TABLES[table]
    return ", ".join([columns, *(f"{p} {_PARTITION_TYPES[p]}" for p in parts)])


def read_state(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(_schema(table)).parquet(f"{root.rstrip('/')}/{table}")


def _write(df: DataFrame, root: str, table: str) -> None:
    overwrite_parts(df, f"{root.rstrip('/')}/{table}", TABLES[table][1])


def create_tables(spark: SparkSession, root: str) -> None:
    """Make sure that all tables exist; existing ones keep their rows."""
    for table, (_, parts) in TABLES.items():
        empty = spark.createDataFrame([], _schema(table))
        empty.write.mode("append").partitionBy(*parts).parquet(f"{root.rstrip('/')}/{table}")


def _earliest(df: DataFrame) -> DataFrame:
    """(parte, otm_desc, primera): the earliest row of each order, as a struct that sorts by time."""
    record = F.struct(rjob.occurrence_order().alias("orden"), "fecha_inicio", "row_id", *LEVELS, rjob.CLEAN_REASON)
    return df.groupBy(PART, "otm_desc").agg(F.min(record).alias("primera"))


def _new_votes(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Votes that the ``arrived`` rows add, given the ``earlier`` firsts of their orders.

    All rows but the earliest of each order vote, so the votes added are those of the new
    rows and of the old firsts, less those of the new firsts.
    """
    old = earlier.select("otm_desc", F.col("primera").alias("antes"))
    firsts = materialize(_earliest(arrived).join(old, "otm_desc", "left"))
    reason = [*LEVELS, rjob.CLEAN_REASON]
    voters = [
        (arrived.select(*reason), 1),
        (firsts.where("antes is not null").select("antes.*").select(*reason), 1),
        (firsts.select(F.least("primera", "antes").alias("f")).select("f.*").select(*reason), -1),
    ]
    weighted = [df.groupBy(*reason).agg((F.count(F.lit(1)) * sign).alias("n")) for df, sign in voters]
    votes = weighted[0].unionByName(weighted[1]).unionByName(weighted[2]).where(F.col(rjob.CLEAN_REASON).isNotNull())
    keys = F.inline(F.array(*[F.struct(F.lit(level).alias("nivel"), F.col(level).alias("clave")) for level in LEVELS]))
    votes = votes.select(keys, F.col(rjob.CLEAN_REASON).alias("motivo"), "n").where("clave is not null")
    return votes.groupBy("nivel", "clave", "motivo").agg(F.sum("n").alias("votos")).where("votos != 0")


def _parts(df: DataFrame) -> set[str]:
    """The parts that ``df`` has rows of; their number is bounded by that of PART_CHARS characters."""
    return {row[PART] for row in df.select(PART).distinct().collect()}


def _has_reason(df: DataFrame, votes: DataFrame) -> DataFrame:
    """The rows with a reason of their own or a mode for their activity or state."""
    found = F.col(rjob.CLEAN_REASON).isNotNull()
    for level in LEVELS:
        voted = votes.where(F.col("nivel") == level).select(F.col("clave").alias(f"_{level}")).distinct()
        df = df.join(voted, df[level] == voted[f"_{level}"], "left")
        found = found | F.col(f"_{level}").isNotNull()
    return df.where(found).drop(*[f"_{level}" for level in LEVELS])


def _renumber(spark: SparkSession, root: str, parts: set[str], work_orders: DataFrame, votes: DataFrame, batch_id: int) -> None:
    """Compute the reschedulings of whole ``parts`` anew."""
    history = read_state(spark, root, "historia").where(F.col(PART).isin(*parts) & (F.col(BATCH) <= batch_id)).drop(BATCH)
    extract = materialize(sequence.drop_first_occurrence(history.withColumn(COPIES, F.lit(1).cast("long")), ["otm_desc"], rjob.occurrence_order()))
    reason = [*LEVELS, rjob.CLEAN_REASON]
    seen = extract.groupBy(PART, *reason).agg(F.min(rjob.history_order("otm_desc")).alias("o"))
    order = [F.col("o._v0").alias("otm_desc"), F.col("o._v1").alias("fecha_inicio"), F.col("o._v2").alias("row_id")]
    _write(seen.select(*order, *reason, PART), root, "apariciones")
    matched = rows.parent_lookup(_has_reason(extract, votes), work_orders, "otm_desc", "otm_desc", "otm_id")
    # Activity and state only serve rows without a reason of their own.
    levels = [F.when(F.col(rjob.CLEAN_REASON).isNull(), F.col(level)).alias(level) for level in LEVELS]
    matched = matched.select("otm_id", "row_id", "fecha_inicio", *levels, rjob.CLEAN_REASON, PART, COPIES)
    numbered = sequence.number_rows(matched, ["otm_id"], sequence.sort_key("fecha_inicio", "row_id"), "n_reprogramacion", weight=COPIES)
    number = F.col("n_reprogramacion").cast("int").alias("n_reprogramacion")
    _write(numbered.select("otm_id", number, "fecha_inicio", *reason, PART), root, "reprogramaciones")


def add_batch(batch: DataFrame, batch_id: int, work_orders: DataFrame, root: str) -> None:
    """Bring the tables under ``root`` up to date with the history rows of ``batch``."""
    spark = batch.sparkSession
    maintenance = rows.project_rename(rows.prefix_filter(batch, "numero_otm", rjob.MAINTENANCE_PREFIX), rjob.EXTRACT_COLUMNS)
    named = rows.blank_to_null(maintenance, rjob.DIM_DESC, rjob.CLEAN_REASON)
    columns = ["otm_desc", "fecha_inicio", "row_id", *LEVELS, rjob.CLEAN_REASON]
    part = F.substring("otm_desc", 1, PART_CHARS).alias(PART)
    _write(named.select(*columns, part, F.lit(batch_id).cast("long").alias(BATCH)), root, "historia")
    touched = _parts(read_state(spark, root, "historia").where(F.col(BATCH) == batch_id))
    if not touched:
        return
    here = F.col(PART).isin(*touched)
    arrived = read_state(spark, root, "historia").where(here & (F.col(BATCH) == batch_id))
    earlier = _earliest(read_state(spark, root, "primeras").where(here & (F.col(BATCH) < batch_id)))
    stamp = F.lit(batch_id).cast("long").alias(BATCH)
    _write(_new_votes(arrived, earlier).select("*", stamp), root, "votos")
    firsts = _earliest(arrived).select("otm_desc", *[F.col(f"primera.{c}").alias(c) for c in columns[1:]], PART, stamp)
    _write(firsts, root, "primeras")

    votes = read_state(spark, root, "votos").where(F.col(BATCH) <= batch_id)
    first_vote = votes.groupBy("nivel", "clave").agg(F.min(BATCH).alias("desde")).where(F.col("desde") == batch_id)
    without = read_state(spark, root, "apariciones").where(F.col(rjob.CLEAN_REASON).isNull() & ~here)
    _renumber(spark, root, touched | _parts(_has_reason(without, first_vote)), work_orders, votes, batch_id)


def _with_reason(df: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``motivo``: the row's own reason, else the mode of its activity, else of its state."""
    found: list[Column] = [F.col(rjob.CLEAN_REASON)]
    for level in LEVELS:
        modes = impute.group_mode(votes.where(F.col("nivel") == level), "clave", "motivo", "votos")
        df = impute.mode_lookup(df, modes.withColumnRenamed("clave", level), level, "modo", f"_{level}")
        found.append(F.col(f"_{level}"))
    return df.withColumn("motivo", F.coalesce(*found)).drop(*[f"_{level}" for level in LEVELS])


def current_star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The reason dimension and the fact as of the last batch."""
    votes = materialize(read_state(spark, root, "votos").groupBy("nivel", "clave", "motivo").agg(F.sum("votos").alias("votos")))
    seen = _with_reason(read_state(spark, root, "apariciones"), votes)
    dimension = materialize(dimensions.first_seen_catalog(seen, "motivo", rjob.history_order("otm_desc"), rjob.DIM_ID, rjob.DIM_DESC))
    ids = dimension.select(F.col(rjob.DIM_DESC).alias("motivo"), rjob.DIM_ID)
    fact = rows.dimension_lookup(_with_reason(read_state(spark, root, "reprogramaciones"), votes), ids, "motivo", rjob.DIM_ID)
    return dimension, rows.fact_projection(fact, RESCHEDULING_FACT)
