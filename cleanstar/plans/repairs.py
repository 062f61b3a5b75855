"""Rows that the loads lose or blur, matched to what they mean: order numbers and reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.functions import text as tx
from cleanstar.functions.patterns import DIGIT
from cleanstar.operators.sequence import COPIES
from cleanstar.plans import rescheduling as job
from cleanstar.session import materialize
from cleanstar.sources import read_input

REPAIRED, AMBIGUOUS, UNKNOWN = "reparado", "ambiguo", "desconocido"

# A run of letters and digits, or any other single character: together they make up a text.
PIECE_RE = rf"[\p{{L}}{DIGIT}]+|[^\p{{L}}{DIGIT}]"
RUN_RE = rf"^[\p{{L}}{DIGIT}]"


def work_order_number_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers that the master lacks, with the master's spelling if only case or outer whitespace differ."""
    counts = {"filas_historico": ("historico_ot", "numero_otm"), "lineas_compra": ("solicitud_items", "numero_ot")}
    used = None
    for name, (table, col) in counts.items():
        found = read_input(spark, data_dir, table).where(F.col(col).isNotNull()).groupBy(F.col(col).alias("numero"))
        found = found.agg(*[(F.count(F.lit(1)) if other == name else F.lit(0).cast("long")).alias(other) for other in counts])
        used = found if used is None else used.unionByName(found)
    used = used.groupBy("numero").agg(*[F.sum(name).alias(name) for name in counts])

    spelled = read_input(spark, data_dir, "orden_man").where(F.col("otm_desc").isNotNull()).select("otm_desc").distinct()
    lost = used.join(spelled, F.col("numero") == F.col("otm_desc"), "left_anti")
    alike = spelled.groupBy(tx.strip(F.lower("otm_desc")).alias("_form")).agg(F.count(F.lit(1)).alias("_n"), F.min("otm_desc").alias("_spelling"))
    matched = lost.join(alike, tx.strip(F.lower("numero")) == F.col("_form"), "left")
    state = F.when(F.col("_n") == 1, REPAIRED).when(F.col("_n") > 1, AMBIGUOUS).otherwise(UNKNOWN)
    spelling = F.when(F.col("_n") == 1, F.col("_spelling"))
    return matched.select("numero", state.alias("estado"), spelling.alias("otm_desc"), *counts)


def _comparable(c: Column) -> Column:
    """Lowercase without Spanish accents, whitespace runs as one space."""
    folded = F.translate(F.lower(c), tx.ACCENTED + "ü", tx.FOLDED + "u")
    return tx.strip(F.regexp_replace(folded, tx.SPACE_RUN_RE, " "))


def name_reasons(reasons: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add to each distinct ``motivo`` the dimension row whose description it contains as whole words.

    The leftmost description counts, then the longest, then the smallest id. Texts and
    descriptions are cut into the same pieces, so every stretch of a text that is as many
    pieces long as some description can be looked up by equality, however large the dimension.
    """
    pieces = F.regexp_extract_all("_text", F.lit(PIECE_RE), F.lit(0))
    names = dimension.withColumn("_text", _comparable(F.col(job.DIM_DESC))).where("_text != ''")
    row = F.min(F.struct(job.DIM_ID, job.DIM_DESC)).alias("_row")
    names = materialize(names.groupBy(F.col("_text").alias("_name")).agg(row, F.first(F.size(pieces)).alias("_size")))
    # At most as many lengths as the longest description has characters.
    sizes = [r[0] for r in names.select("_size").distinct().collect()]
    texts = reasons.select("motivo", _comparable(F.col("motivo")).alias("_text")).select("motivo", pieces.alias("_pieces"))
    starts = texts.select("motivo", "_pieces", F.posexplode("_pieces").alias("_before", "_piece"))
    starts = starts.select("motivo", "_pieces", (F.col("_before") + 1).alias("_at"))
    spans = starts.withColumn("_length", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    end = F.col("_at") + F.col("_length")
    spans = spans.where(end <= F.size("_pieces") + 1)
    # Two runs never touch, so only a description that begins or ends with another character can touch one.
    before, head, tail, after = (
        F.coalesce(F.get("_pieces", at - 1).rlike(RUN_RE), F.lit(False)) for at in (F.col("_at") - 1, F.col("_at"), end - 1, end)
    )
    whole = ~(before & ~head) & ~(after & ~tail)
    spans = spans.where(whole).select("motivo", "_at", F.array_join(F.slice("_pieces", F.col("_at"), F.col("_length")), "").alias("_span"))
    found = spans.join(names, F.col("_span") == F.col("_name"))
    best = found.groupBy(F.col("motivo").alias("_reason")).agg(F.min_by("_row", F.struct("_at", -F.length("_name"))).alias("_row"))
    named = reasons.join(best, F.col("motivo") == F.col("_reason"), "left")
    return named.select(*reasons.columns, F.col(f"_row.{job.DIM_ID}"), F.col(f"_row.{job.DIM_DESC}"))


def reason_to_current_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed free-text reason with the row of the loaded dimension that it names, and its rows."""
    observed = job.observed_reasons(read_input(spark, data_dir, "historico_ot"))
    reasons = materialize(observed.groupBy("motivo").agg(F.sum(COPIES).cast("long").alias("filas")))
    named = name_reasons(reasons, read_input(spark, data_dir, "motivo_vigente"))
    return named.select("motivo", job.DIM_ID, job.DIM_DESC, "filas")
