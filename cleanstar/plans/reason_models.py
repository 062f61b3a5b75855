"""Models over the rescheduling reasons: spelling-variant groups and learned imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.functions.text import SPACE_RUN_RE, strip
from cleanstar.operators import classify, graph, sequence
from cleanstar.operators.sequence import COPIES
from cleanstar.plans import rescheduling as job
from cleanstar.session import materialize
from cleanstar.sources import read_input

# Letters folded when comparing reason spellings.
VARIANT_ACCENTED = "áéíóúüñ"
VARIANT_FOLDED = "aeiouun"

# Context levels of the imputation model, most specific first, on case-folded
# activity and state so spelling variants pool their votes; the global mode ends
# the chain, so every row gets one of the observed reasons.
FEATURE_LEVELS = [["_actividad"], ["_estado"]]
# Voters a context needs before its mode is trusted over a more general one.
MIN_SUPPORT = 1


def variant_key(col: str):
    """Lowercase, accents folded, whitespace runs collapsed."""
    return F.regexp_replace(F.translate(F.lower(F.col(col)), VARIANT_ACCENTED, VARIANT_FOLDED), SPACE_RUN_RE, " ")


def reason_variant_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed reason with the canonical spelling of its variant group and the group's rows."""
    observed = job.observed_reasons(read_input(spark, data_dir, "historico_ot"))
    reasons = observed.groupBy("motivo").agg(F.sum(COPIES).alias("peso")).withColumn("_key", variant_key("motivo"))
    reasons = materialize(reasons)
    groups = graph.near_duplicate_groups(reasons.select("_key"), "_key")
    members = reasons.join(groups, "_key")
    canon = members.groupBy("component").agg(
        F.min(F.struct((-F.col("peso")).alias("neg"), F.col("motivo").alias("m"))).alias("_best"),
        F.sum("peso").cast("long").alias("grupo_filas"),
    )
    out = members.join(canon, "component")
    return out.select("motivo", F.col("_best.m").alias("canonico"), "grupo_filas")


def canonical_reason_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per variant group of observed reasons: its canonical spelling, spellings and rows.

    Ids are 1..n in code-point order of the canonical spelling, so case and accent
    variants of one reason share an id.
    """
    from cleanstar.operators.dimensions import sorted_catalog

    groups = reason_variant_clustering(spark, data_dir)
    summary = groups.groupBy(F.col("canonico").alias("motivo_canonico")).agg(
        F.count(F.lit(1)).alias("variantes"), F.max("grupo_filas").alias("filas")
    )
    ids = sorted_catalog(summary, "motivo_canonico", "motivo_canonico_id")
    out = ids.join(summary, "motivo_canonico")
    return out.select("motivo_canonico_id", "motivo_canonico", "variantes", "filas")


def labelled_rows(extract: DataFrame) -> DataFrame:
    """Extract rows with their trimmed reason as ``motivo_limpio`` and the model's features."""
    out = extract.withColumn("_actividad", F.lower(F.regexp_replace(strip(F.col("actividad")), SPACE_RUN_RE, " ")))
    return out.withColumn("_estado", F.lower(strip(F.col("estado_actividad"))))


def fit_reason_model(labelled: DataFrame, min_support: int = MIN_SUPPORT) -> classify.BackoffModel:
    return classify.fit_backoff(labelled, FEATURE_LEVELS, "motivo_limpio", COPIES, min_support)


def learned_reason_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted reason and confidence for every extracted row whose reason is missing."""
    data = labelled_rows(job.extract_rows(read_input(spark, data_dir, "historico_ot"), job.IMPUTATION_COLUMNS))
    model = fit_reason_model(data)
    missing = data.where(F.col("motivo_limpio").isNull()).dropDuplicates(["row_id"])
    predicted = classify.predict_backoff(missing, model, "motivo_predicho", "confianza")
    return predicted.select("row_id", "motivo_predicho", F.col("confianza").cast("double"))


def hidden_votes(history: DataFrame) -> DataFrame:
    """(row_id, levels, motivo_limpio, copies, times): the observed reasons that each row_id votes for.

    Equal votes are listed once: ``times`` row_ids have them, and ``row_id`` is one of these. So the
    result grows with the combinations, not with the rows. Rows are shuffled as fingerprints; the
    texts only of row_ids whose rows differ.
    """
    columns = job.IMPUTATION_COLUMNS
    scheduled = job.maintenance_rows(history, columns)
    observed = F.col(job.CLEAN_REASON).isNotNull()
    marked = scheduled.select("*", sequence.fingerprint(columns).alias("_mark"))
    # The first scheduling of each order has no vote.
    first = F.min(F.struct(job.occurrence_order().alias("order"), "_mark", "row_id", observed.alias("observed"))).alias("_first")
    firsts = marked.groupBy("otm_desc").agg(first).select("_first.*").where("observed")
    firsts = materialize(firsts.select("row_id", "_mark.*", F.lit(-1).cast("long").alias(COPIES)))
    votes = marked.where(observed).select("row_id", "_mark.*", COPIES).unionByName(firsts)
    mark = [F.max("mark_a").alias("mark_a"), F.max("mark_b").alias("mark_b")]
    per_id = votes.groupBy("row_id").agg(*mark, F.min("mark_a").alias("_least"), F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) > 0)
    differs = F.when(F.col("_least") != F.col("mark_a"), F.col("row_id")).alias("_differs")
    equal = per_id.groupBy("mark_a", "mark_b", COPIES, differs).agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("times"))
    equal = materialize(equal)

    texts = scheduled.where(observed).select(*columns).distinct().select("*", sequence.fingerprint(columns).alias("_mark")).select(*columns, "_mark.*")
    alike = equal.where(F.col("_differs").isNull()).join(texts, ["mark_a", "mark_b"]).select("row_id", *columns, COPIES, "times")
    mixed = equal.where(F.col("_differs").isNotNull()).select("row_id")
    if mixed.isEmpty():
        return materialize(alike)
    own = marked.where(observed).join(mixed, "row_id", "left_semi").groupBy("row_id", *columns, "_mark").agg(F.sum(COPIES).alias("_all"))
    taken = firsts.groupBy("row_id", F.struct("mark_a", "mark_b").alias("_mark")).agg(F.sum(COPIES).alias("_taken"))
    own = own.join(taken, ["row_id", "_mark"], "left").withColumn(COPIES, F.col("_all") + F.coalesce("_taken", F.lit(0)))
    own = own.where(F.col(COPIES) > 0).select("row_id", *columns, COPIES, F.lit(1).cast("long").alias("times"))
    return materialize(alike.unionByName(own))


def held_out_modes(observed: DataFrame, level: str, out: str) -> DataFrame:
    """(row_id, level, out): the mode of each row's group without the votes of that row_id.

    ``observed`` is a result of :func:`hidden_votes`. Null groups are left out.
    A row takes votes from few reasons, so the group's leading reasons and the row's own
    ones are enough to find the new mode; no group is gathered.
    """
    own = observed.where(F.col(level).isNotNull()).groupBy("row_id", "times", level, "motivo_limpio").agg(F.sum(COPIES).alias("_own"))
    own = materialize(own)
    votes = own.groupBy(level, "motivo_limpio").agg(F.sum(F.col("_own") * F.col("times")).alias("_votes"))
    # One more leading reason than any row can take votes from.
    touched = own.groupBy("row_id", level).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    rank = F.row_number().over(Window.partitionBy(level).orderBy(F.col("_votes").desc(), "motivo_limpio"))
    standing = lambda count: F.struct((-count).alias("neg"), F.col("motivo_limpio").alias("motivo"))
    leaders = votes.withColumn("_rank", rank).where(F.col("_rank") <= touched + 1)
    leaders = leaders.groupBy(F.col(level).alias("_level")).agg(F.sort_array(F.collect_list(standing(F.col("_votes")))).alias("_top"))
    left = F.col("_votes") - F.col("_own")
    mine = own.join(votes, [level, "motivo_limpio"]).groupBy("row_id", level).agg(
        F.min(F.when(left > 0, standing(left))).alias("_mine"), F.collect_set("motivo_limpio").alias("_reasons")
    )
    joined = mine.join(leaders, mine[level] == leaders["_level"])
    others = F.filter("_top", lambda s: ~F.array_contains(F.col("_reasons"), s["motivo"]))
    best = F.least(F.col("_mine"), F.get(others, F.lit(0)))
    return joined.select("row_id", level, best["motivo"].alias(out))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the imputation rule gives an observed reason back when that row's reason is hidden."""
    observed = hidden_votes(read_input(spark, data_dir, "historico_ot"))
    tested, source, guess = observed, F.lit(job.NO_REASON), F.lit(None).cast("string")
    for level, label in reversed(job.IMPUTATION_LEVELS):
        mode = f"_{level}_mode"
        tested = tested.join(held_out_modes(observed, level, mode), ["row_id", level], "left")
        source = F.when(F.col(mode).isNotNull(), label).otherwise(source)
        guess = F.coalesce(F.col(mode), guess)
    rows = F.col(COPIES) * F.col("times")
    right = F.when(guess == F.col("motivo_limpio"), rows).otherwise(0)
    counts = tested.groupBy("actividad", source.alias("fuente"))
    return counts.agg(F.sum(rows).cast("long").alias("filas"), F.sum(right).cast("long").alias("aciertos"))
