"""Purchase job outputs and text-cleaning reports as queries over a data folder.

Text-level results (one row per distinct text) deduplicate first, which both saves
regular-expression work on repeated texts and combines hot texts map-side.
Line-level results tag each line with a narrow projection and never shuffle the
lines by their text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.functions import text as tx
from cleanstar.operators import rows
from cleanstar.operators import text_jobs as tj
from cleanstar.operators.sequence import consecutive_ids
from cleanstar.plans import purchases as job
from cleanstar.sources import read_input

# HyperLogLog sketch size (2^16 buckets, about 0.4% standard error).
HLL_LG_K = 16


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "solicitud_items")


def _vocab(spark: SparkSession, data_dir: str) -> job.Vocabularies:
    return job.load_vocabularies(read_input(spark, data_dir, "terminos"), read_input(spark, data_dir, "abreviaturas"))


def _distinct_texts(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL strings of both text columns, as ``texto``."""
    both = lines.select(F.col(job.REASON_COL).alias("texto")).unionByName(
        lines.select(F.col(job.ITEM_COL).alias("texto"))
    )
    return both.where(F.col("texto").isNotNull()).distinct()


def _normalized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text dictionary: each distinct text with its normalized form, written once.

    Writing it keeps later filters on the normalized value from being pushed below
    the deduplication, which would normalize every line instead of every text.
    """
    from cleanstar.session import materialize

    return materialize(tj.normalize_text(_distinct_texts(_lines(spark, data_dir)), "texto", "normalizado"))


def purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw (reason, item) pairs with at least one present."""
    return job.purchase_extract(_lines(spark, data_dir))


def normalize_purchase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct purchase text with its normalized form (NULL when rejected)."""
    return _normalized_texts(spark, data_dir).select("texto", "normalizado")


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct normalized text with its abbreviations expanded in one pass."""
    vocab = _vocab(spark, data_dir)
    normalized = _normalized_texts(spark, data_dir).select("normalizado").where(F.col("normalizado").isNotNull())
    distinct = normalized.distinct()
    return tj.expand_abbreviations(distinct, "normalizado", vocab.abbreviations, "expandido")


def first_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct expanded text with the leftmost term of each vocabulary."""
    vocab = _vocab(spark, data_dir)
    expanded = expand_abbreviations(spark, data_dir).select("expandido").distinct()
    out = tj.first_concept(expanded, "expandido", vocab.reasons, "concepto_motivo")
    return tj.first_concept(out, "expandido", vocab.items, "concepto_item")


def standardize_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw purchase reason with its purchase-reason term."""
    vocab = _vocab(spark, data_dir)
    texts = _lines(spark, data_dir).select(job.REASON_COL).where(F.col(job.REASON_COL).isNotNull()).distinct()
    return tj.standardize_reason(texts, job.REASON_COL, "concepto", vocab.abbreviations, vocab.reasons)


def standardize_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw item text with its item term."""
    vocab = _vocab(spark, data_dir)
    texts = _lines(spark, data_dir).select(job.ITEM_COL).where(F.col(job.ITEM_COL).isNotNull()).distinct()
    return tj.standardize_item(texts, job.ITEM_COL, "concepto", vocab.abbreviations, vocab.items)


def tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with both concepts, all source columns kept."""
    return job.tag_concepts(_lines(spark, data_dir), _vocab(spark, data_dir))


def tag_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line, repeats kept, with its reason and item concepts."""
    return tagged_lines(spark, data_dir).select("solicitud_item_id", "numero_ot", job.REASON_CONCEPT, job.ITEM_CONCEPT)


def purchase_catalog_result(spark: SparkSession, data_dir: str) -> job.PurchaseResult:
    return job.run_purchases(_lines(spark, data_dir), _vocab(spark, data_dir))


def purchase_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both catalogs of a run as (catalogo, id, descripcion), computed, not written."""
    result = purchase_catalog_result(spark, data_dir)
    return job.catalogs_long(result.reason_catalog, result.item_catalog)


def purchase_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the distinct pairs: texts before and after, discarded, catalog sizes."""
    return purchase_catalog_result(spark, data_dir).counts


def text_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column and distinct value (NULL once), the first rule that discards it, and its lines."""
    vocab = _vocab(spark, data_dir)
    lines = _lines(spark, data_dir)
    parts = []
    for column, terms in ((job.REASON_COL, vocab.reasons), (job.ITEM_COL, vocab.items)):
        values = lines.groupBy(F.col(column).alias("valor")).agg(F.count(F.lit(1)).alias("lineas"))
        normalized = tj.normalize_text(values, "valor", "_norm", rule_col="_rule")
        expanded = tj.expand_abbreviations(normalized, "_norm", vocab.abbreviations, "_exp")
        concept = tj.first_concept(expanded, "_exp", terms, "_concept")
        rule = F.coalesce(
            F.col("_rule"), F.when(F.col("_concept").isNull(), F.lit("sin_concepto")), F.lit("ok")
        )
        parts.append(concept.select(F.lit(column).alias("columna"), "valor", rule.alias("regla"), "lineas"))
    return parts[0].unionByName(parts[1])


def text_embedded_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment codes and work-order numbers mentioned in each line's texts, left to right."""
    lines = _lines(spark, data_dir)

    def prepared(col: str):
        return tx.remove_dates(tx.flatten_lines(F.lower(F.col(col))))

    def codes(col: str, pattern: str, remove_first: str | None = None):
        c = prepared(col)
        if remove_first is not None:
            c = F.regexp_replace(c, remove_first, "")
        return F.coalesce(tx.embedded_matches(c, pattern), F.array().cast("array<string>"))

    equipos = F.concat(codes(job.REASON_COL, tx.EQUIPMENT_RE), codes(job.ITEM_COL, tx.EQUIPMENT_RE))
    ordenes = F.concat(
        codes(job.REASON_COL, tx.ORDER_RE, tx.EQUIPMENT_RE), codes(job.ITEM_COL, tx.ORDER_RE, tx.EQUIPMENT_RE)
    )
    out = lines.select("solicitud_item_id", equipos.alias("equipos"), ordenes.alias("ordenes"))
    return out.where((F.size("equipos") > 0) | (F.size("ordenes") > 0))


def normalize_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct text repeatedly until it stops changing.

    One pass strips only one leading quantity, so some texts need several passes.
    Finished texts are set aside, and only those that still change go through the next
    pass. Each pass is written, which keeps the plan short.
    """
    from cleanstar.session import materialize

    state = _distinct_texts(_lines(spark, data_dir)).select("texto", F.col("texto").alias("fijo"), F.lit(0).alias("pasadas"))
    finished = []
    while True:
        step = materialize(tj.normalize_text(state, "fijo", "_next"))
        same = F.col("_next").eqNullSafe(F.col("fijo"))
        last = step.where(same | F.col("_next").isNull())
        finished.append(last.select("texto", F.col("_next").alias("fijo"), F.col("pasadas") + (~same).cast("int")))
        state = step.where(~same & F.col("_next").isNotNull())
        if state.isEmpty():
            break
        state = state.select("texto", F.col("_next").alias("fijo"), (F.col("pasadas") + 1).alias("pasadas"))
    return reduce(DataFrame.union, finished).toDF("texto", "fijo", "pasadas")


def abbreviation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines using each abbreviation as a token of their normalized texts; unused ones get 0.

    Each line's tokens are deduplicated, and with a small map only the tokens that
    are abbreviations are exploded, so the shuffle carries one row per use.
    """
    abbreviations = read_input(spark, data_dir, "abreviaturas")
    lookup = tj.abbreviation_map(abbreviations)
    lines = _lines(spark, data_dir).select(job.REASON_COL, job.ITEM_COL)
    lines = tj.normalize_text(lines, job.REASON_COL, "_m")
    lines = tj.normalize_text(lines, job.ITEM_COL, "_i")
    empty = F.array().cast("array<string>")
    toks = F.array_distinct(
        F.concat(F.coalesce(tx.tokens(F.col("_m")), empty), F.coalesce(tx.tokens(F.col("_i")), empty))
    )
    if lookup.is_inline:
        keys = sorted(lookup.inline)
        toks = F.filter(toks, lambda t: t.isin(keys))
    used = lines.select(F.explode(toks).alias("_tok"))
    counts = used.groupBy("_tok").agg(F.count(F.lit(1)).alias("_n"))
    out = abbreviations.join(counts, abbreviations["abreviatura"] == counts["_tok"], "left")
    return out.select("abreviatura", "expansion", F.coalesce("_n", F.lit(0)).cast("long").alias("lineas"))


def unmatched_item_texts_top(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The most frequent expanded item texts that match no item term."""
    vocab = _vocab(spark, data_dir)
    lines = _lines(spark, data_dir).select(job.ITEM_COL)
    lines = tj.normalize_text(lines, job.ITEM_COL, "_norm")
    lines = tj.expand_abbreviations(lines, "_norm", vocab.abbreviations, "expandido")
    lines = tj.first_concept(lines, "expandido", vocab.items, "_concept")
    unmatched = lines.where(F.col("expandido").isNotNull() & F.col("_concept").isNull())
    counts = unmatched.groupBy("expandido").agg(F.count(F.lit(1)).alias("lineas"))
    best = counts.orderBy(F.col("lineas").desc(), F.col("expandido").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("lineas").desc(), F.col("expandido").asc()))
    return best.select(rank.cast("int").alias("rango"), "expandido", "lineas")


def normalized_text_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct normalized texts with ids 1..n in code-point order."""
    values = _normalized_texts(spark, data_dir).select("normalizado").where(F.col("normalizado").isNotNull()).distinct()
    return consecutive_ids(values, [F.col("normalizado").asc()], "id").select("id", "normalizado")


def approx_distinct_normalized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct normalized texts, and the exact line count.

    One pass over the lines: each text column feeds a HyperLogLog sketch and the two
    sketches are merged, so memory stays fixed whatever the number of texts.
    """
    lines = _lines(spark, data_dir)
    lines = tj.normalize_text(lines, job.REASON_COL, "_m")
    lines = tj.normalize_text(lines, job.ITEM_COL, "_i")
    merged = F.hll_union(F.hll_sketch_agg("_m", HLL_LG_K), F.hll_sketch_agg("_i", HLL_LG_K))
    return lines.agg(
        F.count(F.lit(1)).alias("lineas"),
        F.hll_sketch_estimate(merged).cast("double").alias("distintos_aprox"),
    )


def purchase_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines delivered more than once, with their number of copies."""
    counts = _lines(spark, data_dir).groupBy("solicitud_item_id").agg(
        F.count(F.lit(1)).alias("copias"), F.any_value("numero_ot").alias("numero_ot")
    )
    return counts.where(F.col("copias") >= 2).select("solicitud_item_id", "numero_ot", "copias")


def purchase_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work-order number absent from the master: its lines and first and last request."""
    lines = _lines(spark, data_dir).where(F.col("numero_ot").isNotNull())
    orphans = rows.without_parent(lines, read_input(spark, data_dir, "orden_man"), "numero_ot", "otm_desc")
    return orphans.groupBy("numero_ot").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.min("fecha_solicitud").alias("primera"),
        F.max("fecha_solicitud").alias("ultima"),
    )


def concept_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and quantity per reason concept and per item concept."""
    tagged = tagged_lines(spark, data_dir)
    parts = []
    for kind, col in ((job.REASON_VOCABULARY, job.REASON_CONCEPT), (job.ITEM_VOCABULARY, job.ITEM_CONCEPT)):
        parts.append(
            tagged.where(F.col(col).isNotNull())
            .groupBy(F.lit(kind).alias("tipo"), F.col(col).alias("concepto"))
            .agg(F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("cantidad"))
        )
    return parts[0].unionByName(parts[1])


def concept_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct work orders per (reason concept, item concept) pair."""
    tagged = tagged_lines(spark, data_dir)
    both = tagged.where(F.col(job.REASON_CONCEPT).isNotNull() & F.col(job.ITEM_CONCEPT).isNotNull())
    return both.groupBy(job.REASON_CONCEPT, job.ITEM_CONCEPT).agg(
        F.count(F.lit(1)).alias("lineas"), F.count_distinct("numero_ot").alias("ordenes")
    )


def item_concept_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and quantity per month of request and item concept."""
    vocab = _vocab(spark, data_dir)
    lines = _lines(spark, data_dir).select("fecha_solicitud", job.ITEM_COL, "cantidad")
    tagged = tj.standardize_item(lines, job.ITEM_COL, "concepto", vocab.abbreviations, vocab.items)
    return (
        tagged.where(F.col("concepto").isNotNull())
        .groupBy(tx.month_start(F.col("fecha_solicitud")).alias("mes"), "concepto")
        .agg(F.count(F.lit(1)).alias("lineas"), F.sum("cantidad").alias("cantidad"))
    )


def work_order_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per master work order with lines: lines, distinct item concepts and total quantity."""
    tagged = tagged_lines(spark, data_dir).select("numero_ot", job.ITEM_CONCEPT, "cantidad")
    per_number = tagged.where(F.col("numero_ot").isNotNull()).groupBy("numero_ot").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count_distinct(job.ITEM_CONCEPT).alias("items"),
        F.sum("cantidad").alias("cantidad"),
    )
    master = read_input(spark, data_dir, "orden_man")
    out = rows.parent_lookup(per_number, master, "numero_ot", "otm_desc", "otm_id")
    return out.select("otm_id", F.col("numero_ot").alias("otm_desc"), "lineas", "items", "cantidad")
