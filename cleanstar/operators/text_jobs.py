"""Text-column jobs: normalization, abbreviation expansion and concept extraction.

Every job maps a DataFrame to a DataFrame and keeps all rows. Normalization is a chain
of narrow projections, one per stage, so no stage repeats the text expression of the
previous one and nothing shuffles. Abbreviation maps and vocabularies are data: when
they are small (a size that is checked, not assumed) they become literals inside the
projection; above that bound the same result is computed with joins on exploded
tokens, which scale with the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.functions import text as tx

# Largest abbreviation map or vocabulary inlined as a literal in a projection.
MAX_LITERAL_ENTRIES = 5000

# Names of the rules that discard a text, in the order they are applied.
RULE_NULL = "nulo"
RULE_EMPTY = "vacio"
RULE_CODE = "codigo"
RULE_NUMBER = "numero"
RULE_SHORT = "corto"


def _reject(df: DataFrame, col: str, cond: Column) -> DataFrame:
    return df.withColumn(col, tx.reject_if(F.col(col), cond))


def text_lower_strip(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Reject NULL and ''; lowercase and strip."""
    return df.withColumn(dst or src, tx.lower_strip(F.col(src)))


def text_reject_codes(df: DataFrame, col: str) -> DataFrame:
    """Reject bare part codes (six or more digits, optional letter)."""
    return _reject(df, col, tx.is_code(F.col(col)))


def text_flatten_lines(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.flatten_lines(F.col(col)))


def text_remove_dates(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.remove_dates(F.col(col)))


def text_remove_equipment_codes(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.remove_equipment_codes(F.col(col)))


def text_remove_order_numbers(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.remove_order_numbers(F.col(col)))


def text_strip_leading(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.strip_leading(F.col(col)))


def text_reject_numeric(df: DataFrame, col: str) -> DataFrame:
    return _reject(df, col, tx.is_numeric(F.col(col)))


def text_fold_accents(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.fold_accents(F.col(col)))


def text_squash_punctuation(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, tx.squash_punctuation(F.col(col)))


def text_reject_short(df: DataFrame, col: str) -> DataFrame:
    return _reject(df, col, tx.is_short(F.col(col)))


def normalize_text(df: DataFrame, src: str, dst: str | None = None, rule_col: str | None = None) -> DataFrame:
    """All normalization stages, in order, from ``src`` into ``dst``.

    The text is carried through every stage unchanged by rejections; each reject
    stage only records its rule, and the value is nulled once at the end. Every stage
    therefore references the previous text once, so when the optimizer inlines the
    stages (for instance to push a filter on ``dst`` down) the expression grows
    linearly, not exponentially. With ``rule_col`` the name of the first rule that
    discarded the text is kept (``nulo``, ``vacio``, ``codigo``, ``numero`` or
    ``corto``; NULL when it survived).
    """
    dst = dst or src
    rule = rule_col or f"_{dst}_rule"
    raw = F.col(src)
    df = df.withColumn(rule, F.when(raw.isNull(), F.lit(RULE_NULL)).when(raw == "", F.lit(RULE_EMPTY)))
    df = df.withColumn(dst, tx.lower_strip(raw))

    def reject(frame: DataFrame, cond: Column, name: str) -> DataFrame:
        return frame.withColumn(rule, F.coalesce(F.col(rule), F.when(cond, F.lit(name))))

    df = reject(df, tx.is_code(F.col(dst)), RULE_CODE)
    c = F.col(dst)
    df = df.withColumn(dst, tx.remove_order_numbers(tx.remove_equipment_codes(tx.remove_dates(tx.flatten_lines(c)))))
    df = df.withColumn(dst, tx.strip_leading(F.col(dst)))
    df = reject(df, tx.is_numeric(F.col(dst)), RULE_NUMBER)
    df = df.withColumn(dst, tx.squash_punctuation(tx.fold_accents(F.col(dst))))
    df = reject(df, tx.is_short(F.col(dst)), RULE_SHORT)
    # Filters on the result stay above a generator, so they don't repeat the whole chain.
    df = df.withColumn(dst, F.explode(F.array(F.when(F.col(rule).isNull(), F.col(dst)))))
    return df if rule_col is not None else df.drop(rule)


@dataclass(frozen=True)
class Lookup:
    """A term list or token map, held inline when small and as a DataFrame otherwise."""

    inline: dict[str, str] | None
    table: DataFrame | None

    @property
    def is_inline(self) -> bool:
        return self.inline is not None


def bounded_lookup(df: DataFrame, key: str, value: str, limit: int = MAX_LITERAL_ENTRIES) -> Lookup:
    """Collect ``key -> value`` only if the table has at most ``limit`` rows.

    At most ``limit + 1`` rows reach the driver; a larger table is kept distributed.
    """
    pairs = df.select(key, value).where(F.col(key).isNotNull()).distinct()
    rows = pairs.limit(limit + 1).collect()
    if len(rows) <= limit:
        return Lookup({r[0]: r[1] for r in rows}, None)
    return Lookup(None, pairs.toDF("_key", "_value"))


def vocabulary(terms: DataFrame, kind: str, limit: int = MAX_LITERAL_ENTRIES) -> Lookup:
    """The terms of one vocabulary (``tipo``) of a terms table."""
    return bounded_lookup(terms.where(F.col("tipo") == kind), "termino", "termino", limit)


def abbreviation_map(abbreviations: DataFrame, limit: int = MAX_LITERAL_ENTRIES) -> Lookup:
    return bounded_lookup(abbreviations, "abreviatura", "expansion", limit)


def expand_abbreviations(df: DataFrame, src: str, mapping: Lookup, dst: str | None = None) -> DataFrame:
    """Replace whole tokens found in the map, in one pass; the token count never changes."""
    dst = dst or src
    if mapping.is_inline:
        return df.withColumn(dst, tx.expand_tokens(F.col(src), mapping.inline))
    texts = df.select(F.col(src).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    toks = texts.select("_text", F.posexplode(tx.tokens(F.col("_text"))).alias("_pos", "_tok"))
    joined = toks.join(mapping.table, toks["_tok"] == mapping.table["_key"], "left")
    expanded = joined.groupBy("_text").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_value", "_tok").alias("_t")))),
                lambda s: s["_t"],
            ),
            " ",
        ).alias("_expanded")
    )
    out = df.join(expanded, df[src].eqNullSafe(expanded["_text"]), "left")
    return out.withColumn(dst, F.col("_expanded")).drop("_text", "_expanded")


def first_concept(df: DataFrame, src: str, terms: Lookup, dst: str) -> DataFrame:
    """The leftmost token that is a term; NULL if none or if that term is shorter than 3."""
    if terms.is_inline:
        return df.withColumn(dst, tx.first_term(F.col(src), terms.inline.keys()))
    texts = df.select(F.col(src).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    toks = texts.select("_text", F.posexplode(tx.tokens(F.col("_text"))).alias("_pos", "_tok"))
    hits = toks.join(terms.table.select("_key"), toks["_tok"] == F.col("_key"))
    first = hits.groupBy("_text").agg(F.min_by("_tok", "_pos").alias("_hit"))
    out = df.join(first, df[src].eqNullSafe(first["_text"]), "left")
    hit = F.col("_hit")
    return out.withColumn(dst, F.when(F.length(hit) >= tx.MIN_TERM_LENGTH, hit)).drop("_text", "_hit")


def standardize(df: DataFrame, src: str, dst: str, mapping: Lookup, terms: Lookup) -> DataFrame:
    """Normalize, expand abbreviations and keep the leftmost vocabulary term; NULL at any stage gives NULL."""
    tmp = f"_{dst}_text"
    df = normalize_text(df, src, tmp)
    df = expand_abbreviations(df, tmp, mapping)
    return first_concept(df, tmp, terms, dst).drop(tmp)


def standardize_reason(df: DataFrame, src: str, dst: str, mapping: Lookup, reason_terms: Lookup) -> DataFrame:
    """Reduce a purchase-reason text to one purchase-reason term."""
    return standardize(df, src, dst, mapping, reason_terms)


def standardize_item(df: DataFrame, src: str, dst: str, mapping: Lookup, item_terms: Lookup) -> DataFrame:
    """Reduce an item text to one item term."""
    return standardize(df, src, dst, mapping, item_terms)


def tag_concepts(df: DataFrame, specs: list[tuple[str, str, Lookup]], mapping: Lookup) -> DataFrame:
    """Add one concept column per ``(source, target, terms)`` spec, independently; keeps every row."""
    for src, dst, terms in specs:
        df = standardize(df, src, dst, mapping, terms)
    return df
