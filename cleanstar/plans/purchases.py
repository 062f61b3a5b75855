"""The purchase catalog job: purchase texts in, sorted reason and item catalogs out.

The extract is the distinct (reason, item) text pairs, so repeated texts are
normalized once; deduplication is a partial aggregation, which also absorbs texts
that repeat across a large share of the lines. Each text is normalized, its
abbreviations expanded and reduced to the leftmost term of its vocabulary. The
catalogs are the distinct terms in code-point order with ids 1..n; they are bounded
by the vocabularies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanstar.operators import dimensions, rows
from cleanstar.operators import text_jobs as tj

REASON_COL = "motivo_compra"
ITEM_COL = "item_material_o_servicio"
REASON_CONCEPT = "motivo_compra_limpio"
ITEM_CONCEPT = "item_limpio"

# Vocabulary names in the terms table.
REASON_VOCABULARY = "motivo"
ITEM_VOCABULARY = "item"

# Catalog names and description columns of the two target tables.
REASON_CATALOG = "motivo_compra"
ITEM_CATALOG = "item"
REASON_CATALOG_DESC = "motvo_compra_desc"
ITEM_CATALOG_DESC = "item_desc"


@dataclass(frozen=True)
class Vocabularies:
    """The abbreviation map and both vocabularies of one run."""

    abbreviations: tj.Lookup
    reasons: tj.Lookup
    items: tj.Lookup


def load_vocabularies(terms: DataFrame, abbreviations: DataFrame) -> Vocabularies:
    return Vocabularies(
        tj.abbreviation_map(abbreviations),
        tj.vocabulary(terms, REASON_VOCABULARY),
        tj.vocabulary(terms, ITEM_VOCABULARY),
    )


def vocabulary_bound(terms: tj.Lookup) -> int | None:
    """Catalog entries are vocabulary terms, so an inline vocabulary bounds the catalog size."""
    return len(terms.inline) if terms.is_inline else None


def purchase_extract(lines: DataFrame) -> DataFrame:
    """Distinct raw (reason, item) pairs with at least one present; '' counts as present."""
    return rows.any_present(lines.select(REASON_COL, ITEM_COL), [REASON_COL, ITEM_COL]).distinct()


def tag_concepts(df: DataFrame, vocab: Vocabularies) -> DataFrame:
    """Add both concept columns, computed independently; keeps every row."""
    return tj.tag_concepts(
        df,
        [(REASON_COL, REASON_CONCEPT, vocab.reasons), (ITEM_COL, ITEM_CONCEPT, vocab.items)],
        vocab.abbreviations,
    )


@dataclass
class PurchaseResult:
    tagged: DataFrame
    reason_catalog: DataFrame
    item_catalog: DataFrame
    counts: DataFrame


def catalogs_long(reason_catalog: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Both catalogs as (catalogo, id, descripcion) rows."""
    return reason_catalog.select(
        F.lit(REASON_CATALOG).alias("catalogo"), "id", F.col(REASON_CATALOG_DESC).alias("descripcion")
    ).unionByName(
        item_catalog.select(F.lit(ITEM_CATALOG).alias("catalogo"), "id", F.col(ITEM_CATALOG_DESC).alias("descripcion"))
    )


def cleaning_counts(tagged: DataFrame) -> DataFrame:
    """One row of counts over the distinct pairs, with both catalog sizes."""
    m, i = F.col(REASON_CONCEPT), F.col(ITEM_CONCEPT)
    out = tagged.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count(REASON_COL).alias("motivos_before"),
        F.count(m).alias("motivos_after"),
        F.count(ITEM_COL).alias("items_before"),
        F.count(i).alias("items_after"),
        F.count_distinct(m).alias("motivo_catalog_rows"),
        F.count_distinct(i).alias("item_catalog_rows"),
    )
    return out.select(
        "extracted",
        "motivos_before",
        "motivos_after",
        (F.col("motivos_before") - F.col("motivos_after")).alias("motivos_discarded"),
        "items_before",
        "items_after",
        (F.col("items_before") - F.col("items_after")).alias("items_discarded"),
        F.col("motivo_catalog_rows").cast("long"),
        F.col("item_catalog_rows").cast("long"),
    )


def concept_dictionary(values: DataFrame, col: str, concept: str, vocab: Vocabularies, terms: tj.Lookup) -> DataFrame:
    """Each distinct non-NULL text of ``col`` with its concept, standardized once per text."""
    texts = values.select(col).where(F.col(col).isNotNull()).distinct()
    return tj.standardize(texts, col, concept, vocab.abbreviations, terms)


def tag_pairs(pairs: DataFrame, vocab: Vocabularies) -> DataFrame:
    """Both concepts for distinct (reason, item) pairs, standardizing each distinct text once.

    A text usually appears in many pairs, so the text work runs on the per-column
    dictionaries and the concepts are attached with NULL-safe joins.
    """
    out = pairs
    for col, concept, terms in ((REASON_COL, REASON_CONCEPT, vocab.reasons), (ITEM_COL, ITEM_CONCEPT, vocab.items)):
        dictionary = concept_dictionary(pairs, col, concept, vocab, terms).withColumnRenamed(col, "_text")
        out = out.join(dictionary, out[col].eqNullSafe(dictionary["_text"]), "left").drop("_text")
    return out


def run_purchases(lines: DataFrame, vocab: Vocabularies) -> PurchaseResult:
    """Compute both catalogs and the counts; no target is written.

    The tagged distinct pairs feed all three results, so they are written once to the
    work folder. That also stops the catalogs' NULL filters from being pushed below
    the deduplication, which would standardize every line instead of every text.
    """
    from cleanstar.session import materialize

    tagged = materialize(tag_pairs(materialize(purchase_extract(lines)), vocab))
    reasons = dimensions.sorted_catalog(
        tagged, REASON_CONCEPT, "id", REASON_CATALOG_DESC, vocabulary_bound(vocab.reasons)
    )
    items = dimensions.sorted_catalog(tagged, ITEM_CONCEPT, "id", ITEM_CATALOG_DESC, vocabulary_bound(vocab.items))
    return PurchaseResult(tagged, reasons, items, cleaning_counts(tagged))
