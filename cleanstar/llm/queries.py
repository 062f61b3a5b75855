"""The corpus jobs over the tables of a data folder, each (spark, data folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanstar.llm import (
    html_text,
    language,
    line_spread,
    mixing,
    near_duplicates,
    phrase_index,
    quality,
    ranked_search,
    repeated_spans,
    token_records,
    toxicity,
    whitening,
)
from cleanstar.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_fold(folds: int) -> Column:
    """A document's fold from its id, for splitting off held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 2 of 4 is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(id_fold(4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.select("doc_id", (id_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document, read back from its binary record."""
    return token_records.encode_and_read(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, compression ratios and the verdict of every document."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_spread.remove_boilerplate(read_table(spark, data_dir, "documents"), "source")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words."""
    return phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by similarity of its word pairs, and which one stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words_per_shingle=2)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 0 of 5 is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language(docs.where(id_fold(5) != 0))
    found = language.identify_language(docs, model)
    return found.select("doc_id", (id_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one repeats in long runs, and a checksum of the others."""
    return repeated_spans.removed_words(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item by lexical score."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
