"""From raw documents to token files: one pass of a corpus preparation.

``run(spark, data_dir)`` takes the documents of a data folder through STAGES in order. Each
stage gets all rows that the one before it kept, written as Parquet and read again, so a lost
executor never reaches back further than one stage. All stages but the last return the
columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanstar.llm import mixing, near_duplicates, phrase_index, quality, queries, token_records
from cleanstar.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and compression bands."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return phrase_index.drop_contaminated(docs, queries.read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return mixing.repeat_to_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records of every document, with counts and checksums read back from the files."""
    return token_records.encode_and_read(docs, queries.tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``data_dir``."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
