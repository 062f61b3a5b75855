"""Removal of boilerplate lines that appear on many sites.

Each line's sites are counted with HyperLogLog sketches, which merge by aggregation, so a
line that every document holds costs no more than another. Where the estimate lies within
the sketch's error of the limit, the sites are counted exactly. Lines that reach the limit
are then removed from every document, and the other lines stay as they are, in their order.

A short line of common words, such as "It.", turns up on many sites of a large input without
being boilerplate. So lines of up to SHORT_WORDS words must also occur more often than the
number of such lines and their words' share of the running text make likely.

Lines are compared by hash after trimming; lines without a character besides white space
are never boilerplate. Only built-in expressions are used. Null texts stay null, and a
null site counts as one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanstar.llm.phrase_index import SEPARATORS
from cleanstar.session import materialize

MIN_SITES = 10
# log2 of a sketch's registers; 11 gives a standard error of about 2 %.
SKETCH_BITS = 11
# Relative distance from the limit within which sites are counted exactly.
UNSURE = 0.1
# Longer lines don't repeat by chance.
SHORT_WORDS = 5
# How much likelier a word may be in a short line than in running text, by language and company.
WORD_LEEWAY = 10


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def line_key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    lines = docs.select(F.coalesce(F.xxhash64(site), F.lit(0)).alias("site"), F.explode(F.split("text", "\n")).alias("_line"))
    return lines.where(F.col("_line").rlike(r"\S")).select(line_key(F.col("_line")).alias("line"), "site")


def widespread_lines(docs: DataFrame, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, sites) for the lines found on at least ``min_sites`` sites.

    ``line`` is the line's hash, and ``sites`` an estimate, or exact near the limit.
    """
    lines = _lines(docs, site)
    # A line on many sites occurs at least as often; most lines occur once and need no sketch.
    often = materialize(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select("line"))
    repeated = materialize(lines.join(often, "line", "left_semi"))
    spread = repeated.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = materialize(spread)
    unsure = F.abs(F.col("sites") - min_sites) <= F.greatest(F.lit(1.0), F.lit(UNSURE * min_sites))
    near = repeated.join(spread.where(unsure).select("line"), "line", "left_semi").distinct()
    exact = near.groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return spread.where(~unsure).unionByName(exact).where(F.col("sites") >= min_sites)


def _first_words(line: Column) -> Column:
    """All words of a line of up to SHORT_WORDS words, and more than SHORT_WORDS parts of a longer one."""
    return F.array_remove(F.split(line, SEPARATORS, SHORT_WORDS + 3), "")


def chance_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(line) for the short lines of ``found`` (line) that occur no more often than by chance."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("_line"))
    found = lines.withColumn("line", line_key(F.col("_line"))).join(found.select("line"), "line")
    found = materialize(found.groupBy("line", F.lower(_trimmed(F.col("_line"))).alias("_line")).agg(F.count(F.lit(1)).alias("n")))
    short = materialize(found.select("line", "n", _first_words(F.col("_line")).alias("words")).where(F.size("words").between(1, SHORT_WORDS)))
    used = materialize(short.select(F.explode("words").alias("_used")).distinct())
    size = F.size(_first_words(F.col("_line")))
    sizes = materialize(lines.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("lines")))
    running = lines.where(size > SHORT_WORDS).select(F.explode(F.split(F.lower("_line"), SEPARATORS)).alias("_word"))
    counts = running.join(used, F.col("_word") == F.col("_used"), "left").groupBy(F.col("_used").alias("word"))
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("_in")))
    shares = counts.crossJoin(counts.agg(F.sum("_in").alias("total")))
    placed = short.select("line", "n", F.size("words").alias("size"), F.explode("words").alias("word")).join(shares, "word", "left")
    likely = F.product(F.coalesce(WORD_LEEWAY * F.col("_in") / F.col("total"), F.lit(0.0)))
    expected = placed.groupBy("line", "n", "size").agg(likely.alias("likely")).join(sizes, "size")
    return expected.where(F.col("n") <= F.col("lines") * F.col("likely")).select("line")


def remove_boilerplate(docs: DataFrame, site: str, min_sites: int = MIN_SITES) -> DataFrame:
    """(doc_id, text, n_removed): every text without its widespread lines, one row per row of ``docs``."""
    widespread = materialize(widespread_lines(docs, site, min_sites))
    common = materialize(widespread.join(chance_lines(docs, widespread), "line", "left_anti"))
    placed = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("_line")).withColumn("line", line_key(F.col("_line")))
    hit = placed.join(common, "line").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_common"))
    hit = materialize(hit).hint("merge")  # grows with the documents, so never broadcast
    joined = docs.select("doc_id", "text").join(hit, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_common", line_key(x)) | ~x.rlike(r"\S"))
    cleaned = F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("_common").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept))
    return joined.select("doc_id", cleaned.alias("text"), removed.cast("long").alias("n_removed"))
