"""A distributed positional inverted index, and exact phrase and proximity search in it.

The index has one posting (term, doc_id, position) per occurrence of a term that some
query uses. It is written once, without a shuffle, next to the texts' own partitions.
Searches start from the rarest terms of each query, as counted in the index: their lists
are shifted by the term's place in the phrase and intersected, which leaves few places
to confirm.

Only joins, aggregations and built-in expressions are used. Frequent terms are spread by
row, not gathered by term. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanstar.session import materialize

# Everything but ASCII letters and digits and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASE_WORDS = 10
# Fewest words of an item for whose sake a document is dropped.
LEAST_WORDS = 5
# Rarest terms of a phrase whose lists are intersected before the phrase is confirmed.
PROBES = 2


def raw_words(text: Column) -> Column:
    """Words as written; an empty string may stand before the first and after the last."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def fold_case(word: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.when(word == F.lower(word), word).otherwise(F.translate(word, UPPER, LOWER))


def once(column: Column) -> Column:
    """The column's value computed once per row, for use in many places; goes into ``select``."""
    return F.explode(F.array(column))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, position) of ``docs`` (doc_id, text) for the terms in ``terms`` (term).

    Positions start at 0. The terms are broadcast if the session's limit allows it.
    """
    wanted = materialize(terms.select(F.col("term").alias("_term")).where("_term != ''").distinct())
    words = docs.select("doc_id", F.posexplode(raw_words(F.col("text"))).alias("position", "_word"))
    words = words.select("doc_id", "position", fold_case(F.col("_word")).alias("term"))
    return materialize(words.join(wanted, F.col("term") == F.col("_term")).select("term", "doc_id", "position"))


def query_phrases(items: DataFrame) -> DataFrame:
    """(item_id, words) of ``items`` (item_id, text), without those that have no words."""
    words = F.transform(F.filter(raw_words(F.col("text")), lambda w: w != ""), fold_case)
    return items.select("item_id", words.alias("words")).where(F.size("words") > 0)


def _probes(phrases: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """(term, phrase, offset, needed): the rarest places of every run of ``length`` words."""
    counts = materialize(index.groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    places = phrases.select("phrase", F.size("words").alias("_size"), F.posexplode("words").alias("offset", "_word"))
    counted = places.join(counts, F.col("_word") == F.col("term"))  # a term that no text has rules its runs out
    # Each place belongs to the runs that start up to length - 1 words before it.
    first = F.greatest(F.lit(0), F.col("offset") - length + 1)
    last = F.greatest(F.lit(0), F.least(F.col("offset"), F.col("_size") - length))
    runs = counted.withColumn("_run", F.explode(F.sequence(first, last)))
    run = Window.partitionBy("phrase", "_run")
    width = F.least(F.lit(length), F.col("_size"))
    ranked = runs.withColumns(
        {"_rank": F.row_number().over(run.orderBy("n", "offset")), "_found": F.count(F.lit(1)).over(run), "_width": width}
    )
    chosen = ranked.where((F.col("_found") == F.col("_width")) & (F.col("_rank") <= PROBES))
    return chosen.select("term", "phrase", "offset", F.least("_width", F.lit(PROBES)).alias("needed")).distinct()


def phrase_places(index: DataFrame, phrases: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, phrase, shift): where a run of ``length`` words of a phrase may occur.

    ``shift`` is the text position of the phrase's first word and may be negative. No
    occurrence is missing; the words between the probed ones are not compared yet.
    """
    probes = materialize(_probes(phrases, index, length))
    hits = index.join(probes, "term").withColumn("shift", F.col("position") - F.col("offset"))
    aligned = hits.groupBy("doc_id", "phrase", "shift").agg(F.count(F.lit(1)).alias("n"), F.min("needed").alias("needed"))
    return aligned.where(F.col("n") >= F.col("needed")).select("doc_id", "phrase", "shift")


def _occurring_runs(words: Column, phrase: Column, shift: Column, length: int) -> Column:
    """Text positions at which a run of the phrase begins that the text repeats word for word."""
    width = F.least(F.lit(length), F.size(phrase))
    first = F.greatest(F.lit(0), -shift)
    last = F.least(F.size(phrase), F.size(words) - shift) - width
    starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    same = lambda s: F.slice(words, shift + s + 1, width) == F.slice(phrase, s + 1, width)
    return F.transform(F.filter(starts, same), lambda s: F.struct((shift + s).alias("at"), width.alias("width")))


def match_phrases(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """Exact occurrences of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    An item is found where any run of ``length`` consecutive words of it occurs, or all
    its words if it has fewer. Returns, per row of ``docs``: doc_id, n_words, n_hit (words
    inside an occurrence) and items (ids found, sorted as strings, nulls left out). Items
    with equal words are searched once; rows that share a doc_id are judged by their own text.
    """
    named = query_phrases(items)
    same = named.groupBy("words").agg(F.collect_set("item_id").alias("ids"))
    phrases = materialize(same.withColumn("phrase", F.xxhash64("words")))
    terms = phrases.select(F.explode("words").alias("term"))
    places = phrase_places(build_index(docs, terms), phrases.select("phrase", "words"), length)
    candidates = places.join(phrases, "phrase").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("words", "shift", "ids")).alias("_places")
    )
    # The candidates grow with the documents, so they are merged, never broadcast.
    candidates = materialize(candidates).hint("merge")
    texts = docs.select("doc_id", "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    split = texts.select("doc_id", "_places", once(raw_words(F.col("text"))).alias("_raw"))
    edges = (F.element_at("_raw", 1) == "").cast("int") + ((F.size("_raw") > 1) & (F.element_at("_raw", -1) == "")).cast("int")
    n_words = (F.size("_raw") - edges).cast("long")
    folded = F.when(F.col("_places").isNotNull(), F.transform("_raw", fold_case))
    ready = split.select("doc_id", "_places", n_words.alias("n_words"), once(folded).alias("_words"))
    confirm = lambda p: F.struct(_occurring_runs(F.col("_words"), p["words"], p["shift"], length).alias("runs"), p["ids"].alias("ids"))
    found = F.filter(F.transform("_places", confirm), lambda p: F.size(p["runs"]) > 0)
    done = ready.select("doc_id", "n_words", once(found).alias("_found"))
    covered = F.transform(F.flatten(F.col("_found.runs")), lambda r: F.sequence(r["at"], r["at"] + r["width"] - 1))
    ids = F.array_sort(F.array_distinct(F.transform(F.flatten(F.col("_found.ids")), lambda i: i.cast("string"))))
    return done.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(F.array_distinct(F.flatten(covered))), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
    )


def match_near(index: DataFrame, queries: DataFrame, span: int) -> DataFrame:
    """(query_id, doc_id, position): places where all terms of a query stand within ``span`` words.

    ``queries`` has (query_id, term) rows. ``position`` is that of the query's rarest term,
    and the other terms lie less than ``span`` words before or after it, in any order.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    terms = queries.select("query_id", "term").dropna().distinct().join(counts, "term", "left")
    order = Window.partitionBy("query_id").orderBy(F.coalesce("n", F.lit(0)), "term")
    ranked = materialize(
        terms.withColumns({"_rank": F.row_number().over(order), "_terms": F.count(F.lit(1)).over(Window.partitionBy("query_id"))})
    )
    rare = index.join(ranked.where("_rank = 1"), "term").select("query_id", "doc_id", "position", "_terms")
    others = index.join(ranked.where("_rank > 1"), "term").select(
        F.col("query_id").alias("_query"), F.col("doc_id").alias("_doc"), F.col("position").alias("_at"), "term"
    )
    # Ranges of span words: a near place lies in the same range or in one beside it.
    left = rare.withColumn("_range", F.explode(F.array(*[F.floor(F.col("position") / span) + d for d in (-1, 0, 1)])))
    same = (
        (F.col("query_id") == F.col("_query"))
        & (F.col("doc_id") == F.col("_doc"))
        & (F.col("_range") == F.floor(F.col("_at") / span))
        & (F.abs(F.col("position") - F.col("_at")) < span)
    )
    near = left.join(others, same, "left").groupBy("query_id", "doc_id", "position", "_terms")
    return near.agg(F.countDistinct("term").alias("_n")).where("_n = _terms - 1").select("query_id", "doc_id", "position")


def contamination(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated), one row per row of ``docs``."""
    found = match_phrases(docs, items, length)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, length: int = PHRASE_WORDS, least: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that repeat no item of ``least`` words or more.

    Shorter items, such as "yes", occur in ordinary texts and don't show that one repeats the benchmark.
    """
    telling = query_phrases(items).where(F.size("words") >= least).select("item_id", F.array_join("words", " ").alias("text"))
    found = match_phrases(docs, telling, length).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id")).distinct().hint("merge")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_hit_id"]), "left_anti")
