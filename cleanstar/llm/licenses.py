"""Licence scan of source trees: similarity to templates, then inheritance from directories.

Passages of a file are compared with licence templates by the cosine of sparse TF-IDF
word vectors. The templates are full licence texts, standard headers, short notices, SPDX
lines and names. A file's passages are its lines, and runs of words: where the first words
of a template occur, as many words as it has. Line breaks and comment marks don't matter to a
run, so wrapped headers and notices inside longer lines count in full. The whole file is a
passage if it is short or has enough words of a full licence text.

A passage can only reach the least cosine if it has one of a template's heaviest words. That is
tested for each template, so ordinary texts give no passages. Equal passages are weighed
once, however many files have them. A short template also needs its numbers in the
passage, which tells versions apart. The best template of all passages is the file's own
licence; one that names only a family (GPL without a version) counts if there is no other.
A file without one takes the licence of the nearest directory above it, or its own, that has
a licence file.

Only joins, aggregations and built-in expressions are used. Null texts have no licence of
their own, and null paths inherit none. Ties go to the longest template, then to the first
licence by name. Rows that share a path get the same licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.llm.phrase_index import SEPARATORS, fold_case, once, raw_words
from cleanstar.session import materialize

# Usual short notices by licence.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Licensed under CC0 1.0",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "ISC": "Licensed under the ISC License",
    "LGPL-2.0": "Licensed under the GNU Library General Public License, version 2",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Licensed under the MIT License",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
}
# Names of licence families; they don't say which version or variant applies.
FAMILIES = {
    "AGPL": ["GNU Affero General Public License"],
    "BSD": [
        "BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "GPL": ["GNU General Public License"],
    "LGPL": ["GNU Lesser General Public License"],
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_CC = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
# Headers and first lines of licence texts.
HEADERS = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
}
MIN_COSINE = 0.7
# Numbers in templates of up to this many words are versions; full texts have others too.
NOTICE_WORDS = 100
# Templates with fewer words are names, unless they say that something is licensed.
NAME_WORDS = 9
# First words of short notices, besides those of the templates.
OPENINGS = ("released under", "distributed under", "available under")
# Whole files of up to this many words are compared with short templates.
SHORT_FILE_WORDS = 2 * NOTICE_WORDS
# Names of files that license their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _usual_templates() -> list[tuple[str, str]]:
    found = [(license, text) for license, texts in [*HEADERS.items(), *FAMILIES.items()] for text in texts]
    for license, notice in NOTICES.items():
        name = re.sub("^Licensed under (the )?", "", notice)
        found += [(license, notice), (license, name), (license, f"SPDX-License-Identifier: {license}")]
        if license.startswith("CC-"):
            terms = "-".join(_CC[part] for part in license.split("-")[1:-1])
            found += [(license, f"{terms} 4.0 International"), (license, f"Creative Commons {terms} 4.0 International")]
    found += [(license, _GNU_HEADER.format(name=name, version=version)) for license, (name, version) in _GNU.items()]
    texts = resources.files("cleanstar.llm").joinpath("license_texts").iterdir()
    return found + [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in texts]


def notice_templates(spark: SparkSession, notices: dict[str, str] | None = None) -> DataFrame:
    """(license, text) templates: the usual ones, or only ``notices``."""
    return spark.createDataFrame(sorted(notices.items() if notices else _usual_templates()), "license string, text string")


def _term_counts(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    words = rows.select(*keys, F.explode(raw_words(F.col(text))).alias("_word")).where("_word != ''")
    return words.groupBy(*keys, fold_case(F.col("_word")).alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def template_vectors(templates: DataFrame, files: DataFrame, min_cosine: float) -> DataFrame:
    """(license, template, term, idf, unit, needed): unit-length vectors of (license, text) templates.

    A term weighs by how rare it is in ``files`` and the templates. A text that has none of
    a template's ``needed`` terms, the rarest ones, stays below ``min_cosine``.
    """
    named = templates.select("license", F.xxhash64("text").alias("template"), "text")
    counts = materialize(_term_counts(named, ["license", "template"], "text"))
    words = files.select(F.explode(raw_words(F.col("text"))).alias("_word"))
    used = counts.groupBy("term").agg(F.sum("tf").alias("_own"))
    found = words.join(used, fold_case(F.col("_word")) == F.col("term")).groupBy("term").agg(F.count(F.lit(1)).alias("_in"))
    rarity = _rarity(files.count(), F.coalesce("_in", F.lit(0)) + F.col("_own"))
    weighed = counts.join(used, "term").join(found, "term", "left").withColumn("idf", rarity)
    own = Window.partitionBy("license", "template")
    weight = F.col("tf") * F.col("idf")
    units = weighed.select("license", "template", "term", "idf", weight.alias("_w"), F.sum(weight * weight).over(own).alias("_square"))
    units = units.select("license", "template", "term", "idf", (F.col("_w") / F.sqrt("_square")).alias("unit"))
    # The square length of this term and all lighter ones; the terms after it can't do without it.
    rest = F.sum(F.col("unit") * F.col("unit")).over(own.orderBy("unit", F.desc("term")))
    return materialize(units.withColumn("needed", rest >= min_cosine * min_cosine - 1e-9))


def _rarity(files: int, occurrences: Column) -> Column:
    return F.log(1 + (F.lit(files) + 1) / (occurrences + 1))


@dataclass(frozen=True)
class Clues:
    """What a text must have to be like one of the templates.

    ``keys`` has words of the short templates, one of which is needed. ``openings`` has, for
    runs, (first words, their number, words to take, the template's keys). ``full`` has
    (words, how many of them are needed) for each full text.
    """

    keys: list[str]
    openings: list[tuple[str, int, int, tuple[str, ...]]]
    full: list[tuple[list[str], int]]


def _clues(templates: list[tuple[str, list[Row]]], min_cosine: float) -> Clues:
    """The clues of (text, vector) templates."""
    keys, openings, full = set(), set(), []
    for text, vector in templates:
        words = [w for w in re.split(SEPARATORS, text.lower()) if w]
        own = tuple(sorted(r["term"] for r in vector if r["needed"]))
        if len(words) <= NOTICE_WORDS:
            keys.update(own)
        else:
            full.append(_enough_words(vector, min_cosine))
        # A name is a licence only as a line of its own; elsewhere it may be a mere mention.
        if len(words) < NAME_WORDS and words[:1] not in (["licensed"], ["spdx"]):
            continue
        first = max(2, min(5, len(words) // 10))
        openings.add((" ".join(words[:first]), first, len(words), own))
        if words[:2] == ["licensed", "under"]:
            openings |= {(opening, 2, len(words), own) for opening in OPENINGS}
    return Clues(sorted(keys), sorted(openings), full)


def _enough_words(vector: list[Row], min_cosine: float) -> tuple[list[str], int]:
    """The heaviest terms of a unit vector, and how many of them any text at ``min_cosine`` has.

    The terms that a text shares with the vector have at least the square of the cosine of its mass.
    """
    wanted = min_cosine * min_cosine - 1e-9
    heavy, mass = [], 0.0
    for row in sorted(vector, key=lambda r: -r["unit"]):
        if mass >= 1 - wanted / 2:
            break
        heavy.append(row)
        mass += row["unit"] ** 2
    needed, covered = 0, 1 - mass
    while covered < wanted and needed < len(heavy):
        covered += heavy[needed]["unit"] ** 2
        needed += 1
    return [r["term"] for r in heavy], needed


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _runs(words: Column, clues: Clues) -> Column:
    """The runs of ``words`` that begin like a template, as long as it is, and have one of its keys."""
    known = F.array(
        *[F.struct(F.lit(o).alias("first"), F.lit(k).alias("k"), F.lit(n).alias("n"), _strings(keys).alias("keys")) for o, k, n, keys in clues.openings]
    )
    begins = sorted({o.split()[0] for o, *_ in clues.openings})
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))), lambda i: F.get(words, i - 1).isin(begins))
    run = lambda i, o: F.slice(words, i, o["n"])
    alike = lambda i: F.filter(
        known, lambda o: (F.array_join(F.slice(words, i, o["k"]), " ") == o["first"]) & F.arrays_overlap(run(i, o), o["keys"])
    )
    return F.flatten(F.transform(places, lambda i: F.transform(alike(i), lambda o: F.array_join(run(i, o), " "))))


def _passages(files: DataFrame, clues: Clues) -> DataFrame:
    """(path, passage, text) of the passages that may be like a template."""
    split = files.where(F.col("path").isNotNull()).select("path", "text", once(F.split(F.lower("text"), SEPARATORS)).alias("words"))
    keyed = F.arrays_overlap("words", _strings(clues.keys))
    distinct = F.array_distinct("words")
    shared = lambda terms: F.size(F.array_intersect(distinct, _strings(terms)))
    full = reduce(or_, [shared(terms) >= n for terms, n in clues.full], F.lit(False))
    # Few texts have as many words of all full texts together, so most are tested once.
    least = min((n for _, n in clues.full), default=0)
    full = F.when(shared(sorted({t for terms, _ in clues.full for t in terms})) >= least, full).otherwise(False)
    marked = split.select("path", "text", "words", once(F.struct(keyed.alias("keyed"), full.alias("full"))).alias("m"))
    marked = marked.where("m.keyed or m.full")
    whole = F.when(F.col("m.full") | (F.size("words") <= SHORT_FILE_WORDS), F.array("text")).otherwise(_strings([]))
    lines = F.filter(F.split("text", "\n"), lambda x: F.arrays_overlap(F.split(F.lower(x), SEPARATORS), _strings(clues.keys)))
    words = F.filter("words", lambda w: w != "")
    parts = marked.select("path", "text", once(words).alias("words"), whole.alias("whole"), F.when(F.col("m.keyed"), lines).otherwise(_strings([])).alias("lines"))
    passages = parts.select("path", F.explode(F.array_distinct(F.concat("whole", "lines", _runs(F.col("words"), clues)))).alias("text"))
    return materialize(passages.select("path", F.xxhash64("text").alias("passage"), "text"))


def own_licenses(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine) for each path of ``files`` (path, text) with a passage like a template.

    Words that no template has count as if no file had them either.
    """
    vectors = template_vectors(templates, files, min_cosine)
    # The templates are few, so their words fit the plan.
    terms = defaultdict(list)
    for row in vectors.select("template", "term", "unit", "needed").distinct().collect():
        terms[row["template"]].append(row)
    named = templates.select(F.xxhash64("text").alias("template"), "text").distinct().collect()
    passages = _passages(files, _clues([(row["text"], terms[row["template"]]) for row in named], min_cosine))
    counts = _term_counts(passages.dropDuplicates(["passage"]), ["passage"], "text")
    known = vectors.select("term", "idf").distinct()
    weighed = counts.join(known, "term", "left")
    weighed = materialize(weighed.withColumn("w", F.col("tf") * F.coalesce("idf", _rarity(files.count(), F.lit(0)))))
    length = weighed.groupBy("passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    number = F.col("term").rlike("^[0-9]+$").cast("int")
    sizes = templates.select(F.xxhash64("text").alias("template"), F.size(F.split("text", SEPARATORS)).alias("size")).distinct()
    numbers = vectors.groupBy("template").agg(F.sum(number).alias("numbers")).join(sizes, "template")
    products = weighed.join(vectors.select("license", "template", "term", "unit"), "term").groupBy("passage", "license", "template")
    products = products.agg(F.sum(F.col("w") * F.col("unit")).alias("product"), F.sum(number).alias("same"))
    cosines = products.join(length, "passage").withColumn("cosine", F.round(F.col("product") / F.col("length"), 6))
    alike = cosines.where(F.col("cosine") >= min_cosine).join(numbers, "template")
    alike = alike.where((F.col("same") == F.col("numbers")) | (F.col("size") > NOTICE_WORDS))
    order = F.struct(F.col("license").isin(*FAMILIES).alias("family"), (-F.col("cosine")).alias("c"), (-F.col("size")).alias("s"), "license")
    found = materialize(alike.groupBy("passage").agg(F.min(order).alias("best")))
    best = passages.select("path", "passage").join(found, "passage").groupBy("path").agg(F.min("best").alias("best"))
    return best.select("path", F.col("best.license").alias("license"), (-F.col("best.c")).alias("cosine"))


def directory_of(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(path, license, cosine, inherited_from), one row per row of ``files`` (path, text).

    ``inherited_from`` is the directory whose licence file applies; null if the file has a
    licence of its own or none at all.
    """
    own = materialize(own_licenses(files, templates, min_cosine))
    licensing = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
    licensed = licensing.groupBy(directory_of(F.col("path")).alias("above")).agg(F.min("license").alias("_license"))
    folders = files.select(directory_of(F.col("path")).alias("folder")).where("folder is not null").distinct()
    # Every folder meets itself and each folder above it; the longest licensed one wins.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    reached = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
    nearest = reached.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "above", "_license")).alias("near"))
    named = files.select("path", directory_of(F.col("path")).alias("_folder"))
    named = named.join(own.withColumnRenamed("path", "_path"), F.col("path") == F.col("_path"), "left")
    named = named.join(materialize(nearest), F.col("_folder") == F.col("folder"), "left")
    from_above = F.when(F.col("license").isNull(), F.col("near.above"))
    return named.select("path", F.coalesce("license", "near._license").alias("license"), "cosine", from_above.alias("inherited_from"))
