"""The corpus operators on small made-up texts, against plain computations of the same results."""

from __future__ import annotations

import base64
import os
import pathlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cleanstar.llm import html_text, language, licenses, line_spread, mixing, near_duplicates, phrase_index, quality, token_records, toxicity

DOC = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba co du fe gi lo mu na pe ri".split() for b in "l n r s t ra mo ki".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, odd and empty rows, and one very long text."""
    rng = random.Random(3)
    base = [prose(rng, rng.randint(30, 90)) for _ in range(25)]
    near = [" ".join(w if rng.random() > r else "zz" for w in t.split()) for t in base[:12] for r in (0.01, 0.04, 0.07)]
    odd = [None, "", " \n\t", "one", "One", "two words", "TWO words", "é ü ñ", "a\nb\na\n\na", "x " * 400, base[0], base[0]]
    return base + near + odd + [prose(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(made_up_texts())]
    # Columns named like results must not get in the way.
    return spark.createDataFrame(rows, DOC).withColumns({"kept": F.lit("own"), "size": F.lit(-1), "words": F.lit("own")})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_match_plain_counts(docs):
    got = by_id(quality.score_quality(docs))
    for i, t in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        twice = {r for r in set(runs) if runs.count(r) > 1} if len(runs) < 1000 else set()
        hit = {p for k, r in enumerate(runs) if r in twice for p in range(k, k + 8)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(hit))
    lines = next(i for i, t in enumerate(made_up_texts()) if t == "a\nb\na\n\na")
    assert got[lines]["n_dup_lines"] == 2


def test_compression_rejects_repeats_and_noise_only(spark):
    rng = random.Random(1)
    noise = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(4000))
    good = prose(rng, 500)
    texts = [good, " ".join(noise[i : i + 9] for i in range(0, 4000, 9)), "tick tock " * 900]
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOC)
    assert [r["text"] for r in quality.keep_good(df).collect()] == [good]
    assert quality.keep_good(df).columns == df.columns


def test_junk_at_the_end_is_judged(spark):
    rng = random.Random(2)
    # Made-up encoded bytes after, or before, as much prose.
    junk = " ".join(base64.b64encode(rng.randbytes(45)).decode() for _ in range(66))
    good = prose(rng, 1500)[:4100]
    df = spark.createDataFrame([(0, good + " " + junk[:3900]), (1, junk + " " + good), (2, good + " " + prose(rng, 500))], "doc_id long, text string")
    got = by_id(quality.score_quality(df))
    assert [got[i]["odd_chunks"] > quality.MAX_ODD_CHUNKS for i in range(3)] == [True, True, False]


def test_toxicity_learns_words_and_handles_odd_rows(spark, docs, empty):
    rng = random.Random(5)
    # Invented training texts; "grubful" stands for an insult.
    rows = [(i, prose(rng, 40) + (" grubful" if i % 4 == 0 else ""), None, None, 0) for i in range(400)]
    df = spark.createDataFrame(rows, DOC)
    labels = df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(df.where("doc_id < 300"), labels)
    held = by_id(toxicity.score_toxicity(df.where("doc_id >= 300"), model))
    assert all(r["predicted"] == (i % 4 == 0) for i, r in held.items())
    assert all(0 <= r["score"] <= 1 for r in by_id(toxicity.score_toxicity(docs, model)).values())
    untrained = toxicity.train_toxicity(empty, labels.limit(0))
    assert {r["score"] for r in by_id(toxicity.score_toxicity(docs, untrained)).values()} == {0.0}


def test_language_learns_and_rejects_texts_without_letters(spark, empty):
    rng = random.Random(9)
    # Two invented languages with different endings.
    make = lambda end: " ".join(rng.choice(WORDS) + end for _ in range(40))
    df = spark.createDataFrame([(i, make(("osh", "ulk")[i % 2]), ("aa", "bb")[i % 2], None, 0) for i in range(200)], DOC)
    model = language.train_language(df.where("doc_id < 150"))
    odd = spark.createDataFrame([(200, None, "aa", None, 0), (201, "12 !?", None, None, 0), (202, "", None, None, 0)], DOC)
    got = by_id(language.identify_language(df.union(odd), model))
    assert all(got[i]["lang_pred"] == ("aa", "bb")[i % 2] for i in range(150, 200))
    assert {got[i]["lang_pred"] for i in (200, 201, 202)} == {"und"}
    assert by_id(language.identify_language(df, language.train_language(empty)))[0]["lang_pred"] == "und"


PAGE = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="ad">Buy, buy, buy</div>
<div class=content><h1>Fish &amp; ponds</h1><p>Ponds hold fish,  frogs,
and reeds<br>all year.<p>Short.<script>var t="</p>"</script><ul><li>one<li>two</ul></div>
<div id="comments"><p>First comment, long enough to score, and with many, many commas.</p></div><footer>&copy;</footer>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (PAGE, "Fish & ponds\nPonds hold fish, frogs, and reeds all year.\nShort.\none\ntwo"),
        ("", ""),
        ("<nav><a>only links</a></nav>", ""),
        ("plain words", "plain words"),
        ("<article><p>cut &amp", "cut &"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "Ponds hold fish, frogs, and reeds, all year round, and herons come to look for them, too."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<main>{''.join(f'<section><div><p>{i} {LONG}</div></section>' for i in range(3))}</main>", [f"{i} {LONG}" for i in range(3)]),
        (f"<article><section>{f'<p>{LONG}' * 9}</section><section><p>Short.</section></article>", [LONG] * 9 + ["Short."]),
        (f"<article><header><h1>Ponds</h1></header><div><p>{LONG}</div><p>End.</article>", ["Ponds", LONG, "End."]),
        (f"<body><div><a>Home</a></div><div><div><p>{LONG}</div></div><div><div><p>{LONG}</div></div></body>", [LONG, LONG]),
        (f"<body><div><p>{LONG}</div><p>End.</body>", [LONG, "End."]),
    ],
)
def test_main_text_keeps_all_sections(html, text):
    assert html_text.main_text(html).split("\n") == text


LINKS = "<ul><li><a href=x>Tides</a><li><a href=y>Harbour news</a></ul>"


@pytest.mark.parametrize("name", ["site no-sidebar", "has-sidebar", "page with-banner", "social-science", "layout_no-comments", "widget"])
def test_wrappers_named_for_other_content_keep_their_article(name):
    page = f"<body><div class='{name}'><h1>Ponds</h1>{f'<p>{LONG}' * 3}<div class=sidebar><p>{LONG}</div></div></body>"
    assert html_text.main_text(page).split("\n") == ["Ponds", LONG, LONG, LONG]


@pytest.mark.parametrize("name", ["sidebar", "comments", "replies", "reply-list"])
def test_other_content_goes_even_if_it_is_longer(name):
    other = "".join(f"<article><p>{i} {LONG}</article>" for i in range(9)) if name != "sidebar" else f"<p>{LONG}"
    page = f"<body><div><h1>Ponds</h1>{f'<p>{LONG}' * 2}</div><section class='{name}'>{other}</section></body>"
    assert html_text.main_text(page).split("\n") == ["Ponds", LONG, LONG]


def test_lists_of_links_in_the_main_part_go():
    page = f"<main>{LINKS}<div><h1>Ponds</h1><p>{LONG}<h2>Fish</h2><p>{LONG} <a>More</a></div><h2>More stories</h2>{LINKS}</main>"
    assert html_text.main_text(page).split("\n") == ["Ponds", LONG, "Fish", f"{LONG} More"]
    assert html_text.main_text(f"<main>{LINKS}<p>{LONG}<p>{LONG}<h2>More stories</h2>{LINKS}</main>").split("\n") == [LONG, LONG]


def test_pages_without_html(spark):
    df = spark.createDataFrame([(1, "u", None), (2, None, "<p>x</p>")], "page_id long, url string, html string")
    assert [tuple(r) for r in html_text.extract_pages(df).orderBy("page_id").collect()] == [(1, "u", "", 0), (2, None, "x", 1)]


def test_budget_fit_is_exact_for_small_budgets():
    rng = np.random.default_rng(2)
    for _ in range(200):
        lengths = np.unique(rng.integers(2, 30, 5))
        counts = rng.integers(1, 6, len(lengths))
        total = int(lengths @ counts)
        budget = int(rng.integers(0, min(total, mixing.FITTED_DOCS * total // counts.sum()) + 1))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all()
        sums = {0}
        for n, most in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * n for s in sums for k in range(most + 1)}
        assert lengths @ taken == max(s for s in sums if s <= budget)


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_short_and_long_documents_are_mixed_alike(share):
    sizes = np.random.default_rng(8).lognormal(5.5, 1.1, 3000).astype(int).clip(1, 20_000)
    lengths, counts = np.unique(sizes, return_counts=True)
    budget = int(share * sizes.sum())
    taken = mixing.fit_budget(lengths, counts, budget)
    assert 0 <= budget - lengths @ taken <= 5
    for half in (lengths <= np.median(sizes), lengths > np.median(sizes)):
        assert abs(taken[half].sum() / counts[half].sum() - share) < 0.05


def test_targets_match_a_plain_calculation(spark):
    """A made-up small source reaches three times its size, and the others share the rest by weight."""
    sizes = [("a", 100), ("b", 900), ("c", 4000), ("d", 50), (None, 1000)]
    table = spark.createDataFrame(sizes, "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(mixing.cycled_weights(table)).collect()}
    weights, limits = dict(zip("abcd", (1, 2, 3, 1))) | {None: 2}, {s: 3.0 * n for s, n in sizes}
    full: set = set()
    while True:
        left = sum(n for _, n in sizes) - sum(limits[s] for s in full)
        want = {s: left * w / sum(weights[x] for x in weights if x not in full) for s, w in weights.items() if s not in full}
        if not (over := {s for s, t in want.items() if t > limits[s]}):
            break
        full |= over
    want |= {s: limits[s] for s in full}
    assert full and got == pytest.approx(want)


def test_mix_reaches_targets_with_hot_lengths(spark, docs, empty):
    sized = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "if(id % 3 = 0, 10L, 7L) as size")
    targets = spark.createDataFrame([("a", 4321.0), ("b", 30000.0)], "source string, target double")
    runs = [by_id(mixing.mix_sources(sized, targets, cell_rows=50)) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 3000
    taken = {s: sum(r["repeats"] * r["size"] for r in runs[0].values() if r["source"] == s) for s in "ab"}
    assert taken["a"] == 4320 and 0 <= 30000 - taken["b"] < 7
    mixed = mixing.mixed_sizes(docs).collect()
    assert len(mixed) == len(made_up_texts()) and all(r["taken"] <= 3 * r["size"] for r in mixed)
    assert mixing.repeat_to_mix(docs).columns == docs.columns
    assert mixing.mixed_sizes(empty).count() == 0


def test_token_records_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, start = Tokenizer.from_file(path), 0
    got = {by_word: by_id(token_records.encode_and_read(docs, path, by_word)) for by_word in (True, False)}
    assert got[True] == got[False]
    for i, t in enumerate(made_up_texts()):
        ids = np.array(model.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(got[True][i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_records.encode_and_read(empty, path).count() == 0
    record = bytearray(token_records.frame(b"abcd"))
    assert token_records.unframe(bytes(record)) == (b"abcd", 20)
    record[13] ^= 1  # made-up damage
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def all_pairs_components(texts: list[str | None], n: int) -> dict:
    """{id: (set size, smallest linked id, kept)} by comparing every pair."""
    sets = [shingles(t, n) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def found_components(docs) -> dict:
    got = by_id(near_duplicates.near_duplicate_groups(docs, words_per_shingle=2))
    return {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()}


def test_near_duplicates_match_all_pairs(docs, empty):
    assert found_components(docs) == all_pairs_components(made_up_texts(), 2)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_group_of_several_kinds_of_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    monkeypatch.setattr(near_duplicates, "GUIDES", 2)
    rng = random.Random(5)
    common, tails = prose(rng, 90), [prose(rng, 40) for _ in range(4)]
    # Made-up copies of four texts that share a long passage, each with a few changed words.
    texts = [f"{common} {tails[i % 7 % 4]}".split() for i in range(90)]
    texts = [" ".join(w if rng.random() > 0.03 else rng.choice(WORDS) for w in t) for t in texts]
    expected = all_pairs_components(texts, 2)
    assert len({c for _, c, _ in expected.values()}) > 4
    assert found_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == expected


def test_meetings_do_not_grow_with_the_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 50)
    for n in (1_000, 10_000):
        group = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(0).alias("component"), F.lit(9).alias("n_shingles"))
        placed = near_duplicates.first_meetings(group)
        met = placed.agg(F.sum(F.size("meetings")), F.count_if(F.size("meetings") > 1)).first()
        assert met[1] == near_duplicates.GUIDES
        assert met[0] <= n * (1 + near_duplicates.GUIDES / 50)


def test_one_of_each_group_of_copies_stays(spark, empty):
    rng = random.Random(8)
    text = prose(rng, 300)
    rows = [(4, text), (2, text + " end"), (9, text), (7, prose(rng, 50)), (5, None), (6, ""), (None, "no id"), (8, "")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, component string")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {2, 5, 6, 7, 8, None}
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_sketch_estimates_similarity():
    a, b = np.arange(4000, dtype=np.uint64), np.arange(1000, 5000, dtype=np.uint64)
    mix = lambda x: (x + np.uint64(1)) * near_duplicates._MIX * (x + np.uint64(7))
    rows = [near_duplicates.sketch(mix(x), 1024)[None] for x in (a, b)]
    found = near_duplicates.joint_similarity(*rows, np.array([4000.0]), np.array([4000.0]))
    assert abs(found[0] - 0.6) < 0.07


def test_phrases_match_plain_search(spark, docs, empty):
    texts = made_up_texts()
    words = lambda t: [w for w in re.split(phrase_index.SEPARATORS, (t or "").lower()) if w]
    items = [texts[1][20:140], "x x x", texts[30].upper(), "two  WORDS!", None, "", "absent " * 12, "two words", texts[-1][500:900]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = by_id(phrase_index.match_phrases(docs, bench))
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for k, item in enumerate(map(words, items)):
            n = min(10, len(item))
            for run in {tuple(item[s : s + n]) for s in range(len(item) - n + 1)} if n else ():
                for s in range(len(w) - n + 1):
                    if w[s] == run[0] and tuple(w[s : s + n]) == run:
                        hit.update(range(s, s + n))
                        found.add(str(k))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), len(hit), sorted(found)), i
    assert phrase_index.contamination(empty, bench).count() == 0
    assert phrase_index.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_short_items_drop_no_documents(spark):
    df = spark.createDataFrame([(1, "Yes, fish."), (2, "Do herons eat the fish? Yes.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "do herons eat the fish")], "item_id long, text string")
    assert [r["doc_id"] for r in phrase_index.drop_contaminated(df, items).collect()] == [1]


def test_proximity(spark):
    df = spark.createDataFrame([(1, "red a b fish"), (2, "fish, red"), (3, "red a b c d fish"), (4, None)], "doc_id long, text string")
    asked = spark.createDataFrame([("q", "red"), ("q", "fish")], "query_id string, term string")
    found = phrase_index.match_near(phrase_index.build_index(df, asked), asked, span=4)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2]


def test_lines_on_many_sites_go(spark, empty):
    rows = [(i, f"own {i}\nshared\n\nrare" if i < 3 else f"own {i}\n shared ", None, f"s{i}", 0) for i in range(12)]
    df = spark.createDataFrame(rows + [(50, None, None, None, 0), (51, "shared\nshared", None, "s1", 0)], DOC)
    got = by_id(line_spread.remove_boilerplate(df, "source", min_sites=12))
    assert (got[0]["text"], got[5]["text"], got[50]["text"], got[51]["text"]) == ("own 0\n\nrare", "own 5", None, "")
    assert by_id(line_spread.remove_boilerplate(df, "source", min_sites=13))[5]["n_removed"] == 0
    assert line_spread.remove_boilerplate(empty, "source").count() == 0


def test_short_lines_of_common_words_stay(spark):
    rng = random.Random(4)
    # Invented texts: "it" is a common word and often a line of its own; "menu" is only ever a line.
    rows = [(i, f"it {prose(rng, 9)} it {prose(rng, 9)}\n" + ("It." if i % 4 else f"own{i}") + "\nMenu", None, f"s{i}", 0) for i in range(60)]
    got = by_id(line_spread.remove_boilerplate(spark.createDataFrame(rows, DOC), "source"))
    assert all(r["text"] == rows[i][1].removesuffix("\nMenu") for i, r in got.items())


def test_licenses_and_inheritance(spark):
    notice = licenses.NOTICES
    files = [  # a made-up source tree
        ("a/LICENSE", notice["MIT"]), ("a/x.py", "code"), ("a/b/c/y.py", "intro\n" + notice["GPL-3.0"] + "\nmore"),
        ("a/b/LICENSE.txt", notice["Apache-2.0"]), ("a/b/c/z.py", ""), ("ab/x.py", None), ("top.py", "code"), (None, notice["MIT"]),
    ]
    df = spark.createDataFrame(files, "path string, text string")
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(df, licenses.notice_templates(spark)).collect()}
    assert got == {
        "a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a"), "a/b/c/y.py": ("GPL-3.0", None), "a/b/LICENSE.txt": ("Apache-2.0", None),
        "a/b/c/z.py": ("Apache-2.0", "a/b"), "ab/x.py": (None, None), "top.py": (None, None), None: (None, None),
    }


def test_license_names_and_versions(spark):
    # Made-up files of one line.
    lines = [
        ("MIT", "MIT License"), ("GPL", "GNU GENERAL PUBLIC LICENSE"), ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ]
    df = spark.createDataFrame([(str(i), line) for i, (_, line) in enumerate(lines)], "path string, text string")
    got = {r["path"]: r["license"] for r in licenses.own_licenses(df, licenses.notice_templates(spark)).collect()}
    assert [got.get(str(i)) for i in range(len(lines))] == [name for name, _ in lines]


# Made-up files with notices in the forms that real ones have.
GPL_HEADER = """# pond.py - counts fish
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

import pond
"""


def test_licenses_by_name_header_and_full_text(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in pathlib.Path(licenses.__file__).with_name("license_texts").iterdir()}
    files = [
        ("MIT", "MIT License"), ("GPL", "GNU GENERAL PUBLIC LICENSE"), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
        ("MIT", "\n".join(texts["MIT"].split("\n")[:2])), ("BSD", "\n".join(texts["BSD-3-Clause"].split("\n")[:2])),
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), ("GPL-2.0", GPL_HEADER),
        ("GPL-3.0", GPL_HEADER.replace("version 2", "version 3")), ("LGPL-2.1", GPL_HEADER.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")),
        ("MIT", "Copyright 2024 Example Corp. Released under the MIT License. See the LICENSE file for details."),
        (None, "We compared ponds, and one text had the MIT License in its list of words."), (None, "Licensed fishing only."),
    ]
    files += [(name, "Copyright (c) 2024 Jane Pond\n\n" + text) for name, text in texts.items()]
    files += [(name, "/*\n * " + texts[name].replace("\n", "\n * ") + "/\n" + "int pond = fish(7);\n" * 300) for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC")]
    # Other files, so that common words are common.
    other = [(f"p{i}", prose(random.Random(i), 50) + " the of and to in or") for i in range(300)]
    df = spark.createDataFrame([(str(i), text) for i, (_, text) in enumerate(files)] + other, "path string, text string")
    got = {r["path"]: r["license"] for r in licenses.own_licenses(df, licenses.notice_templates(spark)).collect()}
    assert [(got.get(str(i)), text[:60]) for i, (_, text) in enumerate(files)] == [(name, text[:60]) for name, text in files]
    assert len(got) == len(files) - 2


def test_only_grouped_documents_are_compared(spark, monkeypatch):
    # Made-up texts: 200 unrelated ones, and two that differ in one word.
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(201)]
    docs = spark.createDataFrame([*enumerate(texts), (900, texts[0] + " more")], "doc_id long, text string")
    read, plain = [], near_duplicates.links_of_meetings
    monkeypatch.setattr(near_duplicates, "links_of_meetings", lambda docs, *args: read.append(docs) or plain(docs, *args))
    found = near_duplicates.near_duplicate_groups(docs, 2).where("not kept").collect()
    assert [(r["doc_id"], r["component_id"]) for r in found] == [(900, 0)]
    assert {r["doc_id"] for r in read[0].collect()} == {0, 900}
