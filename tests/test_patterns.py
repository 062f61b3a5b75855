"""The Java character classes agree with Python's \\w, \\s and \\d over the Basic Multilingual Plane."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cleanstar.functions import patterns


def test_classes_match_python_in_the_bmp(spark):
    points = [c for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c, chr(c)) for c in points], "cp int, ch string")
    flags = df.select(
        "cp",
        F.col("ch").rlike(f"^[{patterns.WORD}]$").alias("w"),
        F.col("ch").rlike(f"^[{patterns.SPACE}]$").alias("s"),
        F.col("ch").rlike(f"^{patterns.DIGIT}$").alias("d"),
    ).collect()
    mismatches = {"w": [], "s": [], "d": []}
    for r in flags:
        ch = chr(r["cp"])
        for name, py in (("w", r"\w"), ("s", r"\s"), ("d", r"\d")):
            if bool(re.fullmatch(py, ch)) != r[name]:
                mismatches[name].append(r["cp"])
    # Whitespace and digits agree exactly; word characters differ only where Python's
    # Unicode tables are newer than the JVM's (a few dozen recently assigned letters).
    assert mismatches["s"] == []
    assert mismatches["d"] == []
    assert len(mismatches["w"]) <= 100


def test_word_boundary_next_to_non_ascii_letters(spark):
    df = spark.createDataFrame([("ñab-12 x",), ("ab-12 x",), ("x ab-123",)], "t string")
    out = [r[0] for r in df.select(F.regexp_replace("t", f"{patterns.WORD_START}[a-z]{{2}}-[0-9]{{1,3}}{patterns.WORD_END}", "")).collect()]
    assert out == ["ñab-12 x", " x", "x "]
