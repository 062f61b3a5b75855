"""Numbering, first occurrences and copy expansion, including hot groups and heavy copies."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cleanstar.operators import sequence


def _rows(n_hot=3000, seed=5):
    # Made-up keyed rows for the test.
    rnd = random.Random(seed)
    rows = []
    for i in range(n_hot):
        # One hot group with many equal dates, a few NULL dates and repeated records.
        day = None if i % 97 == 0 else datetime(2024, 1, 1 + rnd.randrange(5))
        rows.append(("HOT", i, day, 1 + (i % 7 == 0) * 2))
    for g in range(40):
        for j in range(rnd.randrange(1, 6)):
            rows.append((f"G{g}", 100000 + g * 10 + j, datetime(2024, 2, 1 + j % 3), 1))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, rid long, d timestamp_ntz, copies long")


def _expected(rows):
    out = {}
    groups = {}
    for k, rid, d, w in rows:
        groups.setdefault(k, []).append((d is None, d or datetime.min, rid, w))
    for k, members in groups.items():
        n = 0
        for _, _, rid, w in sorted(members):
            for _ in range(w):
                n += 1
                out.setdefault((k, rid), []).append(n)
    return out


def test_weighted_numbering_spans_many_partitions(spark):
    rows = _rows()
    df = _frame(spark, rows)
    numbered = sequence.number_rows(
        df, ["k"], sequence.sort_key("d", "rid"), "n", weight="copies", num_partitions=16, max_group_rows=100
    )
    got = {}
    for r in numbered.collect():
        got.setdefault((r["k"], r["rid"]), []).append(r["n"])
    assert {k: sorted(v) for k, v in got.items()} == _expected(rows)


def test_positions_unweighted_equal_row_number(spark):
    rows = [(k, rid, d, 1) for k, rid, d, _ in _rows(500)]
    df = _frame(spark, rows)
    for limit in (10, sequence.MAX_GROUP_ROWS_PER_TASK):
        pos = sequence.positions(df, ["k"], sequence.sort_key("d", "rid"), "n", num_partitions=7, max_group_rows=limit)
        got = {(r["k"], r["rid"]): [r["n"]] for r in pos.collect()}
        assert got == _expected(rows)


def test_weighted_numbering_plain_window_path(spark):
    rows = _rows(400)
    df = _frame(spark, rows)
    numbered = sequence.number_rows(df, ["k"], sequence.sort_key("d", "rid"), "n", weight="copies")
    got = {}
    for r in numbered.collect():
        got.setdefault((r["k"], r["rid"]), []).append(r["n"])
    assert {k: sorted(v) for k, v in got.items()} == _expected(rows)


@pytest.mark.parametrize("limit", [10, sequence.MAX_GROUP_ROWS_PER_TASK])
def test_previous_value_crosses_ranges(spark, limit):
    """A group split over partitions hands its last date on, NULL dates and copies included."""
    rows = _rows(600)
    numbered = sequence.number_rows(
        _frame(spark, rows), ["k"], sequence.sort_key("d", "rid"), "n", "copies", 16, limit, previous={"d": "before"}
    )
    dates = {(k, n): next(d for g, i, d, _ in rows if (g, i) == (k, rid)) for (k, rid), ns in _expected(rows).items() for n in ns}
    got = {(r["k"], r["n"]): r["before"] for r in numbered.collect()}
    assert got == {(k, n): dates.get((k, n - 1)) for k, n in dates}


def test_consecutive_ids_global(spark):
    df = spark.createDataFrame([(f"v{i:05d}",) for i in range(2000)], "v string").repartition(5)
    ids = sequence.consecutive_ids(df, [F.col("v").asc()], "id", num_partitions=9).collect()
    assert sorted((r["id"], r["v"]) for r in ids) == [(i + 1, f"v{i:05d}") for i in range(2000)]


def test_expand_heavy_copies_in_chunks(spark):
    df = spark.createDataFrame([("a", 2503), ("b", 3), ("c", 1)], "k string, copies long")
    out = sequence.expand_copies(df, "copies", index="i", chunk=100).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["k"], []).append(r["i"])
    assert {k: sorted(v) for k, v in by_key.items()} == {
        "a": list(range(2503)),
        "b": [0, 1, 2],
        "c": [0],
    }


def test_drop_first_occurrence_removes_one_copy(spark):
    rows = [
        ("A", 1, datetime(2024, 1, 2), 2),  # first row of A, held twice: one copy stays
        ("A", 2, datetime(2024, 1, 1), 1),  # actually first by date
        ("A", 3, None, 1),
        ("B", 9, None, 1),  # single row: vanishes
        ("C", 5, datetime(2024, 1, 1), 3),  # first and only record, three copies: two stay
    ]
    df = _frame(spark, rows)
    kept = sequence.drop_first_occurrence(df, ["k"], sequence.order_struct("d", "rid", nulls_last=["d"]))
    got = sorted((r["k"], r["rid"], r["copies"]) for r in kept.collect())
    assert got == [("A", 1, 2), ("A", 3, 1), ("C", 5, 2)]


def test_drop_first_occurrence_shuffles_rows_once(spark, monkeypatch):
    """Whole rows meet one exchange, whatever their number, and are not aggregated."""
    written = []
    monkeypatch.setattr(sequence, "materialize", lambda df: written.append(df) or df)
    df = _frame(spark, _rows(300)).withColumn("note", F.concat("k", F.lit(" note")))
    sequence.drop_first_occurrence(df, ["k"], sequence.order_struct("d", "rid", nulls_last=["d"]))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "note" in line]


def test_only_large_groups_are_spread_over_ranges(spark, monkeypatch):
    ranged = []
    plain = sequence._ranged_positions
    monkeypatch.setattr(sequence, "_ranged_positions", lambda df, *args: ranged.append(df) or plain(df, *args))
    rows = _rows(500)
    numbered = sequence.number_rows(_frame(spark, rows), ["k"], sequence.sort_key("d", "rid"), "n", "copies", 8, 100)
    assert numbered.count() == sum(w for *_, w in rows)
    assert [r["k"] for r in ranged[0].select("k").distinct().collect()] == ["HOT"]


def test_collapse_copies_counts_identical_rows(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", 1), (None, None), (None, None)], "a string, b int")
    got = sorted(sequence.collapse_copies(df).collect(), key=lambda r: (r["a"] is None, r["a"] or ""))
    assert [(r["a"], r["b"], r["copies"]) for r in got] == [("x", 1, 2), ("y", 1, 1), (None, None, 2)]


def test_counts_after_first_equal_the_rows_left(spark):
    df = _frame(spark, _rows(300)).withColumn("copies", F.lit(1).cast("long"))
    df = df.withColumn("note", F.when(F.col("rid") % 5 > 0, F.concat(F.lit("note "), (F.col("rid") % 5).cast("string"))))
    order = sequence.order_struct("d", "rid", nulls_last=["d"])
    left = sequence.drop_first_occurrence(df, ["k"], order).groupBy("note").agg(F.sum("copies"))
    counted = sequence.counts_after_first(df, ["k"], order, ["note"])
    assert {tuple(r) for r in counted.collect()} == {tuple(r) for r in left.collect()}


def test_counts_after_first_shuffle_no_whole_rows(spark, monkeypatch):
    """Text only meets an exchange once it is counted."""
    written = []
    monkeypatch.setattr(sequence, "materialize", lambda df: written.append(df) or df)
    df = _frame(spark, _rows(300)).withColumn("note", F.concat("k", F.lit(" note")))
    sequence.counts_after_first(df, ["k"], sequence.order_struct("d", "rid", nulls_last=["d"]), ["note"])
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join" in line]
    assert len(joined) == 1 and "_mark" in joined[0] and "_taken" in joined[0]


def test_number_after_first_matches_the_separate_steps(spark):
    df = _frame(spark, _rows(400)).withColumn("copies", F.lit(1).cast("long"))
    first, order = sequence.order_struct("d", "rid", nulls_last=["d"]), sequence.sort_key("d", "rid")
    wanted = F.col("rid") % 3 > 0
    left = sequence.drop_first_occurrence(df, ["k"], first).where(wanted)
    steps = sequence.number_rows(left, ["k"], order, "n", "copies", previous={"d": "before"})
    expected = sorted(map(str, steps.select("k", "rid", "d", "n", "before").collect()))
    for limit in (100, 1_000_000):  # with the hot group spread over ranges, and in one task
        got = sequence.number_after_first(df.drop("copies"), ["k"], order, first, wanted, "n", limit, {"d": "before"})
        assert sorted(map(str, got.select("k", "rid", "d", "n", "before").collect())) == expected
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_many_small_groups_get_more_partitions(spark):
    """No task numbers much more than the limit, however few partitions the session has."""
    df = spark.range(3000).select((F.col("id") % 900).cast("string").alias("k"), F.col("id").alias("rid"))
    numbered = sequence.number_rows(df.withColumn("copies", F.lit(1).cast("long")), ["k"], [F.col("rid")], "n", "copies", max_group_rows=100)
    tasks = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 3000 and max(r["count"] for r in tasks) < 250
    assert numbered.where(F.col("n") != F.floor(F.col("rid") / 900) + 1).isEmpty()
