"""A small rescheduling case worked out by hand, and edge cases of the job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from cleanstar.plans import rescheduling as job
from cleanstar.schemas import HISTORY, WORK_ORDERS


def day(d):
    return datetime(2024, 1, d)


# Made-up history rows for the test: row_id, numero_otm, day, actividad, estado, motivo.
# Site, equipment and load time do not matter here.
CASE = [
    (1, "M0000001", 1, "A", "open", "Repuesto"),
    (2, "M0000001", 2, "A", "open", None),
    (3, "M0000001", 3, "A", "open", " Repuesto "),
    (4, "M0000001", 4, "A", "done", "Clima"),
    (5, "M0000002", 1, "B", "open", None),
    (6, "M0000002", 2, "B", None, "  "),
    (7, "M0000002", 3, "B", "open", None),
    (8, "M0000003", 1, "C", "open", "Clima"),
    (9, "M0000003", 2, "C", "open", "Personal"),
    (10, "M0000003", 3, "C", "open", "Repuesto"),
    (11, "R0000004", 1, "A", "open", "Repuesto"),
    (12, "R0000004", 2, "A", "open", "Repuesto"),
    (13, "M0000005", 1, "A", "open", "Repuesto"),
]
MASTER = [(10, "M0000001"), (20, "M0000002"), (50, "M0000005")]


def history(spark, rows):
    data = [(r, "site", "CA-1", a, e, day(d) if d else None, n, day(d) if d else None, m, day(28)) for r, n, d, a, e, m in rows]
    return spark.createDataFrame(data, HISTORY)


def run(spark, rows, master=MASTER):
    return job.run_rescheduling(history(spark, rows), spark.createDataFrame(master, WORK_ORDERS))


def test_golden_case(spark):
    result = run(spark, CASE)
    dim = sorted(tuple(r) for r in result.dimension.collect())
    assert dim == [(1, "Clima"), (2, "Repuesto"), (3, "Personal")]
    fact = sorted((r[0], r[1], r[2].day, r[3]) for r in result.fact.collect())
    assert fact == [(10, 1, 2, 1), (10, 2, 3, 2), (10, 3, 4, 1), (20, 1, 3, 2)]
    counts = result.counts.first().asDict()
    assert counts == {"extracted": 7, "unimputed": 1, "orphans": 2, "dimension_rows": 3, "loaded": 4}


def test_duplicate_master_number_multiplies_rows(spark):
    result = run(spark, CASE, MASTER + [(11, "M0000001")])
    fact = result.fact
    assert fact.where(F.col("otm_id") == 11).count() == 3
    assert result.counts.first()["loaded"] == 7


def test_null_and_equal_dates_order_by_row_id_with_null_last(spark):
    rows = [
        (1, "M1", 1, "A", "s", "x"),
        (2, "M1", None, "A", "s", "y"),
        (3, "M1", 2, "A", "s", "z"),
        (4, "M1", 2, "A", "s", "w"),
    ]
    result = run(spark, rows, [(1, "M1")])
    fact = sorted((r["n_reprogramacion"], r["fecha_inicio"]) for r in result.fact.collect())
    assert fact == [(1, day(2)), (2, day(2)), (3, None)]
    dim = {r[1]: r[0] for r in result.dimension.collect()}
    assert dim == {"z": 1, "w": 2, "y": 3}


def test_empty_history(spark):
    result = run(spark, [])
    assert result.fact.count() == 0
    assert result.dimension.count() == 0
    assert result.counts.first()["extracted"] == 0


def test_repeated_records_count_each_time(spark):
    rows = CASE + [CASE[2], CASE[2], CASE[0]]
    result = run(spark, rows)
    counts = result.counts.first().asDict()
    # The repeated first row keeps one copy, the row repeated twice adds two.
    assert counts["extracted"] == 7 + 3
    ns = sorted(r["n_reprogramacion"] for r in result.fact.where(F.col("otm_id") == 10).collect())
    assert ns == list(range(1, len(ns) + 1))
