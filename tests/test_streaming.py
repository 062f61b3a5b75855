"""Streaming jobs over several arriving files, with a restart, against their batch results."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cleanstar.plans import rescheduling
from cleanstar.schemas import HISTORY
from cleanstar.sources import read_input
from cleanstar.streaming import jobs, star


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def arriving_files(spark, df, order_col, parts):
    """Split a table into files that arrive in ``order_col`` order."""
    folder = tempfile.mkdtemp(prefix="run-arrivals-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
    staged = tempfile.mkdtemp(prefix="run-stream-src-")
    for p in range(1, parts + 1):
        src = os.path.join(folder, f"part{p:02d}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(staged, f"p{p:02d}-{name}"))
    return staged


def folders():
    root = tempfile.mkdtemp(prefix="run-stream-")
    return os.path.join(root, "target"), os.path.join(root, "checkpoint")


def test_history_ingest_restart_adds_nothing(spark, odd):
    history = read_input(spark, odd, "historico_ot")
    source = arriving_files(spark, history, "cargado_en", 4)
    target, checkpoint = folders()
    jobs.ingest_history(spark, source, target, checkpoint, max_files_per_trigger=1)
    jobs.ingest_history(spark, source, target, checkpoint, max_files_per_trigger=1)
    assert same(spark.read.schema(HISTORY).parquet(target), history)


HISTORY_COLUMNS = "row_id numero_otm fecha_inicio actividad estado_actividad motivo_no_cumplimiento".split()


def star_of(spark, root):
    """Dimension and fact of the streamed tables, as sorted rows."""
    return [sorted(map(tuple, df.collect())) for df in star.current_star(spark, root)]


def test_rescheduling_stream_equals_batch(spark, sf001):
    """Newest rows first, so that every later file brings earlier firsts for the same orders."""
    history = read_input(spark, sf001, "historico_ot")
    source = arriving_files(spark, history, F.desc("fecha_inicio"), 3)
    target, checkpoint = folders()
    master = read_input(spark, sf001, "orden_man")
    jobs.rescheduling_stream(spark, source, master, target, checkpoint, max_files_per_trigger=1)
    jobs.rescheduling_stream(spark, source, master, target, checkpoint, max_files_per_trigger=1)
    result = rescheduling.run_rescheduling(history, master)
    assert star_of(spark, target) == [sorted(map(tuple, df.collect())) for df in (result.dimension, result.fact)]


def made_up_history(spark, rows):
    """History rows from tuples of HISTORY_COLUMNS, with days of May 2024 as dates."""
    full = [dict(zip(HISTORY_COLUMNS, r)) for r in rows]
    day = lambda d: d and datetime(2024, 5, d)
    return spark.createDataFrame([[day(r[f.name]) if f.name == "fecha_inicio" else r.get(f.name, None) for f in HISTORY] for r in full], STORED)


STORED = T.StructType([T.StructField(f.name, f.dataType) for f in HISTORY])


def test_batches_change_only_their_parts(spark, tmp_path):
    """Late firsts, copies, a changed mode and a first vote, checked after every batch against a full run."""
    batches = [
        [(1, "M0000001", 5, "a", "s", "rain"), (2, "M0000001", 9, "a", "s", None), (3, "M0001001", 3, "b", "t", None), (4, "M0001001", 4, "b", "t", None)],
        # Earlier than the first row of its order, which then votes for "rain".
        [(5, "M0000001", 2, "a", "s", "late"), (6, "R0000001", 1, "a", "s", "other"), (7, " M0000001", 1, "a", "s", "other")],
        # The first votes for "b" give the part of M0001001 its reasons.
        [(8, "M0002001", 1, "b", "u", None), (9, "M0002001", 2, "b", "u", " crane "), (9, "M0002001", 2, "b", "u", " crane ")],
        [],
        # Another mode for "a": no stored row changes but those of the new order.
        [(10, "M0003001", None, "a", "u", "wind"), (11, "M0003001", 6, "a", "u", "x"), *[(12, "M0003001", 7, "a", "u", "wind")] * 3],
    ]
    master = spark.createDataFrame([(i, f"M000{i}001") for i in range(4)] + [(9, "M0001001"), (10, None)], "otm_id long, otm_desc string")
    root = str(tmp_path)
    star.create_tables(spark, root)
    files = lambda: {part.name: sorted(f.name for f in part.iterdir()) for part in (tmp_path / "reprogramaciones").glob("parte=*")}
    changed = []
    for n, rows in enumerate(batches):
        before = files()
        for _ in range(1 + (n == 1)):  # a batch that is repeated after a stop counts once
            star.add_batch(made_up_history(spark, rows), n, master, root)
        changed.append({part for part, names in files().items() if names != before.get(part)})
        result = rescheduling.run_rescheduling(made_up_history(spark, [r for b in batches[: n + 1] for r in b]), master)
        assert star_of(spark, root) == [sorted(map(tuple, df.collect())) for df in (result.dimension, result.fact)]
    assert changed == [set(), {"parte=M0000"}, {"parte=M0001", "parte=M0002"}, set(), {"parte=M0003"}]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    history = spark.read.parquet(f"{sf001}/historico_ot.parquet")
    history.repartition(3).write.parquet(str(tmp_path / "historico_ot.parquet"))
    got = jobs.history_stream_ingest(spark, str(tmp_path))
    assert got.count() == history.count() > 0
