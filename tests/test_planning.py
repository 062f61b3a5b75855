"""Past states of the fact, schedule compliance, repairs and item demand."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections import Counter, defaultdict

import pytest

from cleanstar.plans import item_demand, planning_sql, repairs
from cleanstar.plans import purchase_queries as pq

HISTORY = (
    "row_id long, nombre_faena string, codigo_interno string, actividad string, estado_actividad string, fecha_original timestamp_ntz, "
    "numero_otm string, fecha_inicio timestamp_ntz, motivo_no_cumplimiento string, cargado_en timestamp_ntz"
)


def versions_by_month(con) -> list[tuple]:
    """The versions found by running the reference SQL for each month's end, one after the other."""
    con.execute("CREATE TABLE everything AS SELECT * FROM historico_ot")
    months = [r[0] for r in con.sql(
        "SELECT unnest(generate_series(date_trunc('month', min(cargado_en)), max(cargado_en), INTERVAL 1 MONTH)) FROM everything"
    ).fetchall()]
    current, done = {}, []
    for month in months:
        con.execute(f"CREATE OR REPLACE VIEW historico_ot AS SELECT * FROM everything WHERE cargado_en < TIMESTAMP '{month}' + INTERVAL 1 MONTH")
        for otm, n, start, reason in con.sql(planning_sql.FACT_REASONS_SQL).fetchall():
            old = current.get((otm, n))
            if old is None or old[1:] != (start, reason):
                if old is not None:
                    done.append((otm, n, old[0], month.date(), *old[1:]))
                current[otm, n] = (month.date(), start, reason)
    return done + [(*key, since, None, *values) for key, (since, *values) in current.items()]


def test_reasons_name_the_leftmost_then_longest_description(spark):
    names = [(1, "Clima"), (2, "Falla"), (3, "Falla mayor"), (4, "falla  MAYOR"), (5, ""), (6, "(otro)"), (7, "Día 2")]
    wanted = {
        "por FALLÁ mayor y clima": 3, "falla mayores": 2, "fallas": None, "climas, clima": 1, "x(otro)": None,
        "x (otro)": 6, "dia  2": 7, "dia 25": None, "": None, "clima_falla": 1,
    }
    reasons = spark.createDataFrame([(text, 1) for text in wanted], "motivo string, filas long")
    dimension = spark.createDataFrame(names, "motivo_reprogramacion_id long, motivo_reprogramacion_desc string")
    found = {r.motivo: r.motivo_reprogramacion_id for r in repairs.name_reasons(reasons, dimension).collect()}
    assert found == wanted
    assert repairs.name_reasons(reasons, dimension.limit(0)).where("motivo_reprogramacion_id is null").count() == len(wanted)


def test_reason_mapping_covers_all_observed_rows(spark, odd):
    fold = str.maketrans("áéíóúüñ", "aeiouun")
    plain = lambda text: re.sub(r"\s+", " ", text.lower().translate(fold)).strip()
    named = repairs.reason_to_current_dimension(spark, odd).collect()
    assert len({r.motivo for r in named}) == len(named)
    for r in named:
        assert r.motivo_reprogramacion_desc is None or plain(r.motivo_reprogramacion_desc) in plain(r.motivo)


def test_forecast_is_no_worse_than_repeating_the_last_month(spark, sf001):
    demand = pq.item_concept_by_month(spark, sf001).select("mes", "concepto", "lineas").cache()
    real = {(r.mes, r.concepto): r.lineas for r in demand.collect()}
    months = sorted({mes for mes, _ in real})
    errors = [0.0, 0.0]
    for back in (3, 6, 9, 12):
        last = months[-1 - back]
        for r in item_demand.forecast_demand(demand, months[0], last).collect():
            truth = real.get((r.mes, r.concepto), 0)
            errors[0] += (r.pronostico - truth) ** 2
            errors[1] += (real.get((months[-2 - back], r.concepto), 0) - truth) ** 2
            assert r.pronostico >= 0
    assert 0 < errors[0] <= errors[1]


def test_kits_are_all_frequent_sets(spark, sf001):
    baskets = defaultdict(set)
    for r in pq.tag_purchase_lines(spark, sf001).collect():
        if r.numero_ot is not None and r.item_limpio is not None:
            baskets[r.numero_ot].add(r.item_limpio)
    total = len(baskets)
    single = Counter(itertools.chain.from_iterable(baskets.values()))
    frequent = {(item,) for item, n in single.items() if n >= 5 and 20 * n >= total}
    wanted, sets = {}, frequent
    while sets:
        larger = {tuple(sorted({*s, i})) for s in sets for (i,) in frequent if i not in s}
        counts = {s: sum(b.issuperset(s) for b in baskets.values()) for s in larger}
        sets = {s for s, n in counts.items() if n >= 5 and 20 * n >= total}
        wanted |= {s: counts[s] for s in sets}
    found = item_demand.spare_part_kits(spark, sf001).collect()
    assert {tuple(r["items"]): r.ordenes for r in found} == wanted and len(found) == len(wanted)
    for r in found:
        chance = 1.0
        for item in r["items"]:
            chance *= single[item] / total
        assert r.elevacion == pytest.approx(r.soporte / chance)
    empty = spark.createDataFrame([], "numero_ot string, items array<string>")
    assert item_demand.frequent_kits(empty).count() == 0
