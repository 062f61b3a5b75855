"""Stocking questions about purchased items: next months' demand, and items bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanstar.functions.text import month_start
from cleanstar.operators import rows
from cleanstar.plans import purchase_queries as pq
from cleanstar.plans import purchases as job
from cleanstar.session import materialize
from cleanstar.sources import read_input

# Months forecast after the last complete one.
HORIZON = 3

# A kit is in at least this many orders' baskets, and in at least one of this many baskets.
KIT_ORDERS = 5
KIT_BASKETS = 20


def forecast_demand(demand: DataFrame, first, last) -> DataFrame:
    """Expected ``lineas`` per ``concepto`` for the month ``last`` and those after it.

    ``demand`` has (mes, concepto, lineas); months from ``first`` to before ``last`` are
    learned from, as 0 where a row is missing. Several simple rules forecast every past month
    from the months before it, and the rule with the least squared error over all
    concepts is used. Among them is repeating the last month.
    """
    learned = demand.where(F.col("mes") < F.lit(last))
    months = F.sequence(F.lit(first), F.add_months(F.lit(last), -1), F.expr("INTERVAL 1 MONTH"))
    grid = learned.select("concepto").distinct().withColumn("mes", F.explode(months))
    series = grid.join(learned, ["concepto", "mes"], "left").fillna(0, ["lineas"])

    by_month = Window.partitionBy("concepto").orderBy("mes")
    mean = {n: F.avg("lineas").over(by_month.rowsBetween(1 - n, 0)) for n in (1, 3, 6, 12, 24)}
    forecasts = []
    for ahead in range(1, HORIZON + 1):
        year_ago = F.coalesce(F.lag("lineas", 12 - ahead).over(by_month), mean[12])
        rules = {**{f"mean of {n}": m for n, m in mean.items()}, "mean and year ago": (mean[12] + year_ago) / 2}
        known = F.lead("lineas", ahead).over(by_month).alias("real")
        forecasts += [F.struct(F.lit(rule).alias("regla"), F.lit(ahead).alias("meses"), value.alias("pronostico"), known) for rule, value in rules.items()]
    tried = materialize(series.select("concepto", "mes", F.array(*forecasts).alias("_f")).select("concepto", "mes", F.inline("_f")))
    error = F.coalesce(F.sum((F.col("pronostico") - F.col("real")) ** 2), F.lit(0.0))
    best = tried.groupBy("regla").agg(error.alias("_error")).agg(F.min_by("regla", F.struct("_error", "regla")).alias("regla"))
    current = tried.where(F.col("mes") == F.add_months(F.lit(last), -1)).join(F.broadcast(best), "regla")
    return current.select(F.add_months("mes", F.col("meses")).alias("mes"), "concepto", "pronostico")


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchase lines per item concept in the latest month, which may be incomplete, and the two after it."""
    month = month_start(F.col("fecha_solicitud"))
    first, last = read_input(spark, data_dir, "solicitud_items").agg(F.min(month), F.max(month)).first()
    demand = materialize(pq.item_concept_by_month(spark, data_dir).select("mes", "concepto", "lineas"))
    if first == last:  # no complete month to learn from
        return spark.createDataFrame([], "mes date, concepto string, pronostico double")
    return forecast_demand(demand, first, last)


def frequent_kits(baskets: DataFrame) -> DataFrame:
    """Sets of two or more items that many of the ``baskets`` (arrays ``items`` of distinct values) contain."""
    total = baskets.count()
    least = max(KIT_ORDERS, -(-total // KIT_BASKETS))
    # Half a basket less keeps rounding from raising the bound.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets)
    sets = materialize(model.freqItemsets.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), F.col("freq").alias("ordenes")))
    share = F.col("ordenes") / F.lit(total)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("_item"), share.alias("_share"))
    kits = sets.where(F.size("items") > 1).withColumn("_item", F.explode("items")).join(single, "_item")
    kits = kits.groupBy("items", "ordenes").agg(F.product("_share").alias("_chance"))
    return kits.select("items", "ordenes", share.alias("soporte"), (share / F.col("_chance")).alias("elevacion"))


def spare_part_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items often requested for the same work order, with how much oftener than by chance."""
    bought = rows.require_present(pq.tagged_lines(spark, data_dir), ["numero_ot", job.ITEM_CONCEPT])
    bought = bought.select("numero_ot", job.ITEM_CONCEPT).distinct()
    return frequent_kits(materialize(bought.groupBy("numero_ot").agg(F.collect_list(job.ITEM_CONCEPT).alias("items"))))
