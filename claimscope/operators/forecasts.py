"""Estimates of what claims will still come in."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, SHORTAGE
from claimscope.operators.checkpoints import checkpointed
from claimscope.sources import sqltext as q


def _month_number(time: str) -> Column:
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def late_claim_forecast(lines: DataFrame) -> DataFrame:
    """Items per kind and claim month so far, and how many to expect once late claims are exported.

    A chain-ladder estimate: earlier months tell by what share items grow from one month
    of delay to the next, and a month is raised by the growth that still lies ahead of it.
    Months after the latest export are left out.  Claims are summed by claim month and
    export month first, and the sums are kept: lines are read once, and all later steps
    work on a table as small as the calendar.

    `lines` holds claim lines of both feeds with `kind`, `occurred_at`, `exported_at` and `quantity`.
    """
    summed = (lines.groupBy("kind", _month_number("occurred_at").alias("month"), _month_number("exported_at").alias("exported"))
              .agg(F.sum("quantity").alias("items")).transform(checkpointed))
    cells = (summed.withColumn("latest", summed.agg(F.max("exported")).scalar())
             .where(F.col("month") <= F.col("latest"))
             .withColumn("delay", F.greatest(F.col("exported") - F.col("month"), F.lit(0))))
    # Items with a delay of k months are in the sum after k months and in all later ones.
    first, last = F.greatest(F.col("delay") - 1, F.lit(0)), F.col("latest") - F.col("month") - 1
    growth = (cells.where(first <= last)
              .select("kind", "delay", "items", F.explode(F.sequence(first, last)).alias("step"))
              .groupBy("kind", "step").agg(F.sum("items").alias("after"),
                                           F.sum(F.when(F.col("delay") <= F.col("step"), F.col("items"))).alias("before"))
              .where(F.col("before") > 0).select("kind", "step", (F.col("after") / F.col("before")).alias("growth")))
    months = cells.groupBy("kind", "month").agg(F.sum("items").alias("reported"), F.first("latest").alias("latest"))
    ahead = (months.join(growth, "kind").where(F.col("step") >= F.col("latest") - F.col("month"))
             .groupBy("kind", "month").agg(F.product("growth").alias("factor")))
    factor = F.coalesce("factor", F.lit(1.0))
    return months.join(ahead, ["kind", "month"], "left").select(
        "kind", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        "reported", factor.alias("factor"), (F.col("reported") * factor).alias("expected"))


# DuckDB statement of late_claim_forecast.
LATE_CLAIM_FORECAST_SQL = f"""
WITH lines AS (
  SELECT '{DAMAGE}' AS kind, {q.claim_date('data_ocorrencia')} AS ts, exported_at, {q.quantity('qtd_reclamada')} AS quantity
  FROM damage_claims
  UNION ALL SELECT '{SHORTAGE}', {q.claim_date('data_ocorrencia')}, exported_at, {q.quantity('cantidad_itens')} FROM shortage_claims),
t AS (SELECT kind, year(ts) * 12 + month(ts) - 1 AS m, year(exported_at) * 12 + month(exported_at) - 1 AS e, quantity FROM lines),
c AS (SELECT kind, m, greatest(e - m, 0) AS k, latest, sum(quantity) AS items
      FROM t, (SELECT max(e) AS latest FROM t) WHERE m <= latest GROUP BY ALL),
f AS (SELECT kind, d, sum(items) FILTER (k <= d + 1) / sum(items) FILTER (k <= d) AS growth
      FROM c, range((SELECT max(latest - m) FROM c)) AS steps(d) WHERE m + d + 1 <= latest
      GROUP BY kind, d HAVING sum(items) FILTER (k <= d) > 0),
r AS (SELECT kind, m, latest, sum(items) AS reported FROM c GROUP BY ALL),
p AS (SELECT r.kind, r.m, reported, coalesce(product(growth), 1) AS factor
      FROM r LEFT JOIN f ON f.kind = r.kind AND d >= latest - m GROUP BY ALL)
SELECT kind, printf('%04d-%02d', m // 12, m % 12 + 1) AS month, reported, factor, reported * factor AS expected FROM p"""
