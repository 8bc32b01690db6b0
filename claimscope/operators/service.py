"""Service levels and priorities: export delays, claim rates of routes, branches to act on."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions import clean_text, is_unknown_key, parse_claim_date, route_key
from claimscope.operators.quantiles import MICROS_PER_DAY, counted_values, exact_quantiles, micros_between
from claimscope.sources import sqltext as q
from claimscope.sources.feeds import with_claims

# What an action plan names for each branch.
PLAN_FIELDS = ("courier", "category", "route")


def claim_aging(raw: DataFrame) -> DataFrame:
    """Days from claim to export per branch and month: exact median and 95th percentile.

    `raw` holds lines of both feeds with `raw_branch`, `raw_date` and `exported_at`.
    Undated lines are left out; a delay is negative when the export came first.
    """
    lines = (raw.select(clean_text("raw_branch").alias("branch"), parse_claim_date("raw_date").alias("occurred_at"),
                        "exported_at")
             .where(F.col("occurred_at").isNotNull())
             .select("branch", F.date_format("occurred_at", "yyyy-MM").alias("month"),
                     micros_between("occurred_at", "exported_at").alias("delay")))
    keys = ["branch", "month"]
    delays = counted_values(lines, keys, "delay")
    return (delays.groupBy(*keys).agg(F.sum("n").alias("claim_lines"))
            .join(exact_quantiles(delays, keys, "delay", {"median": 50, "p95": 95}, counted=True), keys, "left")
            .select(*keys, "claim_lines", (F.col("median") / MICROS_PER_DAY).alias("median_days"),
                    (F.col("p95") / MICROS_PER_DAY).alias("p95_days")))


def route_claim_rate(claims: DataFrame, notes: DataFrame) -> DataFrame:
    """Per known route: delivery notes, claim lines, items, and claims per hundred notes.

    A note listed several times counts once.  Routes that only one side knows stay.
    """
    delivered = (notes.select(route_key("rota").alias("route"), "nota").where(~is_unknown_key("route"))
                 .distinct().groupBy("route").agg(F.count("nota").alias("notes")))
    claimed = (claims.where(~is_unknown_key("route")).groupBy("route")
               .agg(F.count(F.lit(1)).alias("claim_lines"), F.sum("quantity").alias("items")))
    return (delivered.join(claimed, "route", "full")
            .select("route", *[F.coalesce(c, F.lit(0)).cast(t).alias(c)
                               for c, t in (("notes", "bigint"), ("claim_lines", "bigint"), ("items", "double"))])
            .withColumn("claims_per_100_notes",
                        F.when(F.col("notes") > 0, F.lit(100.0) * F.col("claim_lines") / F.col("notes"))))


def branch_action_plan(claims: DataFrame, k: int = 5) -> DataFrame:
    """The k known branches with the most items, each with its worst courier, category and route.

    Lines are summed up per branch and value first; only the k branch names are broadcast.
    """
    per_branch = claims.groupBy("branch").agg(F.sum("quantity").alias("items"))
    every = per_branch.agg(F.sum("items")).scalar()
    order = [F.desc("items"), F.asc("branch")]
    top = per_branch.where(~is_unknown_key("branch")).orderBy(*order).limit(k)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PLAN_FIELDS]))
    sums = (claims.join(F.broadcast(top.select("branch")), "branch").select("branch", "quantity", values.alias("_f"))
            .select("branch", "quantity", "_f.*").where(~is_unknown_key("value"))
            .groupBy("branch", "field", "value").agg(F.sum("quantity").alias("_items")))
    worst = sums.groupBy("branch").agg(*[
        F.min(F.when(F.col("field") == f, F.struct((-F.col("_items")).alias("n"), "value"))).alias(f"_{f}")
        for f in PLAN_FIELDS])
    found = [c for f in PLAN_FIELDS for c in (F.col(f"_{f}.value").alias(f), (-F.col(f"_{f}.n")).alias(f"{f}_items"))]
    return (top.join(worst, "branch", "left")
            .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "branch", "items",
                    F.when(every != 0, F.col("items") / every).alias("share"), *found)
            .orderBy("position"))


# DuckDB statements of the service queries.
CLAIM_AGING_SQL = f"""
WITH raw AS (SELECT {q.clean('filial')} AS branch, {q.claim_date('data_ocorrencia')} AS ts, exported_at FROM damage_claims
             UNION ALL SELECT {q.clean('filial')}, {q.claim_date('data_ocorrencia')}, exported_at FROM shortage_claims),
t AS (SELECT branch, strftime(ts, '%Y-%m') AS month, (epoch_us(exported_at) - epoch_us(ts)) / 86400e6 AS days
      FROM raw WHERE ts IS NOT NULL)
SELECT branch, month, count(*) AS claim_lines, quantile_disc(days, 0.5) AS median_days,
       quantile_disc(days, 0.95) AS p95_days FROM t GROUP BY branch, month"""

ROUTE_CLAIM_RATE_SQL = with_claims(f"""
, n AS (SELECT {q.route('rota')} AS route, count(DISTINCT nota) AS notes FROM delivery_notes GROUP BY 1),
c AS (SELECT route, count(*) AS claim_lines, sum(quantity) AS items FROM claims GROUP BY 1)
SELECT route, coalesce(notes, 0) AS notes, coalesce(claim_lines, 0) AS claim_lines, coalesce(items, 0) AS items,
       CASE WHEN notes > 0 THEN 100 * coalesce(claim_lines, 0) / notes END AS claims_per_100_notes
FROM n FULL JOIN c USING (route) WHERE NOT {q.unknown_key('route')}""")


def _plan_sql() -> str:
    picks = ", ".join(
        f"{f}_worst AS (SELECT branch, {f}, sum(quantity) AS {f}_items FROM claims WHERE NOT {q.unknown_key(f)} "
        f"GROUP BY branch, {f} QUALIFY row_number() OVER (PARTITION BY branch ORDER BY sum(quantity) DESC, {f}) = 1)"
        for f in PLAN_FIELDS)
    joins = " ".join(f"LEFT JOIN {f}_worst USING (branch)" for f in PLAN_FIELDS)
    columns = ", ".join(f"{f}, {f}_items" for f in PLAN_FIELDS)
    return with_claims(f"""
, b AS (SELECT branch, sum(quantity) AS items FROM claims GROUP BY branch), {picks}
SELECT CAST(row_number() OVER (ORDER BY items DESC, branch) AS INTEGER) AS position, branch, items,
       items / nullif((SELECT sum(quantity) FROM claims), 0) AS share, {columns}
FROM b {joins} WHERE NOT {q.unknown_key('branch')} ORDER BY position LIMIT 5""")


# DuckDB statement of the action plan of all claims.
BRANCH_ACTION_PLAN_SQL = _plan_sql()
