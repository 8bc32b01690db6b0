"""One-row-per-entity scorecards that combine every claims measure.

All parts are aggregated by the same key, so Spark joins them on that key;
the parts are small (one row per courier or customer) compared to the lines.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, SHORTAGE
from claimscope.functions import month_ordinal
from claimscope.operators.audit import RuleSet, fraud_alerts
from claimscope.operators.pareto import abc_classes
from claimscope.operators.windows import modal_value


def _kind_sum(kind: str):
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0.0))


def period_count():
    """Distinct period labels of a group, as an aggregate.

    Labels are the twelve months plus the unknown label, so each maps to one
    bit (its calendar position, 0 for unknown) and the distinct count is the
    number of bits set: a fixed-width hash aggregate, combined map-side.
    """
    bit = F.pow(F.lit(2), F.coalesce(month_ordinal("period"), F.lit(0))).cast("bigint")
    return F.bit_count(F.bit_or(bit)).cast("bigint")


def _distinct_count(claims: DataFrame, key: str, other: str, name: str) -> DataFrame:
    return (claims.select(key, other).distinct().groupBy(key)
            .agg(F.count(F.lit(1)).alias(name)))


def _base(claims: DataFrame, key: str, with_branch: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("lines"), _kind_sum(DAMAGE).alias("damaged"),
            _kind_sum(SHORTAGE).alias("missing"),
            period_count().alias("periods")]
    base = claims.groupBy(key).agg(*aggs).withColumn("items", F.col("damaged") + F.col("missing"))
    if with_branch:
        base = base.join(modal_value(claims, [key], "branch"), key, "left")
    return base


def courier_scorecard(claims: DataFrame, rules: RuleSet = RuleSet()) -> DataFrame:
    """Per courier: lines, damaged, missing, items, periods, customers, modal
    branch, ABC class and number of fraud alerts."""
    base = _base(claims, "courier", with_branch=True)
    customers = _distinct_count(claims, "courier", "customer", "customers")
    classes = abc_classes(claims).select("courier", "class")
    alerts = fraud_alerts(claims, rules, ("courier",)).groupBy("courier").agg(F.count(F.lit(1)).alias("alerts"))
    return (base.join(customers, "courier").join(classes, "courier")
            .join(alerts, "courier", "left")
            .select("courier", "lines", "damaged", "missing", "items", "periods", "customers",
                    "branch", "class", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")))


def customer_scorecard(claims: DataFrame, rules: RuleSet = RuleSet()) -> DataFrame:
    """Per customer: lines, damaged, missing, items, periods, couriers and alerts."""
    base = _base(claims, "customer", with_branch=False)
    couriers = _distinct_count(claims, "customer", "courier", "couriers")
    alerts = fraud_alerts(claims, rules, ("customer",)).groupBy("customer").agg(F.count(F.lit(1)).alias("alerts"))
    return (base.join(couriers, "customer").join(alerts, "customer", "left")
            .select("customer", "lines", "damaged", "missing", "items", "periods", "couriers",
                    F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")))


def _scorecard_sql(key: str) -> str:
    from claimscope.operators.audit import _RULES_CTE
    from claimscope.operators.pareto import _CUMULATIVE
    from claimscope.sources.feeds import with_claims
    other = "customer" if key == "courier" else "courier"
    extra_cols = ", m.branch, s.class" if key == "courier" else ""
    extra_ctes = f""",
{_CUMULATIVE.strip()},
s AS (SELECT courier, CASE WHEN total <> 0 AND 100.0 * running_items / total <= 70 THEN 'A (Crítico - 70%)'
                            WHEN total <> 0 AND 100.0 * running_items / total <= 90 THEN 'B (Atenção - 20%)'
                            ELSE 'C (Normal - 10%)' END AS class FROM ranked),
m AS (SELECT courier, branch FROM (
    SELECT courier, branch, row_number() OVER (PARTITION BY courier ORDER BY count(*) DESC, branch) AS rn
    FROM claims GROUP BY courier, branch) WHERE rn = 1)""" if key == "courier" else ""
    joins = " JOIN m USING (courier) JOIN s USING (courier)" if key == "courier" else ""
    return with_claims(_RULES_CTE + extra_ctes + f""",
b AS (SELECT {key}, count(*) AS lines,
             coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0) AS damaged,
             coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0) AS missing,
             count(DISTINCT period) AS periods, count(DISTINCT {other}) AS {other}s
      FROM claims GROUP BY {key}),
a AS (SELECT {key}, count(*) AS n FROM alerts GROUP BY {key})
SELECT {key}, lines, damaged, missing, damaged + missing AS items, periods, {other}s{extra_cols},
       coalesce(a.n, 0) AS alerts
FROM b{joins} LEFT JOIN a USING ({key})""")


# DuckDB statements of the two scorecards.
COURIER_SCORECARD_SQL = _scorecard_sql("courier")
CUSTOMER_SCORECARD_SQL = _scorecard_sql("customer")
