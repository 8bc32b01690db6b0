"""Sketch-based estimates stay within their stated error of the exact answer."""
from pyspark.sql import functions as F

from claimscope.operators import approx
from claimscope.operators.audit import rule_input
from claimscope.plans.store import claims_table


def test_courier_fanout_estimate_error(spark, sf001):
    claims = claims_table(spark, sf001)
    exact = {r.courier: r.n for r in rule_input(claims).groupBy("courier")
             .agg(F.countDistinct("customer").alias("n")).collect()}
    est = {r.courier: r.customers_est for r in approx.approx_courier_fanout(claims).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 1.0)


def test_heavy_customers(spark, sf001):
    claims = claims_table(spark, sf001)
    total = claims.count()
    counts = {r.customer: r["count"] for r in claims.groupBy("customer").count().collect()}
    got = {r.customer: r.lines_est for r in approx.approx_heavy_customers(claims).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert abs(got[c] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert c not in got


def test_quantity_percentiles_rank_error(spark, sf001):
    claims = claims_table(spark, sf001)
    got = {r.branch: (r.p50, r.p95) for r in approx.approx_quantity_percentiles(claims).collect()}
    values: dict[str, list[float]] = {}
    for r in claims.select("branch", "quantity").collect():
        values.setdefault(r.branch, []).append(r.quantity)
    for b, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.95), got[b]):
            ranks = [i for i, v in enumerate(vs, start=1) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
