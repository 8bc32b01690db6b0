"""Sketch-based estimates for very large claim volumes."""
from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.audit import rule_input


def approx_courier_fanout(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per courier (HyperLogLog, relative sd `rsd`).

    Same input as the fan-out rule.  The sketch is merged map-side, so the
    cost per courier is bounded by the sketch size, however many lines or
    customers it has.  Sketches of few customers are a short list, so a task can
    hold those of very many couriers.
    """
    # A sketch of 2^k registers has a relative sd of 1.04 / 2^(k/2).  Sketches skip empty text, hence the mark.
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "customer"), registers)
    return (rule_input(claims).groupBy("courier").agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers_est")))


def approx_heavy_customers(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least `min_share` of all claim lines, with line counts.

    Counts are combined map-side per customer; the total comes from a scalar
    subquery, so no row ever meets a one-row table through a cross join.
    """
    per = claims.groupBy("customer").agg(F.count(F.lit(1)).alias("lines_est"))
    total = claims.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("lines_est") >= F.lit(min_share) * total)


def approx_quantity_percentiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of quantity per branch.

    percentile_approx keeps a mergeable quantile summary per branch with rank
    error at most 1/accuracy of the branch's lines.
    """
    pct = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (claims.groupBy("branch").agg(pct.alias("_p"))
            .select("branch", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))
