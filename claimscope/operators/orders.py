"""Order- and courier-level cross checks between the two claim feeds."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, SHORTAGE, UNKNOWN
from claimscope.sources.feeds import with_claims


def cross_feed_orders(claims: DataFrame) -> DataFrame:
    """Orders claimed in both feeds: lines and items on each side.

    An order with both damaged and missing items is worth a second look (a
    box reported broken and short at once).  Unknown orders are left out.
    One aggregate per order; the kind split is a pair of conditional sums.
    """
    def lines(kind):
        return F.count_if(F.col("kind") == kind)

    def items(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0.0))
    return (claims.where(F.col("order_id") != UNKNOWN).groupBy("order_id")
            .agg(lines(DAMAGE).alias("damage_lines"), lines(SHORTAGE).alias("shortage_lines"),
                 items(DAMAGE).alias("damaged"), items(SHORTAGE).alias("missing"))
            .where((F.col("damage_lines") > 0) & (F.col("shortage_lines") > 0)))


def courier_branch_spread(claims: DataFrame) -> DataFrame:
    """Known couriers whose claim lines name two or more branches.

    Most couriers keep one branch, so a spread points to mis-assigned lines
    or to couriers lent between branches.  Lines are reduced to (courier,
    branch) counts first; modal_share is the share of lines of the courier's
    most frequent branch.
    """
    per = (claims.where(F.col("courier") != UNKNOWN)
           .groupBy("courier", "branch").agg(F.count(F.lit(1)).alias("_n")))
    return (per.groupBy("courier")
            .agg(F.count(F.lit(1)).alias("branches"), F.sum("_n").alias("lines"), F.max("_n").alias("_top"))
            .where(F.col("branches") >= 2)
            .select("courier", "branches", F.col("lines").cast("bigint").alias("lines"),
                    (F.col("_top") / F.col("lines")).alias("modal_share")))


# DuckDB statements of the cross checks.
CROSS_FEED_ORDERS_SQL = with_claims(f"""
SELECT order_id, count(*) FILTER (WHERE kind = '{DAMAGE}') AS damage_lines,
       count(*) FILTER (WHERE kind = '{SHORTAGE}') AS shortage_lines,
       coalesce(sum(quantity) FILTER (WHERE kind = '{DAMAGE}'), 0) AS damaged,
       coalesce(sum(quantity) FILTER (WHERE kind = '{SHORTAGE}'), 0) AS missing
FROM claims WHERE order_id <> '{UNKNOWN}' GROUP BY order_id
HAVING count(*) FILTER (WHERE kind = '{DAMAGE}') > 0 AND count(*) FILTER (WHERE kind = '{SHORTAGE}') > 0""")

COURIER_BRANCH_SPREAD_SQL = with_claims(f"""
SELECT courier, count(*) AS branches, sum(n) AS lines, max(n) / sum(n) AS modal_share
FROM (SELECT courier, branch, count(*) AS n FROM claims WHERE courier <> '{UNKNOWN}' GROUP BY 1, 2)
GROUP BY courier HAVING count(*) >= 2""")
