"""Time trends of claimed items: monthly, weekly, by year-less month and a rollup."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.functions import month_ordinal
from claimscope.sources.feeds import with_claims


def _dated(claims: DataFrame, kind: str | None) -> DataFrame:
    out = claims.where(F.col("occurred_at").isNotNull())
    return out if kind is None else out.where(F.col("kind") == kind)


def month_key(ts: str = "occurred_at"):
    """'yyyy-MM' of a timestamp (null when undated)."""
    return F.date_format(F.col(ts), "yyyy-MM")


def week_key(ts: str = "occurred_at"):
    """'yyyy-MM-dd/yyyy-MM-dd': Monday and Sunday of the timestamp's week."""
    monday = F.trunc(F.to_date(F.col(ts)), "week")
    return F.concat_ws("/", monday.cast("string"), F.date_add(monday, 6).cast("string"))


def trend_monthly(claims: DataFrame, kind: str | None = None) -> DataFrame:
    """Items per (yyyy-MM, branch) over dated lines; gaps are not filled."""
    return (_dated(claims, kind).groupBy(month_key().alias("month"), "branch")
            .agg(F.sum("quantity").alias("items")))


def trend_weekly(claims: DataFrame, kind: str | None = None) -> DataFrame:
    """Items per (Monday-to-Sunday week, branch) over dated lines."""
    return (_dated(claims, kind).groupBy(week_key().alias("week"), "branch")
            .agg(F.sum("quantity").alias("items")))


def month_kind_comparison(claims: DataFrame) -> DataFrame:
    """Items per (year-less month label, kind) in calendar order, unknown last."""
    return (claims.groupBy("period", "kind").agg(F.sum("quantity").alias("items"))
            .select("period", "kind", month_ordinal("period").alias("ordinal"), "items")
            .orderBy(F.asc_nulls_last("ordinal"), "period", "kind"))


def branch_trend_rollup(claims: DataFrame) -> DataFrame:
    """Items and lines by (branch, month, kind) with rollup subtotals.

    level 0 is the full key, 1 drops kind, 2 drops month and kind, 3 is the
    grand total.  Lines are first reduced to one row per (branch, month, kind)
    and the rollup runs on that small table, so Expand never multiplies raw
    lines.
    """
    base = (claims.groupBy("branch", month_key().alias("month"), "kind")
            .agg(F.sum("quantity").alias("items"), F.count(F.lit(1)).alias("claim_lines")))
    rolled = (base.rollup("branch", "month", "kind")
              .agg(F.sum("items").alias("items"), F.sum("claim_lines").alias("claim_lines"),
                   F.grouping_id().alias("_gid")))
    level = F.bit_count(F.col("_gid")).cast("int")
    return rolled.select(level.alias("level"), "branch", "month", "kind", "items",
                         F.col("claim_lines").cast("bigint").alias("claim_lines"))


# DuckDB statements of the trends.
TREND_MONTHLY_SQL = with_claims("""
SELECT strftime(occurred_at, '%Y-%m') AS month, branch, sum(quantity) AS items
FROM claims WHERE occurred_at IS NOT NULL GROUP BY 1, 2""")

TREND_WEEKLY_SQL = with_claims("""
SELECT strftime(date_trunc('week', occurred_at), '%Y-%m-%d') || '/' ||
       strftime(date_trunc('week', occurred_at) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
       branch, sum(quantity) AS items
FROM claims WHERE occurred_at IS NOT NULL GROUP BY 1, 2""")

MONTH_KIND_COMPARISON_SQL = with_claims("""
SELECT period, kind,
       CAST(nullif(list_position(['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'], period), 0) AS INTEGER) AS ordinal,
       sum(quantity) AS items
FROM claims GROUP BY period, kind""")

BRANCH_TREND_ROLLUP_SQL = with_claims("""
SELECT CAST(bit_count(CAST(GROUPING(branch, month, kind) AS INTEGER)) AS INTEGER) AS level,
       branch, month, kind, sum(quantity) AS items, count(*) AS claim_lines
FROM (SELECT branch, strftime(occurred_at, '%Y-%m') AS month, kind, quantity FROM claims)
GROUP BY ROLLUP (branch, month, kind)""")
