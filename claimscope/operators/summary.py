"""Headline numbers, volumes and filter domains of the claims table.

All aggregates here are map-side combined (partial + final hash aggregate),
so a hot key such as the unknown courier never concentrates raw rows.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, NO_CHANNEL, SHORTAGE, UNKNOWN
from claimscope.operators.windows import modal_value
from claimscope.sources.feeds import with_claims


def _ratio(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0)).cast("double")


def overview_kpis(claims: DataFrame) -> DataFrame:
    """One row: lines, lines and line share per kind, items and items per line."""
    agg = claims.agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_if(F.col("kind") == DAMAGE).alias("damage_lines"),
        F.count_if(F.col("kind") == SHORTAGE).alias("shortage_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("items"))
    return agg.select(
        "claim_lines", "damage_lines", "shortage_lines",
        _ratio(F.col("damage_lines"), F.col("claim_lines")).alias("damage_share"),
        _ratio(F.col("shortage_lines"), F.col("claim_lines")).alias("shortage_share"),
        "items",
        _ratio(F.col("items"), F.col("claim_lines")).alias("items_per_line"))


def kind_kpis(claims: DataFrame) -> DataFrame:
    """Per kind present: items, lines and items per line."""
    return (claims.groupBy("kind")
            .agg(F.sum("quantity").alias("items"), F.count(F.lit(1)).alias("claim_lines"))
            .withColumn("items_per_line", F.col("items") / F.col("claim_lines")))


def volume_by_kind(claims: DataFrame) -> DataFrame:
    """Items per kind and each kind's share of all items (null on a zero total).

    The share uses a window over the per-kind rows, at most one per kind.
    """
    per_kind = claims.groupBy("kind").agg(F.sum("quantity").alias("items"))
    total = F.sum("items").over(Window.partitionBy())
    return per_kind.select("kind", "items",
                           F.when(total != 0, F.col("items") / total).alias("item_share"))


def _by_kind(claims: DataFrame, kind: str | None) -> DataFrame:
    return claims if kind is None else claims.where(F.col("kind") == kind)


def volume_by_branch(claims: DataFrame, kind: str | None = None) -> DataFrame:
    """Items per branch, largest first; optionally one kind only."""
    return (_by_kind(claims, kind).groupBy("branch")
            .agg(F.sum("quantity").alias("items"))
            .orderBy(F.desc("items"), F.asc("branch")))


def modal_branch(claims: DataFrame) -> DataFrame:
    """Each courier's most frequent branch by lines; ties go to the lowest branch."""
    return modal_value(claims, ["courier"], "branch")


def facet_values(claims: DataFrame) -> DataFrame:
    """Distinct (facet, value) filter choices: branch, courier, company, channel.

    Company and channel leave out the unknown and 'N/A' placeholders.
    """
    stacked = claims.select(F.explode(F.array(
        *[F.struct(F.lit(f).alias("facet"), F.col(f).alias("value"))
          for f in ("branch", "courier", "company", "channel")])).alias("fv")
    ).select("fv.facet", "fv.value")
    placeholder = F.col("facet").isin("company", "channel") & F.col("value").isin(UNKNOWN, NO_CHANNEL)
    return stacked.where(~placeholder).distinct()


def filter_bounds(claims: DataFrame, today: dt.date | None = None) -> DataFrame:
    """Default sidebar bounds: quantity cap and the date range of the claims.

    quantity_cap is the maximum quantity truncated toward zero (1000 with no
    claims); a one-day span starts seven days earlier; with no dated line the
    range is the 30 days up to `today` (default: the current date).
    """
    today_col = F.current_date() if today is None else F.lit(today)
    agg = claims.agg(F.count(F.lit(1)).alias("n"), F.max("quantity").alias("qmax"),
                     F.to_date(F.min("occurred_at")).alias("dmin"),
                     F.to_date(F.max("occurred_at")).alias("dmax"))
    start = (F.when(F.col("dmin").isNull(), F.date_sub(today_col, 30))
             .when(F.col("dmin") == F.col("dmax"), F.date_sub(F.col("dmin"), 7))
             .otherwise(F.col("dmin")))
    end = F.coalesce(F.col("dmax"), today_col)
    cap = F.when(F.col("n") == 0, F.lit(1000)).otherwise(F.col("qmax").cast("bigint"))
    return agg.select(cap.cast("bigint").alias("quantity_cap"),
                      start.alias("start_date"), end.alias("end_date"))


# DuckDB statements of the summaries above.
OVERVIEW_KPIS_SQL = with_claims("""
SELECT count(*) AS claim_lines,
       count(*) FILTER (WHERE kind = 'Dano') AS damage_lines,
       count(*) FILTER (WHERE kind = 'Falta') AS shortage_lines,
       coalesce(count(*) FILTER (WHERE kind = 'Dano') / nullif(count(*), 0), 0) AS damage_share,
       coalesce(count(*) FILTER (WHERE kind = 'Falta') / nullif(count(*), 0), 0) AS shortage_share,
       coalesce(sum(quantity), 0) AS items,
       coalesce(sum(quantity) / nullif(count(*), 0), 0) AS items_per_line
FROM claims""")

KIND_KPIS_SQL = with_claims("""
SELECT kind, sum(quantity) AS items, count(*) AS claim_lines, sum(quantity) / count(*) AS items_per_line
FROM claims GROUP BY kind""")

VOLUME_BY_KIND_SQL = with_claims("""
SELECT kind, sum(quantity) AS items,
       CASE WHEN sum(sum(quantity)) OVER () <> 0 THEN sum(quantity) / sum(sum(quantity)) OVER () END AS item_share
FROM claims GROUP BY kind""")

VOLUME_BY_BRANCH_SQL = with_claims("""
SELECT branch, sum(quantity) AS items FROM claims GROUP BY branch ORDER BY items DESC, branch""")

MODAL_BRANCH_SQL = with_claims("""
SELECT courier, branch FROM (
  SELECT courier, branch, row_number() OVER (PARTITION BY courier ORDER BY count(*) DESC, branch) AS rn
  FROM claims GROUP BY courier, branch) WHERE rn = 1""")

FACET_VALUES_SQL = with_claims("""
SELECT DISTINCT 'branch' AS facet, branch AS value FROM claims
UNION SELECT DISTINCT 'courier', courier FROM claims
UNION SELECT DISTINCT 'company', company FROM claims WHERE company NOT IN ('Não Identificado', 'N/A')
UNION SELECT DISTINCT 'channel', channel FROM claims WHERE channel NOT IN ('Não Identificado', 'N/A')""")

FILTER_BOUNDS_SQL = with_claims("""
SELECT CASE WHEN count(*) = 0 THEN 1000 ELSE CAST(trunc(max(quantity)) AS BIGINT) END AS quantity_cap,
       CASE WHEN min(occurred_at) IS NULL THEN current_date - 30
            WHEN CAST(min(occurred_at) AS DATE) = CAST(max(occurred_at) AS DATE) THEN CAST(min(occurred_at) AS DATE) - 7
            ELSE CAST(min(occurred_at) AS DATE) END AS start_date,
       coalesce(CAST(max(occurred_at) AS DATE), current_date) AS end_date
FROM claims""")
