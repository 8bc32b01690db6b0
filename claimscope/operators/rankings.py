"""Top-k rankings of claimed items.

Each ranking aggregates once and keeps the k best rows with a sort + limit
that Spark executes as TakeOrderedAndProject: every partition keeps its own k
best and only those reach the final merge.  The 1..k rank is numbered over
those k rows only.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.sources.feeds import with_claims


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of `order` with a 1-based integer rank."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                       *best.columns)


def _kind(claims: DataFrame, kind: str | None) -> DataFrame:
    return claims if kind is None else claims.where(F.col("kind") == kind)


def top_by_items(claims: DataFrame, key: str, k: int = 10, kind: str | None = None) -> DataFrame:
    """The k keys with the most items (ties: lowest key), with rank."""
    totals = _kind(claims, kind).groupBy(key).agg(F.sum("quantity").alias("items"))
    return top_k(totals, [F.desc("items"), F.asc(key)], k)


def top_couriers(claims: DataFrame, k: int = 10, kind: str | None = None) -> DataFrame:
    """The k couriers with the most claimed items; the unknown courier ranks too."""
    return top_by_items(claims, "courier", k, kind)


def top_categories(claims: DataFrame, k: int = 10, kind: str | None = None) -> DataFrame:
    """The k product categories with the most claimed items."""
    return top_by_items(claims, "category", k, kind)


def courier_leaderboard(claims: DataFrame, k: int = 10, kind: str | None = None) -> DataFrame:
    """top_couriers with each courier's modal branch over the same lines.

    One scan: lines are reduced to (courier, branch) items and line counts;
    a window per courier, over one row per branch it worked for, gives its
    total items and its most frequent branch (ties: lowest); then the k best.
    """
    per = (_kind(claims, kind).groupBy("courier", "branch")
           .agg(F.sum("quantity").alias("_items"), F.count(F.lit(1)).alias("_n")))
    by_courier = Window.partitionBy("courier")
    pick = F.row_number().over(by_courier.orderBy(F.desc("_n"), F.asc("branch")))
    totals = (per.select("courier", "branch", F.sum("_items").over(by_courier).alias("items"),
                         pick.alias("_pick"))
              .where(F.col("_pick") == 1).select("courier", "items", "branch"))
    return top_k(totals, [F.desc("items"), F.asc("courier")], k).select("rank", "courier", "items", "branch")


def _top_sql(key: str, k: int, kind: str | None = None) -> str:
    where = f"WHERE kind = '{kind}'" if kind else ""
    return with_claims(f"""
SELECT CAST(row_number() OVER (ORDER BY items DESC, {key}) AS INTEGER) AS rank, {key}, items
FROM (SELECT {key}, sum(quantity) AS items FROM claims {where} GROUP BY {key})
ORDER BY items DESC, {key} LIMIT {k}""")


# DuckDB statements of the default rankings.
TOP_COURIERS_SQL = _top_sql("courier", 10)
TOP_CATEGORIES_SQL = _top_sql("category", 10)
COURIER_LEADERBOARD_SQL = with_claims("""
, modal AS (SELECT courier, branch FROM (
    SELECT courier, branch, row_number() OVER (PARTITION BY courier ORDER BY count(*) DESC, branch) AS rn
    FROM claims GROUP BY courier, branch) WHERE rn = 1),
top AS (SELECT CAST(row_number() OVER (ORDER BY items DESC, courier) AS INTEGER) AS rank, courier, items
        FROM (SELECT courier, sum(quantity) AS items FROM claims GROUP BY courier)
        ORDER BY items DESC, courier LIMIT 10)
SELECT rank, top.courier, items, modal.branch FROM top JOIN modal USING (courier)""")
