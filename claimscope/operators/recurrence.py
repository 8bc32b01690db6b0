"""Repeat-offender analysis of couriers and customers.

The key is a parameter ('courier' or 'customer'); outputs name it `name`.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, MONTH_LABELS, SHORTAGE
from claimscope.functions import is_unknown_key
from claimscope.operators.rankings import top_k
from claimscope.sources.feeds import with_claims


def _kind_sum(kind: str):
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0.0))


def recurrence_stats(claims: DataFrame, key: str = "courier") -> DataFrame:
    """Per known name (strict unknown rule): distinct period labels and items."""
    return (claims.where(~is_unknown_key(key, strict=True))
            .groupBy(F.col(key).alias("name"))
            .agg(F.countDistinct("period").alias("periods"),
                 F.sum("quantity").alias("items")))


def _recurrent_order():
    return [F.desc("items"), F.desc("periods"), F.asc("name")]


def top_recurrent(claims: DataFrame, key: str = "courier", k: int = 15) -> DataFrame:
    """The k names with the most items, then the most periods, then lowest name."""
    return top_k(recurrence_stats(claims, key), _recurrent_order(), k)


def top_offender_claims(claims: DataFrame, key: str = "courier", k: int = 15) -> DataFrame:
    """Every claim line of the top_recurrent names.

    The name list has at most k rows, so broadcasting it is bounded by k.
    """
    names = top_recurrent(claims, key, k).select(F.col("name").alias(key))
    return claims.join(F.broadcast(names), key, "left_semi").select(*claims.columns)


def kind_pivot(claims: DataFrame, key: str = "courier") -> DataFrame:
    """Per name: damaged and missing items (zero-filled) and their total."""
    return (claims.groupBy(F.col(key).alias("name"))
            .agg(_kind_sum(DAMAGE).alias("damaged"), _kind_sum(SHORTAGE).alias("missing"))
            .withColumn("total", F.col("damaged") + F.col("missing")))


def recurrence_summary(claims: DataFrame, key: str = "courier", k: int = 15) -> DataFrame:
    """Dossier table of the top repeat offenders: damaged, missing, total, periods.

    The kind split of a name's lines is computed in the same aggregate as its
    ranking statistics, so the offenders' lines are never re-read or joined.
    Presented by periods, then total (both descending), then name.
    """
    stats = (claims.where(~is_unknown_key(key, strict=True))
             .groupBy(F.col(key).alias("name"))
             .agg(F.countDistinct("period").alias("periods"),
                  F.sum("quantity").alias("items"),
                  _kind_sum(DAMAGE).alias("damaged"), _kind_sum(SHORTAGE).alias("missing")))
    best = stats.orderBy(*_recurrent_order()).limit(k)
    return (best.select("name", "damaged", "missing",
                        (F.col("damaged") + F.col("missing")).alias("total"), "periods")
            .orderBy(F.desc("periods"), F.desc("total"), F.asc("name")))


def month_matrix(claims: DataFrame, key: str = "courier",
                 months: tuple[str, ...] = MONTH_LABELS) -> DataFrame:
    """Heat-map table: items per name and year-less month, zero-filled.

    Loose unknown rule on the name; undated lines fall in no cell.  One
    conditional sum per month keeps this a single hash aggregate.
    """
    cells = [F.coalesce(F.sum(F.when(F.col("period") == m, F.col("quantity"))), F.lit(0.0))
             .alias(m.lower()) for m in months]
    out = (claims.where(~is_unknown_key(key, strict=False))
           .groupBy(F.col(key).alias("name")).agg(*cells))
    total = sum((F.col(m.lower()) for m in months[1:]), F.col(months[0].lower()))
    return out.withColumn("total", total).orderBy(F.asc("total"), F.asc("name"))


def _stats_sql(key: str) -> str:
    return (f"SELECT {key} AS name, count(DISTINCT period) AS periods, sum(quantity) AS items "
            f"FROM claims WHERE NOT (upper({key}) IN ('NÃO IDENTIFICADO', 'NAN', '', 'N/A')) GROUP BY {key}")


# DuckDB statements of the recurrence tables, courier key.
RECURRENCE_STATS_SQL = with_claims(_stats_sql("courier"))

TOP_RECURRENT_SQL = with_claims(f"""
SELECT CAST(row_number() OVER (ORDER BY items DESC, periods DESC, name) AS INTEGER) AS rank, name, periods, items
FROM ({_stats_sql("courier")}) ORDER BY items DESC, periods DESC, name LIMIT 15""")

TOP_OFFENDER_CLAIMS_SQL = with_claims(f"""
SELECT * FROM claims WHERE courier IN (
  SELECT name FROM ({_stats_sql("courier")}) ORDER BY items DESC, periods DESC, name LIMIT 15)""")

KIND_PIVOT_SQL = with_claims("""
SELECT courier AS name,
       coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0) AS damaged,
       coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0) AS missing,
       coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0) + coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0) AS total
FROM claims GROUP BY courier""")


def _summary_sql(key: str) -> str:
    return with_claims(f"""
, top AS (SELECT name, periods FROM ({_stats_sql(key)}) ORDER BY items DESC, periods DESC, name LIMIT 15),
lines AS (SELECT * FROM claims WHERE {key} IN (SELECT name FROM top)),
piv AS (SELECT {key} AS name,
               coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0) AS damaged,
               coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0) AS missing
        FROM lines GROUP BY {key})
SELECT top.name, damaged, missing, damaged + missing AS total, periods
FROM top JOIN piv ON top.name = piv.name
ORDER BY periods DESC, total DESC, top.name""")


RECURRENCE_SUMMARY_SQL = _summary_sql("courier")
CUSTOMER_RECURRENCE_SUMMARY_SQL = _summary_sql("customer")

MONTH_MATRIX_SQL = with_claims(
    "SELECT courier AS name, "
    + ", ".join(f"coalesce(sum(quantity) FILTER (WHERE period = '{m}'), 0) AS {m.lower()}"
                for m in MONTH_LABELS)
    + ", coalesce(sum(quantity) FILTER (WHERE period IN ("
    + ", ".join(f"'{m}'" for m in MONTH_LABELS)
    + ")), 0) AS total FROM claims WHERE NOT (upper(courier) IN ('NÃO IDENTIFICADO', 'NAN', '')) "
      "GROUP BY courier ORDER BY total, name")
