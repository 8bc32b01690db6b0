"""Route geography: the route dimension from delivery notes and route roll-ups.

Claims are always reduced to one row per route *before* they meet the route
dimension, so the joins here are between two per-route tables; the only
line-level join (`geo_enrich`) is a left join on a table with one row per
route, which can never multiply lines.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, NO_ROUTE_DATA, SHORTAGE, UNKNOWN, UNMATCHED_CITY
from claimscope.functions import is_na, is_unknown_key, parse_decimal_comma, strip_ws
from claimscope.functions.text import drop_dot_zero
from claimscope.operators.rankings import top_k
from claimscope.operators.windows import modal_value
from claimscope.sources import sqltext as q
from claimscope.sources.feeds import with_claims


def note_route(c: str = "rota"):
    """Route key of a delivery note: trimmed text without one trailing '.0'."""
    return drop_dot_zero(strip_ws(F.col(c)))


def _valid(c: str):
    return F.when(~is_na(c), F.col(c))


def build_route_dimension(notes: DataFrame) -> DataFrame:
    """One row per route: modal city and district (independently, ties to the
    lowest value, 'N/A' when none) and mean parsed coordinates.

    Repeated notes are kept on purpose, so they weigh in the modes and means.
    Each mode is picked from (route, value) counts, so a busy route is
    combined map-side; the three per-route results share one partitioning.
    """
    valid = notes.where(~is_na("rota")).select(
        note_route().alias("route"), _valid("cidade").alias("city"),
        _valid("bairro").alias("district"),
        parse_decimal_comma("latitude").alias("lat"), parse_decimal_comma("longitude").alias("lon"))
    coords = valid.groupBy("route").agg(F.avg("lat").alias("latitude"), F.avg("lon").alias("longitude"))
    return (coords.join(modal_value(valid, ["route"], "city"), "route", "left")
            .join(modal_value(valid, ["route"], "district"), "route", "left")
            .select("route", F.coalesce("city", F.lit("N/A")).alias("city"),
                    F.coalesce("district", F.lit("N/A")).alias("district"), "latitude", "longitude"))


def route_totals(claims: DataFrame) -> DataFrame:
    """Per route: damaged and missing items, each truncated, and their total."""
    def part(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))),
                          F.lit(0.0)).cast("bigint")
    return (claims.groupBy("route")
            .agg(part(DAMAGE).alias("damaged"), part(SHORTAGE).alias("missing"))
            .withColumn("total", F.col("damaged") + F.col("missing")))


def locate(df: DataFrame, routes: DataFrame | None, no_data_label: bool = False) -> DataFrame:
    """Left join city and district onto per-route or per-line rows.

    An unmatched route gets the unmatched-city label and unknown district.
    With `no_data_label`, an empty or absent dimension (no usable note) makes
    every row say 'Sem dados' instead; the emptiness test is a scalar
    subquery, not a driver-side count.
    """
    if routes is None:
        routes = df.sparkSession.createDataFrame([], "route string, city string, district string")
    dim = routes.select("route", F.col("city").alias("_city"), F.col("district").alias("_district"))
    joined = df.join(dim, "route", "left")
    city = F.coalesce("_city", F.lit(UNMATCHED_CITY))
    district = F.coalesce("_district", F.lit(UNKNOWN))
    if no_data_label:
        has_dim = routes.select(F.count(F.lit(1)) > 0).scalar()
        city = F.when(has_dim, city).otherwise(F.lit(NO_ROUTE_DATA))
        district = F.when(has_dim, district).otherwise(F.lit(NO_ROUTE_DATA))
    return joined.select(*df.columns, city.alias("city"), district.alias("district"))


def route_offenders(claims: DataFrame, routes: DataFrame | None) -> DataFrame:
    """Routes with a positive total, located, largest total first."""
    totals = route_totals(claims).where(F.col("total") > 0)
    return (locate(totals, routes, no_data_label=True)
            .select("route", "city", "district", "damaged", "missing", "total")
            .orderBy(F.desc("total"), F.asc("route")))


def geo_enrich(claims: DataFrame, routes: DataFrame | None) -> DataFrame:
    """Claim lines with positive quantity plus the city and district of their route."""
    return locate(claims.where(F.col("quantity") > 0), routes)


def _items_by_place(claims: DataFrame, routes: DataFrame | None, place: str) -> DataFrame:
    # Aggregate lines to routes first; only per-route rows meet the dimension.
    per_route = (claims.where(F.col("quantity") > 0).groupBy("route")
                 .agg(F.sum("quantity").alias("items")))
    return locate(per_route, routes).groupBy(place).agg(F.sum("items").alias("items"))


def top_cities(claims: DataFrame, routes: DataFrame | None, k: int = 10) -> DataFrame:
    """The k cities with the most items; the unmatched bucket is ranked too."""
    return top_k(_items_by_place(claims, routes, "city"), [F.desc("items"), F.asc("city")], k)


def top_districts(claims: DataFrame, routes: DataFrame | None, k: int = 10) -> DataFrame:
    """The k districts with the most items, unmatched ones excluded."""
    per = _items_by_place(claims, routes, "district").where(F.col("district") != UNKNOWN)
    return top_k(per, [F.desc("items"), F.asc("district")], k)


def route_map_points(claims: DataFrame, routes: DataFrame,
                     located_only: bool = False) -> DataFrame:
    """Claim lines per known route with place and mean coordinates of the route."""
    counts = (claims.where(~is_unknown_key("route", strict=True))
              .groupBy("route").agg(F.count(F.lit(1)).alias("claim_lines")))
    out = counts.join(routes.select("route", "city", "district", "latitude", "longitude"),
                      "route", "left")
    if located_only:
        out = out.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return out.orderBy(F.desc("claim_lines"), F.asc("route"))


def route_city_conflicts(notes: DataFrame) -> DataFrame:
    """Routes whose notes name two or more cities, with the modal city's share.

    Notes are reduced to (route, city) counts; the modal city's count is the
    largest of them, whichever city wins the tie-break.
    """
    per_city = (notes.where(~is_na("rota") & ~is_na("cidade"))
                .groupBy(note_route().alias("route"), F.col("cidade"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_city.groupBy("route")
            .agg(F.count(F.lit(1)).alias("cities"), F.sum("n").alias("notes"),
                 F.max("n").alias("_modal"))
            .where(F.col("cities") >= 2)
            .select("route", "cities", F.col("notes").cast("bigint").alias("notes"),
                    (F.col("_modal") / F.col("notes")).alias("modal_share")))


_NOTE_ROUTE = "regexp_replace(" + q.strip("rota") + r", '\.0$', '')"

# DuckDB statement of the route dimension built from delivery notes.
ROUTE_DIMENSION_SQL = f"""
WITH n AS (SELECT {_NOTE_ROUTE} AS route,
                  CASE WHEN NOT {q.is_na('cidade')} THEN cidade END AS city,
                  CASE WHEN NOT {q.is_na('bairro')} THEN bairro END AS district,
                  {q.decimal_comma('latitude')} AS lat, {q.decimal_comma('longitude')} AS lon
           FROM delivery_notes WHERE NOT {q.is_na('rota')}),
c AS (SELECT route, city FROM (SELECT route, city, row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, city) AS rn
      FROM n WHERE city IS NOT NULL GROUP BY route, city) WHERE rn = 1),
d AS (SELECT route, district FROM (SELECT route, district, row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, district) AS rn
      FROM n WHERE district IS NOT NULL GROUP BY route, district) WHERE rn = 1),
g AS (SELECT route, avg(lat) AS latitude, avg(lon) AS longitude FROM n GROUP BY route)
SELECT g.route, coalesce(c.city, 'N/A') AS city, coalesce(d.district, 'N/A') AS district, latitude, longitude
FROM g LEFT JOIN c ON g.route = c.route LEFT JOIN d ON g.route = d.route"""

ROUTE_TOTALS_SQL = with_claims("""
SELECT route, CAST(trunc(coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0)) AS BIGINT) AS damaged,
       CAST(trunc(coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0)) AS BIGINT) AS missing,
       CAST(trunc(coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0)) AS BIGINT)
       + CAST(trunc(coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0)) AS BIGINT) AS total
FROM claims GROUP BY route""")

_DIM_CTE = ", routes AS (" + ROUTE_DIMENSION_SQL.strip() + ")"

_ROUTE_TOTALS_BODY = """SELECT route, CAST(trunc(coalesce(sum(quantity) FILTER (WHERE kind = 'Dano'), 0)) AS BIGINT) AS damaged,
       CAST(trunc(coalesce(sum(quantity) FILTER (WHERE kind = 'Falta'), 0)) AS BIGINT) AS missing
FROM claims GROUP BY route"""

ROUTE_OFFENDERS_SQL = with_claims(_DIM_CTE + f"""
, t AS ({_ROUTE_TOTALS_BODY})
SELECT t.route, coalesce(r.city, 'Não Identificada') AS city, coalesce(r.district, 'Não Identificado') AS district,
       damaged, missing, damaged + missing AS total
FROM t LEFT JOIN routes r ON t.route = r.route WHERE damaged + missing > 0 ORDER BY total DESC, t.route""")

GEO_ENRICH_SQL = with_claims(_DIM_CTE + """
SELECT c.*, coalesce(r.city, 'Não Identificada') AS city, coalesce(r.district, 'Não Identificado') AS district
FROM claims c LEFT JOIN routes r ON c.route = r.route WHERE c.quantity > 0""")

TOP_CITIES_SQL = with_claims(_DIM_CTE + """
, g AS (SELECT coalesce(r.city, 'Não Identificada') AS city, c.quantity
        FROM claims c LEFT JOIN routes r ON c.route = r.route WHERE c.quantity > 0)
SELECT CAST(row_number() OVER (ORDER BY items DESC, city) AS INTEGER) AS rank, city, items
FROM (SELECT city, sum(quantity) AS items FROM g GROUP BY city) ORDER BY items DESC, city LIMIT 10""")

TOP_DISTRICTS_SQL = with_claims(_DIM_CTE + """
, g AS (SELECT coalesce(r.district, 'Não Identificado') AS district, c.quantity
        FROM claims c LEFT JOIN routes r ON c.route = r.route WHERE c.quantity > 0)
SELECT CAST(row_number() OVER (ORDER BY items DESC, district) AS INTEGER) AS rank, district, items
FROM (SELECT district, sum(quantity) AS items FROM g WHERE district <> 'Não Identificado' GROUP BY district)
ORDER BY items DESC, district LIMIT 10""")

ROUTE_MAP_POINTS_SQL = with_claims(_DIM_CTE + """
SELECT c.route, c.claim_lines, r.city, r.district, r.latitude, r.longitude
FROM (SELECT route, count(*) AS claim_lines FROM claims
      WHERE NOT (upper(route) IN ('NÃO IDENTIFICADO', 'NAN', '', 'N/A')) GROUP BY route) c
LEFT JOIN routes r ON c.route = r.route""")

ROUTE_CITY_CONFLICTS_SQL = f"""
WITH n AS (SELECT {_NOTE_ROUTE} AS route, cidade FROM delivery_notes
           WHERE NOT {q.is_na('rota')} AND NOT {q.is_na('cidade')}),
pc AS (SELECT route, cidade, count(*) AS n FROM n GROUP BY route, cidade)
SELECT route, count(*) AS cities, sum(n) AS notes, max(n) / sum(n) AS modal_share
FROM pc GROUP BY route HAVING count(*) >= 2"""

