"""A ten-line claims table and five note rows, written for the tests.

The names, orders and places are invented; the lines are chosen to hit the
ABC cut points, ties, unknown keys, threshold edges and keep-first.
"""
import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.constants import CLAIM_COLUMNS, UNKNOWN
from claimscope.functions import month_label

D, S = "Dano", "Falta"
ROWS = [
    # line_id, kind, occurred_at, customer, order, courier, branch, route, quantity, description
    (1, D, dt.datetime(2026, 1, 4, 10), "C1", "P1", "D1", "North", "10", 60.0, None),
    (2, D, dt.datetime(2026, 1, 5), "C1", "P1", "D1", "North", "10", 50.0, None),
    (3, D, dt.datetime(2025, 1, 20), "C2", "P2", "D1", "South", "20", 30.0, "caixa amassada"),
    (4, D, dt.datetime(2026, 2, 10), "C3", "P3", "D2", "South", "20", 10.0, None),
    (5, D, None, UNKNOWN, "P4", "D3", "South", "30", 5.0, "item trocado"),
    (6, S, dt.datetime(2026, 3, 2), "C3", "P5", "D2", "North", "20", 10.0, "INVERSÃO de carga"),
    (7, S, dt.datetime(2026, 3, 31, 23, 59, 59, 500000), "C4", "P6", "D2", "South", "40", 11.0, None),
    (8, S, dt.datetime(2026, 1, 15), "C4", "P7", "D2", "North", "40", 9.0, None),
    (9, S, dt.datetime(2026, 2, 11), "N/A", "P8", UNKNOWN, "North", UNKNOWN, 15.0, "sacola rasgada"),
    (10, S, dt.datetime(2026, 2, 12), "C5", "P9", "D3", "South", "50", 0.0, None),
]

NOTES = [
    # rota, cidade, bairro, latitude, longitude
    ("10", "Alfa", "Centro", "-23,25", "-46,25"),
    ("10.0", "Alfa", "Centro", "-23,75", "-46,75"),
    ("10", "Beta", "Sul", "x", None),
    ("20", "Beta", None, "-22,0", "-47,0"),
    (None, "Gama", "Leste", "-21,0", "-45,0"),
]


def claims_df(spark):
    schema = T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("kind", T.StringType()),
        T.StructField("occurred_at", T.TimestampNTZType()), T.StructField("customer", T.StringType()),
        T.StructField("order_id", T.StringType()), T.StructField("courier", T.StringType()),
        T.StructField("branch", T.StringType()), T.StructField("route", T.StringType()),
        T.StructField("quantity", T.DoubleType()), T.StructField("description", T.StringType())])
    df = spark.createDataFrame(ROWS, schema)
    df = df.withColumns({
        "category": F.lit("K1"), "company": F.lit("ACME"),
        "channel": F.when(F.col("kind") == D, F.lit("N/A")).otherwise(F.lit("WEB")),
        "period": month_label("occurred_at")})
    return df.select(*CLAIM_COLUMNS)


def notes_df(spark):
    schema = "rota string, cidade string, bairro string, latitude string, longitude string"
    return spark.createDataFrame(NOTES, schema)
