"""The stored `claims` table.

Conforming the raw feeds parses every text field of every line; analytics
should not repeat that work.  `claims_table` writes the conformed claims once
per version of the raw inputs and the cleaning rules, in a folder for every kind and
claim month, and every claim job reads that table: Parquet column pruning, pruning of
kinds and months, and pushed filters then apply.  A change to any raw input file gives a new version.
"""
from __future__ import annotations

import datetime as dt
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope import constants
from claimscope.constants import CLAIM_COLUMNS, DEFAULT_SHORTAGE_COMPANY
from claimscope.functions import dates, numbers, text
from claimscope.operators import geography
from claimscope.plans.output import fingerprint, latest_complete, open_folders, output_root, run_id
from claimscope.sources import feeds
from claimscope.sources.feeds import load_damage_claims, load_shortage_claims, spread, unify_claims
from claimscope.sources.tables import read_table, table_path

FEEDS = ("damage_claims", "shortage_claims")
RULES = (constants, dates, numbers, text, feeds, geography)

# The stored claims' folders: a kind, then a month such as 2026-03 (none for undated lines).
CLAIM_FOLDERS = ("kind", "claim_month")
# A task holds a row group of every month it has met in memory.
ROW_GROUP_BYTES = 16 << 20

# Stored layouts, given to the reader so no job is spent inferring them.
CLAIMS_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name == "line_id" else
                  T.DoubleType() if name == "quantity" else
                  T.TimestampNTZType() if name == "occurred_at" else T.StringType())
    for name in CLAIM_COLUMNS])
ROUTES_SCHEMA = T.StructType([
    T.StructField("route", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType())])


def rules_version() -> str:
    """A digest of the code that cleans and conforms lines: a changed rule gives new stored tables."""
    return hashlib.sha256("".join(inspect.getsource(m) for m in RULES).encode()).hexdigest()[:12]


def build_claims(spark: SparkSession, data_dir: str,
                 shortage_company: str = DEFAULT_SHORTAGE_COMPANY) -> DataFrame:
    """Conformed claims straight from the raw feeds (lazy, not stored)."""
    damage = load_damage_claims(spread(read_table(spark, data_dir, "damage_claims")))
    shortage = load_shortage_claims(spread(read_table(spark, data_dir, "shortage_claims")),
                                    shortage_company)
    return unify_claims(damage, shortage)


def in_folder_order(claims: DataFrame) -> DataFrame:
    """Claims with their month, which with their kind orders them into folders.

    Every task writes the months it has read, so no line is shuffled: exports follow
    each other in time, and a part of a feed holds few months.
    """
    return claims.withColumn("claim_month", F.date_format("occurred_at", "yyyy-MM"))


def claims_table(spark: SparkSession, data_dir: str,
                 shortage_company: str = DEFAULT_SHORTAGE_COMPANY,
                 days: tuple[dt.date | None, dt.date | None] = (None, None)) -> DataFrame:
    """The claims of a data folder, written once per version of its raw feeds.

    With a first and a last day, only the months between them are read; lines of
    these months outside the days remain.
    """
    version = "-".join([fingerprint(spark, [table_path(data_dir, f) for f in FEEDS]), rules_version(),
                        hashlib.sha256(shortage_company.encode()).hexdigest()[:20], *CLAIM_FOLDERS])
    folder = f"{output_root(spark)}/claims/{version}"
    path = latest_complete(spark, folder)
    if path is None:
        path = f"{folder}/{run_id()}"
        with open_folders(spark):
            in_folder_order(build_claims(spark, data_dir, shortage_company)).write.partitionBy(*CLAIM_FOLDERS).option(
                "parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    claims = spark.read.schema(T.StructType([*CLAIMS_SCHEMA, T.StructField("claim_month", T.StringType())])).parquet(path)
    first, last = days
    if first and last:
        claims = claims.where(F.col("claim_month").between(f"{first:%Y-%m}", f"{last:%Y-%m}"))
    return claims.select(*CLAIM_COLUMNS)


def routes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route dimension of a data folder, written once per version of its notes."""
    version = fingerprint(spark, [table_path(data_dir, "delivery_notes")]) + "-" + rules_version()
    folder = f"{output_root(spark)}/routes/{version}"
    path = latest_complete(spark, folder)
    if path is None:
        path = f"{folder}/{run_id()}"
        notes = spread(read_table(spark, data_dir, "delivery_notes"))
        geography.build_route_dimension(notes).write.parquet(path)
    return spark.read.schema(ROUTES_SCHEMA).parquet(path)
