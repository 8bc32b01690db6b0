"""Batch merges: claim lines keyed by (kind, line_id), session counters by login."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.streaming.tables import (
    insert_new, latest_snapshot, merge_snapshot, read_insert_only,
)

COUNTER_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()),
                               T.StructField("sessions", T.LongType())])
SEEN_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()),
                            T.StructField("session_id", T.StringType())])


def upsert_claim_lines(spark: SparkSession, table_dir: str, batch: DataFrame) -> None:
    """Merge conformed claim lines into the claims table by (kind, line_id).

    Lines sharing a key are copies, so inserting only unseen keys is the
    whole merge; merging a batch again adds no rows.
    """
    insert_new(spark, table_dir, batch, ["kind", "line_id"])


def merge_access_batch(spark: SparkSession, state_dir: str, events: DataFrame) -> None:
    """Merge one batch of the access log into the per-login session counter.

    `state_dir` holds an insert-only table of seen (login, session) pairs,
    the source of truth, and snapshots of the counter.  The batch's pairs
    are inserted first; the counters of the logins in the batch are then
    recounted from the seen pairs.  A session split across batches counts
    once, a re-merged batch changes nothing, and a merge interrupted between
    the two writes is completed by running it again.
    """
    seen_dir, counter_dir = f"{state_dir}/seen", f"{state_dir}/counter"
    pairs = events.select("user_name", "session_id").distinct()
    insert_new(spark, seen_dir, pairs, ["user_name", "session_id"])
    logins = pairs.select("user_name").distinct()
    seen = read_insert_only(spark, seen_dir, SEEN_SCHEMA)
    counts = (seen.join(logins, "user_name", "left_semi").groupBy("user_name")
              .agg(F.count(F.lit(1)).alias("sessions")))
    merge_snapshot(spark, counter_dir, counts, ["user_name"])


def access_counter(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-login session counter."""
    return latest_snapshot(spark, f"{state_dir}/counter", COUNTER_SCHEMA)
