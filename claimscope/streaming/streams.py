"""Structured Streaming jobs over landing folders of export files.

Claim exports and access-log extracts land as Parquet files in folders;
each job reads its folder as a file stream (oldest file first), keeps its
progress and state in a checkpoint folder, and writes to an exactly-once
sink: the file sink's commit log for appended rows, or idempotent snapshot
merges (named by batch id) for aggregates.  Stopping and restarting a job
with the same checkpoint resumes after the last committed batch.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimscope.constants import ALERT_COLUMNS, CLAIM_COLUMNS, HIGH_VOLUME_MIN
from claimscope.operators.audit import flag_high_volume
from claimscope.plans.output import open_folders
from claimscope.sources.feeds import DAMAGE_FEED, SHORTAGE_FEED, conform_feed
from claimscope.sources.tables import RAW_SCHEMAS
from claimscope.streaming.tables import merge_snapshot


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stream runs in.

    A stateful stream keeps as many state partitions as the shuffle setting
    had when it first started, for its whole life.  Given `state_partitions`,
    the stream starts in a new session (same cluster, separate settings) with
    that setting, so the caller's session is left as it is.
    """
    if not state_partitions:
        return spark
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of raw export files as a stream (oldest file first)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def claim_stream(spark: SparkSession, damage_dir: str, shortage_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed claim lines of both feeds as one stream."""
    damage = conform_feed(read_landing(spark, damage_dir, "damage_claims", max_files_per_trigger),
                          DAMAGE_FEED)
    shortage = conform_feed(read_landing(spark, shortage_dir, "shortage_claims",
                                         max_files_per_trigger), SHORTAGE_FEED)
    return damage.select(*CLAIM_COLUMNS).unionByName(shortage.select(*CLAIM_COLUMNS))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_claims_load(spark: SparkSession, damage_dir: str, shortage_dir: str,
                            table_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Append conformed claim lines to the claims table as export files arrive.

    The file sink records every committed batch in the table's metadata log
    and the checkpoint records the files consumed, so a restart neither
    loses nor repeats lines.  Read the table with `spark.read.parquet`.
    """
    lines = claim_stream(spark, damage_dir, shortage_dir, max_files_per_trigger)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir)
              .partitionBy("kind"))
    # A stream keeps the settings that it is started with.
    with open_folders(spark):
        return _run(writer, available_now)


def stream_high_volume_alerts(spark: SparkSession, damage_dir: str, shortage_dir: str,
                              alerts_dir: str, checkpoint_dir: str,
                              min_quantity: float = HIGH_VOLUME_MIN,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Append critical-volume alerts to an alert table as claim lines arrive.

    The rule is per line, so the stream keeps no state; the file sink makes
    every alert appear exactly once across restarts.
    """
    alerts = flag_high_volume(claim_stream(spark, damage_dir, shortage_dir,
                                           max_files_per_trigger), min_quantity)
    writer = (alerts.select(*ALERT_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", alerts_dir))
    return _run(writer, available_now)


def _snapshot_sink(table_dir: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_snapshot(batch.sparkSession, table_dir, batch, keys, name=f"batch-{batch_id:012d}")
    return write


def stream_claims_by_day(spark: SparkSession, damage_dir: str, shortage_dir: str,
                         table_dir: str, checkpoint_dir: str,
                         watermark: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Maintain items and lines per (day, kind) as claim lines stream in.

    Each batch emits the new totals of the days it touched (update mode) and
    merges them into a snapshot table, so a late line updates its earlier
    day.  The state holds one row per day and kind, bounded by the calendar;
    pass `watermark` (e.g. '150 days') to also let Spark drop days that can
    no longer change.
    """
    spark = stream_session(spark, state_partitions)
    lines = claim_stream(spark, damage_dir, shortage_dir, max_files_per_trigger)
    dated = lines.where(F.col("occurred_at").isNotNull())
    if watermark:
        # The event time is the claim day's own midnight, so grouping by it is
        # grouping by day in any session time zone, and Spark can evict days
        # older than the watermark.
        daily = (dated.withColumn("_event", F.to_date("occurred_at").cast("timestamp"))
                 .withWatermark("_event", watermark)
                 .groupBy("_event", "kind")
                 .agg(F.sum("quantity").alias("items"), F.count(F.lit(1)).alias("claim_lines"))
                 .select(F.to_date("_event").alias("day"), "kind", "items", "claim_lines"))
    else:
        daily = (dated.groupBy(F.to_date("occurred_at").alias("day"), "kind")
                 .agg(F.sum("quantity").alias("items"), F.count(F.lit(1)).alias("claim_lines")))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_snapshot_sink(table_dir, ["day", "kind"])))
    return _run(writer, available_now)


def stream_access_counts(spark: SparkSession, log_dir: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Count distinct sessions per login continuously from access-log files.

    Repeated events are dropped by (login, session) in the stream's state,
    then sessions are counted per login; each batch merges the changed
    counts into a snapshot table.  No watermark: an event counts however
    late it arrives (the state store should be RocksDB at scale).
    """
    spark = stream_session(spark, state_partitions)
    events = read_landing(spark, log_dir, "access_log", max_files_per_trigger)
    counts = (events.select("user_name", "session_id").dropDuplicates(["user_name", "session_id"])
              .groupBy("user_name").agg(F.count(F.lit(1)).alias("sessions")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_snapshot_sink(table_dir, ["user_name"])))
    return _run(writer, available_now)
