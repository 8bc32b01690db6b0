"""Idempotent merges into Parquet tables without deleting anything.

Two table shapes are used:

* **Insert-only tables** (claim lines, seen sessions): a merge appends the
  batch rows whose key is not in the table yet, so merging a batch twice
  adds nothing.  Only the key columns of the table are read to decide.
* **Snapshot tables** (counters, daily totals): small tables rewritten as a
  new snapshot folder per merge; readers take the newest complete snapshot.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimscope.plans.output import latest_complete, run_id


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def insert_new(spark: SparkSession, table_dir: str, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows of `batch` whose key the table lacks (one per key)."""
    fresh = batch.dropDuplicates(list(keys))
    if _exists(spark, table_dir):
        known = spark.read.schema(batch.schema).parquet(table_dir).select(*keys)
        fresh = fresh.join(known, list(keys), "left_anti")
    fresh.select(*batch.columns).write.mode("append").parquet(table_dir)


def read_insert_only(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """An insert-only table (empty with `schema` before the first merge)."""
    if not _exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


def latest_snapshot(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest complete snapshot of a snapshot table (empty before any)."""
    path = latest_complete(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _has_complete(spark: SparkSession, table_dir: str, prefix: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "-") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            return True
    return False


def merge_snapshot(spark: SparkSession, table_dir: str, updates: DataFrame,
                   keys: Sequence[str], name: str | None = None) -> None:
    """Write a new snapshot: the current rows with `updates` replacing equal keys.

    `name` (e.g. a stream's batch id) makes the merge idempotent: once a
    snapshot of that name is complete, merging it again writes nothing.  An
    interrupted write leaves an incomplete folder that readers skip.  The updates
    are used twice but computed once: a stream's batch may be costly.
    """
    if name and _has_complete(spark, table_dir, name):
        return
    folder = f"{table_dir}/{name + '-' if name else ''}{run_id()}"
    if latest_complete(spark, table_dir) is None:
        updates.write.parquet(folder)
        return
    updates = updates.persist()
    try:
        current = latest_snapshot(spark, table_dir, updates.schema)
        kept = current.join(updates.select(*keys), list(keys), "left_anti")
        kept.unionByName(updates).write.parquet(folder)
    finally:
        updates.unpersist()
