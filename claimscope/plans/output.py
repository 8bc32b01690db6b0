"""Where jobs write their tables.

Outputs go to a shared folder: the `claimscope.output.dir` setting when the
session has one, else a `claimscope` folder inside the session's
`spark.checkpoint.dir` (the folder the cluster shares for checkpoints).
Every run writes into a new folder, so no job ever deletes earlier output;
readers take the newest complete run.
"""
from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    root = spark.conf.get("claimscope.output.dir", None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            raise RuntimeError("set claimscope.output.dir or spark.checkpoint.dir to a shared folder")
        root = base.rstrip("/") + "/claimscope"
    return root.rstrip("/")


def run_id() -> str:
    """A new, time-ordered name for one run's output folder."""
    return f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for this run of `job`: <root>/<job>/<run id>."""
    return f"{output_root(spark)}/{job}/{run_id()}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as a Parquet table at a new `path` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


@contextmanager
def open_folders(spark: SparkSession, folders: int = 64) -> Iterator[None]:
    """Let tasks that write into a folder per value keep so many files open at once.

    Otherwise Spark sorts all rows by their folder first, which spills wide rows to
    disk.  A task that meets more folders sorts the rest of its rows.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(folders))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of input files.

    Any new, removed or rewritten input file changes the digest.  Spark lists the
    files and sums up their states; their contents are not read.
    """
    present = [path for path in sorted(paths) if (found := _fs(spark, path))[1].exists(found[0])]
    state: tuple = (0, 0)
    if present:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
                 .select("path", "length", "modificationTime"))
        state = tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())
    return hashlib.sha256(repr((sorted(paths), present, state)).encode()).hexdigest()[:20]


def latest_complete(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The newest run folder under `folder` that holds `marker`, which a finished write leaves."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    runs = sorted((s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    jvm = spark.sparkContext._jvm
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/{marker}")):
            return run
    return None
