"""Cutting the lineage of intermediate tables with reliable checkpoints."""
from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the session a checkpoint folder if it has none.

    A session started with `spark.checkpoint.dir` has one already.  Otherwise it is
    `checkpoints` under `claimscope.output.dir`; a session on this machine alone may
    do without either and gets a new temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    root = spark.conf.get("claimscope.output.dir", None)
    if not folder and root:
        folder = root.rstrip("/") + "/checkpoints"
    if not folder and context.master.split("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir or claimscope.output.dir to a folder that all executors share")
    context.setCheckpointDir(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed now and kept in the checkpoint folder, where it outlives executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
