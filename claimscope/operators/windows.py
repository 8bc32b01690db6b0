"""Order-dependent building blocks that stay distributed.

* `running_total` is a global prefix sum that never funnels rows through one
  task: rows are range-partitioned on the sort keys, each partition sums
  locally, and only one row per partition (a bounded, broadcast table)
  carries the offsets.
* `first_per_key` keeps the first row of each key in two steps: the least
  position of each key, combined map-side, so a key holding a third of all rows
  leaves each map task as a single row; then the rows at these positions.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.checkpoints import checkpointed


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def running_total(df: DataFrame, order: Sequence[Column], value: str,
                  total_col: str = "running", position_col: str = "position",
                  grand_total_col: str | None = None) -> DataFrame:
    """Add an inclusive running sum of `value` and a 1-based position in `order`.

    `order` must be a total order (end it with a unique key).  Rows are range
    partitioned on `order` and checkpointed so that partition numbers are
    stable; per-partition sums and counts (one row per partition) give each
    partition's offset, and a window partitioned by partition number adds the
    local running sum.  No step holds more than one partition's rows.
    """
    parts = max(1, _num_partitions(df))
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id())
              .transform(checkpointed))
    offsets_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = (ranged.groupBy("_part")
             .agg(F.sum(value).alias("_part_sum"), F.count(F.lit(1)).alias("_part_rows"))
             .select("_part",
                     F.coalesce(F.sum("_part_sum").over(offsets_w), F.lit(0.0)).alias("_sum_before"),
                     F.coalesce(F.sum("_part_rows").over(offsets_w), F.lit(0)).alias("_rows_before"),
                     F.sum("_part_sum").over(Window.partitionBy()).alias("_grand")))
    local_w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.select(
        "*",
        F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_sum"),
        F.row_number().over(local_w).alias("_local_pos"))
    out = local.join(F.broadcast(stats), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_rows_before") + F.col("_local_pos")).cast("bigint").alias(position_col),
        (F.col("_sum_before") + F.col("_local_sum")).alias(total_col),
        *([F.col("_grand").alias(grand_total_col)] if grand_total_col else []))
    return out


def first_positions(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """The least `position` (a number) of every key: a hash aggregate over keys and numbers alone."""
    return df.groupBy(*keys).agg(F.min(position).alias(position))


def rows_at(df: DataFrame, places: DataFrame, position: str) -> DataFrame:
    """The rows of `df` at some positions, each with the other columns of `places`.

    Rows of one position are copies of each other, and one of them is kept.  The
    places are the side that is held in memory, so the rows of `df` are never sorted.
    """
    return df.join(places.hint("shuffle_hash"), position).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], position: Column) -> DataFrame:
    """One row per key: the one with the least `position`, a number that only copies of a row share.

    The winners are found among keys and numbers, and their other columns are fetched
    afterwards: wide rows take no part in the choice.
    """
    placed = df.withColumn("_position", position)
    winners = first_positions(placed, keys, "_position").select("_position")
    return rows_at(placed, winners, "_position").select(*df.columns)


def modal_value(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-null `value` per key; ties go to the lowest value.

    Rows are first counted per (key, value) with a map-side combined hash
    aggregate; the pick then runs over one row per distinct value of a key,
    so even a key holding a third of all rows costs only a handful of rows.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy(F.desc("_n"), F.asc(value))
    return (counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(*keys, F.col(value).alias(alias or value)))
