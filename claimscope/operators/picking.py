"""Finding the few rows of a wide table whose keys are on a list, without moving the other rows.

A join by key would shuffle the whole table.  Instead the listed keys set bits in a
bitmap of fixed size, which every task gets, and only rows whose bit is set take part in
the exact join.  A longer list fills the bitmap: more rows join in vain, none is lost.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB of bits, in pieces as long as those of Spark's bitmap functions.
BITS = 1 << 26
PIECE = 32768


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may be in the same column of `keys`, and those whose key surely is not."""
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = F.pmod(place, F.lit(PIECE))
    pieces = keys.select(F.floor(place / PIECE).alias("_piece"), bit.alias("_bit")).groupBy("_piece").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = (rows.withColumn("_piece", F.floor(place / PIECE)).join(F.broadcast(pieces), "_piece", "left")
              .withColumn("_listed", F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))))
    return marked.where("_listed").select(rows.columns), marked.where("NOT _listed").select(rows.columns)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is in the same column of `keys`."""
    listed, _ = split_by_keys(rows, keys, key)
    return listed.join(keys.select(key), key, "left_semi")


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` is not in the same column of `keys`."""
    listed, others = split_by_keys(rows, keys, key)
    return others.unionByName(listed.join(keys.select(key), key, "left_anti"))
