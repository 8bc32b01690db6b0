"""Joining rows with one row per key when a few keys hold most of the rows."""
from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16
# So many keys, those with the most rows, are dealt; any other key holds less than one row in HOT_KEYS.
HOT_KEYS = 1000


def join_spread(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread_by: Sequence[str],
                how: str = "inner", salts: int = SALTS, counted: DataFrame | None = None,
                copy_all: bool = False) -> DataFrame:
    """Join `rows` with `per_key`, which has one row per key, over `salts` tasks for each hot key.

    The rows of a hot key are dealt by a hash of their columns `spread_by`, so a
    task that is run again sees the same rows, and every dealt part meets a
    copy of the key's row.  All other keys have a single copy.  Use it where `per_key`
    comes from an aggregate on the same keys: adaptive execution does not split such
    joins by itself.

    Hot keys are found by counting `rows`.  Where these are costly to compute, pass as
    `counted` a cheaper table that holds the same keys about as often.  With `copy_all`
    every key is dealt and nothing is counted, which is faster where `per_key` is narrow or small.
    """
    if copy_all:
        dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
        copies = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")
    # The order is total, so both sides agree on the hot keys even if they are found twice.
    hot = ((rows if counted is None else counted).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.desc("_n"), *keys).limit(HOT_KEYS)
           .select(*[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(keys)], F.lit(salts).alias("_salts")))

    def with_salts(df: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(hot[f"_hot_{i}"]) for i, k in enumerate(keys)])
        return df.join(F.broadcast(hot), same, "left").select(*[df[c] for c in df.columns], F.coalesce("_salts", F.lit(1)).alias("_salts"))

    dealt = with_salts(rows).withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.col("_salts")).cast("int")).drop("_salts")
    copies = with_salts(per_key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")
