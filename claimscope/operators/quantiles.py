"""Exact quantiles of groups of any size."""
from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.operators.checkpoints import checkpointed

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one timestamp to another, negative when `end` comes first."""
    def micros(c: Column | str) -> Column:
        return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))
    return micros(end) - micros(start)


def counted_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The number of rows `n` of every group and `value`, kept so that `df` is computed once."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).transform(checkpointed)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int],
                    width: int = MICROS_PER_HOUR, counted: bool = False) -> DataFrame:
    """Per group, the smallest `value` that at least the given percentage of its rows don't exceed.

    `value` is a whole number and `percents` maps result columns to percentages.
    Values are counted first, unless `df` is `counted` already (by `counted_values`),
    combined map-side.  A histogram with bins of `width`
    finds the bin that holds each quantile, and only the distinct values of that
    bin are put in order.  So no task sorts a whole group, however large it is.
    """
    counts = ((df if counted else counted_values(df, keys, value)).where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.col("n").alias("_n"))
              .withColumn("_bin", F.expr(f"_v div {width} - CAST(_v < 0 AS INT)")))
    group = Window.partitionBy(*keys)
    bins = (counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_n"))
            .select(*keys, "_bin", "_n", F.sum("_n").over(group).alias("_total"),
                    F.sum("_n").over(group.orderBy("_bin")).alias("_upto"))
            .select(*keys, "_bin", "_total", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto",
                    F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(percent).alias("percent"))
                                        for name, percent in percents.items()])).alias("_q"))
            .where((F.col("_upto") * 100 >= F.col("_total") * F.col("_q.percent"))
                   & (F.col("_before") * 100 < F.col("_total") * F.col("_q.percent")))
            .select(*keys, "_bin", "_total", "_before", "_q.name", "_q.percent"))
    within = Window.partitionBy(*keys, "name").orderBy("_v")
    reached = (counts.join(bins, [*keys, "_bin"])
               .withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
               .where(F.col("_upto") * 100 >= F.col("_total") * F.col("percent")))
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("name") == name, F.col("_v"))).alias(name)
                                        for name in percents])
