"""Token totals of a corpus for every context limit, from one histogram of document lengths.

Documents are counted by encoded length, which needs one small row per length
however large the corpus is.  Suffix sums over that histogram then answer how
many documents and tokens lie beyond any limit and what truncation keeps.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.bpe import with_tokens
from claimscope.llm.columns import read_corpus_table
from claimscope.operators.checkpoints import checkpointed

# Suffix sums run within spans of this many lengths, and over the spans' totals.
SPAN_LENGTHS = 1024


def length_histogram(docs: DataFrame, text: str = "text", *, vocabulary: str | None = None) -> DataFrame:
    """`n_tokens`, `n_documents`: how many texts have each encoded length; null and empty texts have length 0."""
    counted = with_tokens(docs.select(F.col(text).alias("text")), vocabulary=vocabulary, ids_col=None,
                          count_col="n_tokens")
    return counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """The histogram with what each length would mean as a context limit.

    Adds `longer_documents`, `longer_tokens` (documents beyond the limit and all
    their tokens), `kept_tokens` (the corpus total when every document is cut at
    the limit), `lost_tokens`, and `share_within` (the share of documents that
    fit: the length is that quantile).  An empty corpus gives no rows.
    """
    span = F.floor(F.col("n_tokens") / SPAN_LENGTHS)
    # Both sums below read the histogram; the texts behind it should be encoded once.
    rows = histogram.transform(checkpointed).select("n_tokens", "n_documents", (F.col("n_tokens") * F.col("n_documents")).alias("tokens"),
                            span.alias("span"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # One row per span: the longest document's length bounds this table, not the corpus.
    spans = rows.groupBy("span").agg(F.sum("n_documents").alias("docs"), F.sum("tokens").alias("tokens")).select(
        "span", F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("tokens_after"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(everything).alias("all_docs"))
    later = Window.partitionBy("span").orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    so_far = Window.partitionBy("span").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = F.coalesce(F.sum("n_documents").over(later), F.lit(0))
    longer_tokens = F.coalesce(F.sum("tokens").over(later), F.lit(0))
    sums = rows.select("*", longer.alias("longer"), longer_tokens.alias("longer_tokens_here"),
                       F.sum("tokens").over(so_far).alias("tokens_so_far")).join(spans.drop("tokens"), "span")
    longer_documents = F.col("longer") + F.col("docs_after")
    beyond = F.col("longer_tokens_here") + F.col("tokens_after")
    cut = longer_documents * F.col("n_tokens")
    return sums.select("n_tokens", "n_documents", longer_documents.alias("longer_documents"),
                       beyond.alias("longer_tokens"), (F.col("tokens_before") + F.col("tokens_so_far") + cut)
                       .alias("kept_tokens"), (beyond - cut).alias("lost_tokens"),
                       (1 - longer_documents / F.col("all_docs")).alias("share_within"))


def kept_at(limits_table: DataFrame, limits: Sequence[int]) -> DataFrame:
    """`context`, `kept_tokens` for chosen context limits, which need not be lengths that occur."""
    spark = limits_table.sparkSession
    wanted = spark.createDataFrame([(int(x),) for x in limits], "context long")
    shorter = limits_table.join(F.broadcast(wanted), F.col("n_tokens") <= F.col("context"))
    # The longest length within the limit knows how many documents reach beyond it.
    last = shorter.groupBy("context").agg(F.max(F.struct("n_tokens", "kept_tokens", "longer_documents")).alias("at"))
    total = limits_table.agg(F.sum("n_documents").alias("all"))
    return wanted.join(last, "context", "left").join(F.broadcast(total)).select(
        "context", F.coalesce(F.col("at.kept_tokens") + F.col("at.longer_documents")
                              * (F.col("context") - F.col("at.n_tokens")), F.col("context") * F.col("all"), F.lit(0))
        .alias("kept_tokens"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lengths of a corpus folder's documents, with totals for each as a context limit."""
    return context_limits(length_histogram(read_corpus_table(spark, data_dir, "documents")))
