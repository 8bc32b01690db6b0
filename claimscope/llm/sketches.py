"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the k least hashes of a text's distinct shingles.  Sketches of
the parts of a text merge into the sketch of the whole, and two sketches
estimate resemblance, containment and the number of distinct shingles.
Everything is made of built-in column functions.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.columns import read_corpus_table

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48


def _hashed(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - HASH_BITS)


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a text: rising array<bigint>, shorter than k if there are fewer shingles.

    Words are runs without white space.  A text of fewer than `words` words is
    one shingle; a null text or one without words has an empty sketch.
    """
    hashes = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(own: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(own) - (words - 1)),
                           lambda i: _hashed(*[F.get(own, i + (j - 1)) for j in range(words)]))
        return F.when(F.size(own) >= words, runs).when(F.size(own) > 0, F.array(_hashed(own))) \
            .otherwise(F.array().cast("array<bigint>"))

    # A lambda over a one-element array names the word hashes, which are then computed once.
    found = F.element_at(F.transform(F.array(hashes), shingles), 1)
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def merge(one: Column, two: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(one, two)), 1, k)


def resemblance(one: Column, two: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the two shingle sets, 0 to 1; two empty sets are alike."""
    both = merge(one, two, k)
    shared = F.size(F.array_intersect(both, F.array_intersect(one, two)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(one: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(one) < k, F.size(one).cast("double")).otherwise(
        (k - 1) / ((F.element_at(one, -1) + 1) / float(1 << HASH_BITS)))


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of `part`'s shingles that `whole` has too, 0 to 1; an empty part is contained."""
    shared = resemblance(part, whole, k) * distinct_shingles(merge(part, whole, k), k)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, k)))


def sketch_text(one: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, of equal length, one after the other."""
    return F.array_join(F.transform(one, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def with_next(rows: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """`rows` with `columns` of the row that follows by `key`, a unique number; the first row follows the last.

    Rows are dealt into ranges of the key.  The first row of each range also goes
    to the range before it, so each range finds its successors by itself.  Only
    the ranges' first keys pass through the driver.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.col(key).cast("double").alias("key")).approxQuantile(
        "key", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    cuts = sorted(set(cuts))
    own_range = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<double>"),
                                lambda c: c <= F.col(key).cast("double")))
    firsts = sorted(rows.groupBy(own_range.alias("range")).agg(F.min(key)).collect())
    if not firsts:
        return rows.select("*", *[F.col(c).alias(prefix + c) for c in columns])
    goes_back = spark.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "_first long, _before int")
    dealt = rows.withColumn("_range", own_range).join(F.broadcast(goes_back), F.col(key) == F.col("_first"), "left")
    copies = F.when(F.col("_before").isNull(), F.array(F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range")))) \
        .otherwise(F.array(F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range")),
                           F.struct(F.lit(True).alias("copy"), F.col("_before").alias("range"))))
    spread = dealt.withColumn("_to", F.explode(copies))
    order = Window.partitionBy("_to.range").orderBy("_to.copy", key)
    found = spread.select(*rows.columns, "_to", *[F.lead(c).over(order).alias(prefix + c) for c in columns])
    return found.where(~F.col("_to.copy")).drop("_to")


def edit_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How a document's fingerprint reacts when its second half is replaced by the next document's beginning.

    Returns `doc_id`, `n_chars`, `edited_sha256`, both fingerprints, and the
    likeness of the document's fingerprint to that of the edited text and to the
    next document's.  Null texts count as empty.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "sketch", sketch(F.col("text")))
    paired = with_next(own, "doc_id", ["text", "sketch"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substr("text", F.lit(1), F.length("text") - half),
                                                  F.substr("next_text", F.lit(1), half)))
    done = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch", "next_sketch",
                         sketch(F.col("edited")).alias("edited_sketch"))
    return done.select("doc_id", "n_chars", "edited_sha256", sketch_text(F.col("sketch")).alias("fingerprint"),
                       sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of a corpus folder's documents and of their edited texts, with the likeness they show."""
    return edit_fingerprints(read_corpus_table(spark, data_dir, "documents"))
