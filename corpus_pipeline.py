"""Preparing a document corpus for language-model training, stage by stage.

Every stage works on all documents that the one before it kept.  Its result is
written as Parquet to the session's shared output folder and read again, so a
later stage never repeats an earlier one's work.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import bpe, decontamination, language_id, personal_data, similarity
from claimscope.llm.columns import read_corpus_table
from claimscope.operators.checkpoints import checkpointed
from claimscope.operators.picking import rows_without_keys
from claimscope.plans.output import job_dir, write_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set `lang` to the language found in the text and drop texts without any (null, empty, no letters).

    The model learns from the documents' own `lang` labels.  If there are no labels
    at all, there is nothing to tell languages apart by, and every document stays.
    """
    model = language_id.fit_on_sample(docs)
    if not model.languages:
        return docs
    found = language_id.with_language(docs, model, lang_col="_found", score_col="_share")
    return found.where(F.col("_found") != language_id.UNDETERMINED).withColumn("lang", F.col("_found")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    copies = similarity.similar_groups(docs).where("component_id < doc_id").select("doc_id").transform(checkpointed)
    return rows_without_keys(docs, copies, "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, at least as long as a window.

    Shorter items, such as a single word, occur in clean documents too and drop none.
    """
    found = decontamination.find_benchmark_passages(docs, read_corpus_table(spark, data_dir, "benchmark"), short_items=False)
    return docs.join(found.where(F.size("hit_words") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring `n_chars` up to date."""
    masked = personal_data.with_personal_data(docs, spans_col="_spans", masked_col="text")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens`; `text` is what the tokens decode to."""
    return bpe.with_tokens(docs, count_col="n_tokens", decoded_col="text")


STAGES = [
    ("language_id", identify_language),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder and return the last one's result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    folder = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
