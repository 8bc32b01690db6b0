"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicon voters for single words, pattern
voters for word beginnings.  They are proposed from a bounded labelled sample.
A generative label model then estimates how accurate each voter is and how
strongly voters repeat each other, with the given label as one more fallible
voter.  A linear classifier trained on its posterior labels scores all texts.
"""
from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.bytescan import SpanHash, lower_ascii, text_blocks, word_spans
from claimscope.llm.columns import read_corpus_table, with_text_columns

# Labelled texts of either class that a model is fitted on.
SAMPLE_TEXTS = 2000
BEGINNINGS = (4, 5, 6)
MOST_VOTERS = 400
# A voter must fire in at least this many toxic texts, and in this share of them.
LEAST_TEXTS, LEAST_SHARE = 2, 0.01
LABEL_ACCURACY = 0.95
MODEL_ROUNDS = 20

_FILTER_BITS = 20
_LOWER = lower_ascii()
_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True


def _signs(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and sign (hash of a word or word beginning), each once; only signs in `known` if given."""
    if known is not None:
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[known >> np.uint64(64 - _FILTER_BITS)] = True
    rows, signs = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for block in text_blocks(column):
        data = _LOWER[block.data]
        opens, closes = word_spans(data, _LETTER, block.starts)
        owner = np.searchsorted(block.starts, opens, side="right") - 1 + block.first
        spans = SpanHash.of_bytes(data)
        for salt, size in enumerate((0, *BEGINNINGS)):
            long_enough = closes - opens > size if size else np.ones(len(opens), bool)
            start = opens[long_enough]
            found = spans.spans(start, start + size if size else closes) ^ np.uint64(salt * 0x5851F42D4C957F2D % (1 << 64))
            own = owner[long_enough]
            if known is not None and len(known):
                near = maybe[found >> np.uint64(64 - _FILTER_BITS)]
                found, own = found[near], own[near]
                sure = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
                found, own = found[sure], own[sure]
            order = np.lexsort((found, own))
            found, own = found[order], own[order]
            once = np.ones(len(found), bool)
            once[1:] = (found[1:] != found[:-1]) | (own[1:] != own[:-1])
            rows.append(own[once])
            signs.append(found[once])
    return np.concatenate(rows), np.concatenate(signs)


@dataclass
class ToxicityModel:
    """Known signs in rising order, the weight of each, and the score of a text without any."""

    signs: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, column: pa.Array) -> np.ndarray:
        totals = np.full(len(column), self.offset)
        if len(self.signs):
            rows, found = _signs(column, self.signs)
            totals += np.bincount(rows, self.weights[np.searchsorted(self.signs, found)], len(column))
        return 1 / (1 + np.exp(-np.clip(totals, -40, 40)))


def propose_voters(rows: np.ndarray, signs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The signs that separate the classes best: clearly more frequent in toxic texts."""
    names, place = np.unique(signs, return_inverse=True)
    toxic = np.bincount(place, labels[rows], len(names))
    clean = np.bincount(place, 1 - labels[rows], len(names))
    share, other = (toxic + 0.1) / (labels.sum() + 1), (clean + 0.1) / ((1 - labels).sum() + 1)
    pooled = (toxic + clean + 0.2) / (len(labels) + 2)
    gap = (share - other) / np.sqrt(pooled * (1 - pooled) * (1 / (labels.sum() + 1) + 1 / ((1 - labels).sum() + 1)))
    good = np.flatnonzero((toxic >= max(LEAST_TEXTS, LEAST_SHARE * labels.sum())) & (share > 8 * other) & (gap > 2.5))
    return np.sort(names[good[np.argsort(-gap[good], kind="stable")[:MOST_VOTERS]]])


def posterior_labels(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each text's probability of being toxic under the generative model of its votes.

    Given the true class, voters fire independently, except that voters which
    fire together in that class share one voice.  Expectation-maximisation starts
    from the given labels, which stay in play as a voter of fixed accuracy.
    """
    belief = labels.astype(float)
    told = np.where(labels == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    for _ in range(MODEL_ROUNDS):
        fires, voices = [], []
        for weight in (belief, 1 - belief):
            total = weight.sum() + 1e-9
            rate = (weight @ votes + 0.05) / (total + 1)
            centred = (votes - rate) * np.sqrt(weight)[:, None]
            spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
            alike = (centred.T @ centred) / np.outer(spread, spread)
            np.fill_diagonal(alike, 1)
            fires.append(rate)
            voices.append(1 / np.where(alike > 0.2, alike, 0).sum(axis=0))
        toxic, clean = fires
        voice = np.minimum(*voices)
        odds = np.log((belief.mean() + 1e-3) / (1 - belief.mean() + 1e-3)) + told
        odds = odds + votes @ (voice * np.log(toxic / clean)) + (1 - votes) @ (voice * np.log((1 - toxic) / (1 - clean)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _fit_linear(votes: np.ndarray, belief: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, with a small penalty on large weights."""
    weights, offset = np.zeros(votes.shape[1]), -1.0
    squares, offset_squares = np.full(votes.shape[1], 1e-6), 1e-6
    # Both classes weigh the same, however rare toxic texts are in the sample.
    balance = belief / max(belief.sum(), 1e-9) + (1 - belief) / max((1 - belief).sum(), 1e-9)
    balance /= balance.sum()
    for _ in range(steps):
        wrong = balance * (belief - 1 / (1 + np.exp(-np.clip(votes @ weights + offset, -30, 30))))
        step = wrong @ votes - 1e-5 * weights
        squares += step * step
        offset_squares += wrong.sum() ** 2
        weights += 0.3 * step / np.sqrt(squares)
        offset += 0.3 * wrong.sum() / np.sqrt(offset_squares)
    return weights, float(offset)


def fit(texts: Sequence[str | None], labels: Sequence[int]) -> ToxicityModel:
    """Fit a model on labelled texts (1: toxic, 0: not)."""
    truth = np.array(labels, np.int64)
    column = pa.array(texts, pa.large_string())
    nothing = ToxicityModel(np.empty(0, np.uint64), np.empty(0), -3.0)
    if not truth.sum() or truth.all():
        return nothing
    rows, signs = _signs(column)
    voters = propose_voters(rows, signs, truth)
    if not len(voters):
        return nothing
    rows, signs = _signs(column, voters)
    votes = np.zeros((len(truth), len(voters)), np.float32)
    votes[rows, np.searchsorted(voters, signs)] = 1
    return ToxicityModel(voters, *_fit_linear(votes, posterior_labels(votes, truth)))


def fit_on_sample(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  label: str = "toxic", per_class: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit a model on up to `per_class` labelled texts of either class, chosen by a hash of their id."""
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))
    chosen = [r for value in (0, 1)
              for r in marks.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()]
    if not chosen:
        return fit([], [])
    # At most 2 * per_class rows: small enough to send to every task.
    wanted = docs.sparkSession.createDataFrame([tuple(r) for r in chosen], marks.schema)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(wanted), "doc_id")
    sample = sorted(rows.collect(), key=lambda r: r.doc_id)
    return fit([r.text for r in sample], [r.label for r in sample])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the probability (0 to 1) that each text is toxic; null and empty texts get the lowest odds."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text, [(score_col, T.DoubleType())],
                             lambda: lambda column: [pa.array(shared.value.scores(column))])


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of a corpus folder, learned from four fifths of its labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    scored = with_toxicity(docs, fit_on_sample(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
