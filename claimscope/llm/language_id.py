"""Language identification of mixed texts with a linear-chain conditional random field.

Every word of a text gets a language.  Its features are its character n-grams
(those at a word's edges are its affixes) and the word itself; learned
transitions between neighbouring words keep a text in one language until the
words speak against it.  Forward-backward gives each word's probabilities,
whose sum over the text tells the main language and its share.

The model is fitted on a bounded sample of labelled texts.  To learn where
languages change, training sequences are put together from passages of texts
in different languages.
"""
from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.bytescan import SpanHash, lower_ascii, utf8_column, word_spans
from claimscope.llm.columns import read_corpus_table, with_text_columns

# Labelled texts per language that a model is fitted on.
SAMPLE_TEXTS = 300
UNDETERMINED = "und"

FEATURE_BITS = 16
GRAM_SIZES = (3, 4)
SEQUENCE_WORDS = 48
BATCH_SEQUENCES = 256
TRAINING_STEPS = 150
RATE = 0.3
GROUP_BYTES = 1 << 20

_LOWER = lower_ascii()
_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True
_ANY_LETTER = regex.compile(r"\p{L}")


def _apart(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with blanks before each, so that no n-gram reaches from one into the next."""
    gap = max(GRAM_SIZES)
    sizes = np.diff(np.append(starts, len(data)))
    spaced = np.full(len(data) + gap * len(starts), 0x20, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(gap * np.arange(1, len(starts) + 1), sizes)] = data
    return spaced, starts + gap * np.arange(1, len(starts) + 1)


def _features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every word, n-gram numbers by byte, and lexicon numbers by word."""
    data = _LOWER[data]
    opens, closes = word_spans(data, _LETTER, starts)
    # One blank before and several after: n-grams that reach over a word's edge are affixes.
    plain = np.zeros(len(data) + 1 + max(GRAM_SIZES), np.uint32)
    plain[1:len(data) + 1] = np.where(_LETTER[data], data, 0)
    grams = np.empty((len(GRAM_SIZES), len(data) + 1), np.uint32)
    for row, size in enumerate(GRAM_SIZES):
        code = np.full(len(data) + 1, size, np.uint32)
        for i in range(size):
            code = code * np.uint32(0x01000193) ^ plain[i:i + len(data) + 1]
        code *= np.uint32(0x85EBCA6B)
        grams[row] = (code >> np.uint32(32 - FEATURE_BITS)) + np.uint32(row << FEATURE_BITS)
    words = SpanHash.of_bytes(data).spans(opens, closes) >> np.uint64(64 - FEATURE_BITS)
    return opens, closes, grams, words.astype(np.int64) + (len(GRAM_SIZES) << FEATURE_BITS)


@dataclass
class LanguageModel:
    """Weights by feature and language, and log scores of one language following another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every word's score per language, and the first word of each text."""
        data, starts = _apart(data, starts)
        opens, closes, grams, words = _features(data, starts)
        scores = self.weights[words]
        if len(opens):
            edges = np.empty(2 * len(opens), np.int64)
            edges[0::2], edges[1::2] = opens, closes
            for row in grams:
                # A word's n-grams begin at the blank before it (its place in `row`) and end inside it.
                scores += np.add.reduceat(self.weights[row], edges, axis=0)[0::2]
        return scores, np.append(np.searchsorted(opens, starts), len(opens))

    def word_probabilities(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Forward-backward over many texts at once, one word of each text per step."""
        local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-1e30))
        move = np.exp(self.transitions).astype(np.float32)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = bounds[:-1][order], sizes[order]
        longest = int(sizes[0]) if len(sizes) else 0
        live = np.searchsorted(-sizes, -np.arange(longest), side="left")
        ahead = np.empty_like(local)
        state = np.ones((int(live[0]) if longest else 0, local.shape[1]), np.float32)
        for step in range(longest):
            at = first[:live[step]] + step
            state = (state[:live[step]] @ move if step else state) * local[at]
            state /= state.sum(axis=1, keepdims=True)
            ahead[at] = state
        state = np.ones((0, local.shape[1]), np.float32)
        for step in range(longest - 1, -1, -1):
            # Texts whose last word this is join with an even outlook.
            state = np.concatenate([state, np.ones((live[step] - len(state), local.shape[1]), np.float32)])
            at = first[:live[step]] + step
            ahead[at] *= state
            state = (state * local[at]) @ move.T
            state /= state.sum(axis=1, keepdims=True)
        return ahead / ahead.sum(axis=1, keepdims=True)


def fit(texts: Sequence[str], languages: Sequence[str], steps: int = TRAINING_STEPS) -> LanguageModel:
    """Fit a model on labelled texts by stochastic gradient steps on the sequences' likelihood."""
    names = sorted(set(languages))
    count = len(names)
    weights = np.zeros(((len(GRAM_SIZES) + 1) << FEATURE_BITS, max(count, 1)), np.float32)
    model = LanguageModel(names, weights, np.zeros((max(count, 1),) * 2, np.float32))
    data, bounds = utf8_column(pa.array(texts, pa.large_string()))
    data, starts = _apart(data[bounds[0]:bounds[-1]], bounds[:-1] - bounds[0])
    opens, closes, grams, words = _features(data, starts)
    label = np.array([names.index(x) for x in languages], np.int64)
    owner = np.searchsorted(starts, opens, side="right") - 1
    pools = [np.flatnonzero(label[owner] == k) for k in range(count)]
    if count < 2:
        return model
    pick = np.random.Generator(np.random.PCG64(11))
    squares = np.full_like(weights, 1e-6)
    move_squares = np.full_like(model.transitions, 1e-6)
    half = SEQUENCE_WORDS // 2
    for _ in range(steps):
        # Each sequence: a passage in one language, then from a random place on one in another or the same.
        own = pick.integers(0, count, (BATCH_SEQUENCES, 2))
        own[pick.random(BATCH_SEQUENCES) < 0.5, 1] = -1
        own[:, 1] = np.where(own[:, 1] < 0, own[:, 0], own[:, 1])
        change = pick.integers(half // 2, SEQUENCE_WORDS, BATCH_SEQUENCES)
        place = np.arange(SEQUENCE_WORDS)
        truth = np.where(place < change[:, None], own[:, :1], own[:, 1:])
        begin = pick.random((BATCH_SEQUENCES, 2))
        chosen = np.empty(truth.shape, np.int64)
        for k in range(count):
            for side in (0, 1):
                rows = np.flatnonzero(own[:, side] == k)
                run = (begin[rows, side] * max(1, len(pools[k]) - SEQUENCE_WORDS)).astype(np.int64)[:, None] + place
                here = (place < change[rows, None]) == (side == 0)
                chosen[rows] = np.where(here, pools[k][run % len(pools[k])], chosen[rows])
        flat = chosen.ravel()
        sizes = closes[flat] - opens[flat]
        ends = np.cumsum(sizes)
        spots = np.arange(int(ends[-1])) - np.repeat(ends - sizes - opens[flat], sizes)
        word_of = np.repeat(np.arange(len(flat)), sizes)
        scores = weights[words[flat]]
        for row in grams:
            scores += np.add.reduceat(weights[row[spots]], ends - sizes, axis=0)
        expected, pairs = _expectations(scores.reshape(BATCH_SEQUENCES, SEQUENCE_WORDS, count), model.transitions)
        slope = (np.eye(count, dtype=np.float32)[truth] - expected).reshape(-1, count)
        seen = np.bincount((truth[:, :-1] * count + truth[:, 1:]).ravel(), minlength=count * count)
        features = np.concatenate([words[flat], *[row[spots] for row in grams]])
        shares = np.concatenate([slope, *[slope[word_of]] * len(grams)])
        step = np.stack([np.bincount(features, shares[:, k], len(weights)) for k in range(count)], axis=1) / len(flat)
        squares += step * step
        weights += (RATE * step / np.sqrt(squares)).astype(np.float32)
        moved = (seen.reshape(count, count) - pairs) / len(flat)
        move_squares += moved * moved
        model.transitions += (0.3 * RATE * moved / np.sqrt(move_squares)).astype(np.float32)
    return model


def _expectations(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities and expected transition counts of equally long sequences."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, back = np.empty_like(local), np.ones_like(local)
    state = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = state
    for t in range(1, local.shape[1]):
        state = (state @ move) * local[:, t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    pairs = np.zeros_like(move)
    for t in range(local.shape[1] - 2, -1, -1):
        later = local[:, t + 1] * back[:, t + 1]
        both = ahead[:, t, :, None] * move * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[:, t] = later @ move.T
        back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), pairs


def fit_on_sample(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model on up to `per_language` different texts of every language, chosen by a hash of the text.

    Null, empty and unlabelled texts teach nothing, and copies of a text teach no more than the text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0))
    coded = rows.withColumn("code", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("code"))
    chosen = coded.select("lang", "code").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    # A few hundred rows per language.
    sample = coded.join(F.broadcast(chosen), ["lang", "code"]).select("lang", "code", "text").distinct().orderBy(
        "lang", "code", "text").collect()
    return fit([r.text for r in sample], [r.lang for r in sample])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", *, lang_col: str = "lang_pred",
                  score_col: str = "score") -> DataFrame:
    """`docs` with each text's main language and the share of its words in it (0 to 1).

    A null text, or one without any letter, is `und` with score 0.  With equal
    shares the first language by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [(lang_col, T.StringType()), (score_col, T.DoubleType())]
    return with_text_columns(docs, text, fields, lambda: lambda column: _main_language(column, shared.value))


def _alike(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of a text column in groups of about `GROUP_BYTES`, texts of similar length together.

    A group takes as many steps as its longest text has words, so small groups, which
    need little memory, would be slow if each had a long text.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    order = np.argsort(sizes, kind="stable")
    group = np.cumsum(sizes[order], dtype=np.int64) // GROUP_BYTES
    return iter(np.split(order, np.flatnonzero(np.diff(group)) + 1))


def _main_language(column: pa.Array, model: LanguageModel) -> list[pa.Array]:
    names = np.full(len(column), UNDETERMINED, object)
    scores = np.zeros(len(column))
    for rows in _alike(column):
        data, bounds = utf8_column(column.take(pa.array(rows)))
        starts, ends = bounds[:-1], bounds[1:]
        found, first = model.word_scores(data, starts)
        chances = model.word_probabilities(found, first)
        sums = np.zeros((len(chances) + 1, chances.shape[1]))
        np.cumsum(chances, axis=0, out=sums[1:])
        totals = sums[first[1:]] - sums[first[:-1]]
        sizes = np.diff(first)
        best = totals.argmax(axis=1)
        share = totals[np.arange(len(best)), best] / np.maximum(sizes, 1)
        ascii_letters = np.add.reduceat(np.append(_LETTER[_LOWER[data]] & (data < 0x80), False).astype(np.int64),
                                        np.minimum(starts, len(data)))
        for i, (row, size) in enumerate(zip(rows.tolist(), sizes.tolist())):
            if size and model.languages and (
                    (ascii_letters[i] and ends[i] > starts[i])
                    or _ANY_LETTER.search(data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace"))):
                names[row] = model.languages[best[i]]
                # Sums over many texts differ in their last digits with the texts' order.
                scores[row] = min(1.0, round(float(share[i]), 5))
    return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document of a corpus folder, learned from three quarters of its labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_on_sample(docs.where(~held_out()))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
