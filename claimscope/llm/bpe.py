"""Byte-level BPE encoding and decoding by speculation and verification.

For every new word the longest vocabulary entries from left to right are a
first guess.  The guess is the true encoding exactly if no merge could have
crossed any of its token borders, which is checked for all adjacent pairs of
all new words at once.  Only the words that fail are merged step by step.
Results are remembered per word, as words repeat.
"""
from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.columns import read_corpus_table, with_text_columns

VOCABULARY_FILE = "byte_bpe_50k.json"
# Words kept in memory during a task; beyond it the memory of words starts afresh.
REMEMBERED_WORDS = 300_000
# Words, the first ones met, that a Python worker keeps for its next task.
KEPT_WORDS = 20_000
CHUNK_CHARS = 1 << 20

# The split pattern of the byte-level vocabularies, with white space as Unicode defines it.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NEVER = np.int64(1) << 40


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCodec:
    """Encodes text to token ids and back, for one vocabulary file of the `tokenizers` library."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile(
            "(" + "|".join(regex.escape(s) for s in sorted(self.specials, key=len, reverse=True)) + ")") \
            if self.specials else None
        self.vocab = vocab
        self.size = 1 + max([*vocab.values(), *self.specials.values()])
        # How a token came about: the place of its merge in the list (-1 for bytes) and its two halves.
        self.rank = np.full(self.size, -1, np.int64)
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for place, pair in enumerate(spec["model"]["merges"]):
            a, b = (bytes(letters[c] for c in half) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            made, one, two = vocab[a + b], vocab[a], vocab[b]
            self.merges[one, two] = (place, made)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = place, one, two
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_ranks = np.array([place for place, _ in self.merges.values()], np.int64)[order]
        self._longest: dict[bytes, int] = {}
        for token in vocab:
            self._longest[token[:2]] = max(self._longest.get(token[:2], 0), len(token))
        contents = [b""] * self.size
        for token, i in vocab.items():
            contents[i] = token
        for token, i in self.specials.items():
            contents[i] = token.encode()
        self._lengths = np.array([len(t) for t in contents], np.int64)
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(contents), np.uint8)
        self._known: dict[str, tuple[int, ...]] = {}

    def _guess(self, word: bytes) -> list[int]:
        out, at, vocab, end = [], 0, self.vocab, len(word)
        while at < end:
            size = min(self._longest.get(word[at:at + 2], 1), end - at)
            while (token := vocab.get(word[at:at + size])) is None:
                size -= 1
            out.append(token)
            at += size
        return out

    def _borders_hold(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether merging would leave each pair of neighbouring tokens as it is.

        The merges that made the two tokens are undone, latest first.  If at
        some point the parts that touch at the border have a merge that comes
        before the one just undone, merging would have crossed the border.
        """
        holds = np.ones(len(one), bool)
        todo = np.arange(len(one))
        one, two = one.copy(), two.copy()
        limit = np.full(len(one), _NEVER)
        while len(todo):
            keys = one * self.size + two
            at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
            crossed = np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NEVER) < limit
            holds[todo[crossed]] = False
            first, second = self.rank[one], self.rank[two]
            goes_on = ~crossed & ((first >= 0) | (second >= 0))
            undo_first = first > second
            # Equal merges run from left to right: one at the border precedes that of the right token only.
            limit = np.where(undo_first, first, second + 1)[goes_on]
            one, two = (np.where(undo_first, self.right[one], one)[goes_on],
                        np.where(undo_first, two, self.left[two])[goes_on])
            todo = todo[goes_on]
        return holds

    def _merge(self, word: bytes) -> list[int]:
        """The exact encoding, by applying the merges in their order."""
        tokens: list[int] = [self.vocab[word[i:i + 1]] for i in range(len(word))]
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        queue = [(merge[0], i, merge[1]) for i, pair in enumerate(zip(tokens, tokens[1:]))
                 if (merge := self.merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            place, i, made = heapq.heappop(queue)
            j = after[i]
            if tokens[i] < 0 or j < 0 or self.merges.get((tokens[i], tokens[j]), (-1,))[0] != place:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (merge := self.merges.get((tokens[a], tokens[b]))):
                    heapq.heappush(queue, (merge[0], a, merge[1]))
        return [t for t in tokens if t >= 0]

    def _learn(self, words: Sequence[str]) -> None:
        """Encode new words and remember them."""
        contents = [w.encode() for w in words]
        guesses = [self._guess(w) for w in contents]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(guesses)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = ~self._borders_hold(flat[inner], flat[inner + 1])
        for i in np.unique(owner[inner[wrong]]).tolist():
            guesses[i] = self._merge(contents[i])
        self._known.update(zip(words, map(tuple, guesses)))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text begins (one more bound than texts)."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        parts: list[list[str]] = []
        for text in texts:
            words: list[str] = []
            for piece in self._special_split.split(text) if self._special_split and text else [text or ""]:
                words += [piece] if piece in self.specials else _SPLIT.findall(piece)
            parts.append(words)
        known = self._known
        known.update({s: (i,) for s, i in self.specials.items()})
        new = {w for words in parts for w in words if w not in known}
        if new:
            self._learn(list(new))
        ids = [np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32) for words in parts]
        bounds = np.zeros(len(ids) + 1, np.int64)
        np.cumsum([len(x) for x in ids], out=bounds[1:])
        return np.concatenate([np.empty(0, np.int32), *ids]), bounds

    def forget(self) -> None:
        """Release most of the words met so far."""
        self._known = dict(islice(self._known.items(), KEPT_WORDS))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids between two bounds; bytes that are no UTF-8 become U+FFFD."""
        sizes = self._lengths[ids]
        ends = np.cumsum(sizes)
        data = self._bytes[np.arange(int(ends[-1]) if len(ends) else 0)
                           + np.repeat(self._offsets[ids] - (ends - sizes), sizes)].tobytes()
        cuts = np.append(0, ends)[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> BpeCodec:
    """The codec of a vocabulary definition; Python workers keep it between tasks."""
    return BpeCodec(definition)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _chunks(texts: list[str | None]) -> list[list[str | None]]:
    out: list[list[str | None]] = []
    size = CHUNK_CHARS
    for text in texts:
        if size >= CHUNK_CHARS:
            out.append([])
            size = 0
        out[-1].append(text)
        size += len(text or "")
    return out


def with_tokens(docs: DataFrame, text: str = "text", *, vocabulary: str | None = None, ids_col: str | None = "token_ids",
                count_col: str | None = None, decoded_col: str | None = None) -> DataFrame:
    """`docs` with its texts' token ids, their number, and the text decoded from them, as far as named.

    `vocabulary` is the content of a vocabulary file (see `read_vocabulary`).
    Special tokens of the vocabulary are recognised in the text.  Null and
    empty texts have no tokens and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    wanted = [(ids_col, T.ArrayType(T.IntegerType())), (count_col, T.LongType()), (decoded_col, T.StringType())]

    def start():
        bpe = codec(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            ids, sizes, decoded = [np.empty(0, np.int32)], [np.empty(0, np.int64)], []
            for texts in _chunks(column.to_pylist()):
                own, bounds = bpe.encode(texts)
                sizes.append(np.diff(bounds))
                if ids_col:
                    ids.append(own)
                if decoded_col:
                    decoded += bpe.decode(own, bounds)
            counts = np.concatenate(sizes)
            out = []
            if ids_col:
                bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
                out.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))))
            if count_col:
                out.append(pa.array(counts))
            if decoded_col:
                out.append(pa.array(decoded, pa.string()))
            return out

        return compute

    return with_text_columns(docs, text, [(name, kind) for name, kind in wanted if name], start,
                             finish=lambda: codec(shared.value).forget())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document of a corpus folder and decode it again.

    One row per document: its tokens, a digest of their ids, and a digest of the decoded text.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    done = with_tokens(docs, count_col="n_tokens", decoded_col="text")
    return done.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256)
                       .alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
