"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The distinct words of a batch lie one after another in flat arrays of symbols.
Every round finds the pair of neighbours that merges first in each word, merges
all its occurrences from left to right at once, and closes the gaps.  Words
without any pair left are done and leave the arrays.

Merging occurrences together equals merging them one by one unless a merge
makes a pair that should have come before the remaining occurrences.  Words
where that happens (runs of spaces, as a rule) are merged again step by step.
"""
from __future__ import annotations

import codecs
import functools
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.bytescan import text_blocks
from claimscope.llm.columns import read_corpus_table, with_text_columns

MODEL_FILE = "piece_bpe_32k.model"
# Text encoded at a time, and ids decoded at a time: they bound a task's memory.
BLOCK_BYTES = 1 << 21
IDS_DECODED = 1 << 18

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
# Kinds of pieces, as model files number them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_NEVER = np.iinfo(np.int32).max
_SHIFT = 21


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at:at + size]
        at += size


class PieceCodec:
    """Encodes text to piece ids and back, for one model file of the `sentencepiece` library.

    It takes BPE models that keep texts as they are (no normalisation), put a space
    before them and spell unknown characters in bytes.  Other models are refused.
    """

    def __init__(self, model: bytes) -> None:
        fields = list(_fields(model))
        trainer = dict(_fields(next(v for f, v in fields if f == 2)))
        normal = dict(_fields(next(v for f, v in fields if f == 3)))
        rows = [dict(_fields(v)) for f, v in fields if f == 1]
        pieces = [row[1].decode() for row in rows]
        kinds = np.array([row.get(3, NORMAL) for row in rows])
        scores = np.array([struct.unpack("<f", row[2])[0] if 2 in row else 0.0 for row in rows])
        if (trainer.get(3) != 2 or not trainer.get(35) or trainer.get(24) or normal.get(2) or not normal.get(3, 1)
                or normal.get(4, 1) or not normal.get(5, 1) or np.isin(kinds, (USER_DEFINED, UNUSED)).any()
                or any(SPACE in p.lstrip(SPACE) for p in pieces)):
            raise ValueError("this model normalises texts, joins words or is no BPE model with bytes")
        self.size = len(pieces)
        ids = {p: i for i, p in enumerate(pieces) if kinds[i] == NORMAL}
        self._of_char = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self._of_char[ord(piece)] = i
        # Pairs that merge: what they make, and when (pieces of equal score merge at the same time).
        when = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        made = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p))
                if p[:k] in ids and p[k:] in ids}
        keys = np.array([a << _SHIFT | b for a, b in made], np.int64)
        by_key = np.argsort(keys)
        self._pairs = np.append(keys[by_key], np.int64(1) << 62)
        self._made = np.append(np.fromiter(made.values(), np.int32, len(made))[by_key], 0).astype(np.int32)
        self._when = np.append(when[self._made[:-1]], _NEVER).astype(np.int32)
        # Characters that stand side by side in some piece: nothing ever merges across other borders.
        inner = {(p[k - 1], p[k]) for p in ids for k in range(1, len(p))}
        self._inner = np.append(np.sort(np.array(
            [int(self._of_char[ord(a)]) << _SHIFT | int(self._of_char[ord(b)]) for a, b in inner], np.int64)),
            np.int64(1) << 62)
        self._inner_when, self._inner_made = self._look_up(self._inner >> _SHIFT, self._inner & (1 << _SHIFT) - 1)
        self._byte_ids = np.zeros(256, np.int32)
        contents = []
        for i, (piece, kind) in enumerate(zip(pieces, kinds.tolist())):
            if kind == BYTE:
                self._byte_ids[int(piece[3:5], 16)] = i
            contents.append(bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                            else UNKNOWN_TEXT.encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode())
        self._silent = kinds == CONTROL
        self._opens_with_space = np.array([p.startswith(SPACE) for p in pieces])
        self._lengths = np.array([len(c) for c in contents], np.int64)
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(contents), np.uint8)

    def _look_up(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair merges, and into what."""
        keys = one.astype(np.int64) << _SHIFT | two
        at = np.searchsorted(self._pairs, keys)
        found = self._pairs[at] == keys
        return np.where(found, self._when[at], _NEVER), self._made[at]

    def _merge_in_order(self, symbols: list[int]) -> list[int]:
        """Merge one word pair by pair: the earliest merge first, the leftmost of equal ones."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        when, made = (x.tolist() for x in self._look_up(np.array(symbols[:-1]), np.array(symbols[1:])))
        queue = [(t, i, symbols[i], symbols[i + 1], m) for i, (t, m) in enumerate(zip(when, made)) if t != _NEVER]
        heapq.heapify(queue)
        while queue:
            _, i, one, two, result = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != one or j < 0 or symbols[j] != two:
                continue
            symbols[i], symbols[j], after[i] = result, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    key = symbols[a] << _SHIFT | symbols[b]
                    at = int(np.searchsorted(self._pairs, key))
                    if self._pairs[at] == key:
                        heapq.heappush(queue, (int(self._when[at]), a, symbols[a], symbols[b], int(self._made[at])))
        return [s for s in symbols if s >= 0]

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, when: np.ndarray,
               made: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words that begin at `starts`; their symbols in a row, and how many each has.

        `when` and `made` tell for every symbol when it merges with the next, and into what.
        """
        original, bounds = symbols, np.append(starts, len(symbols))
        owner = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(bounds))
        redo = np.zeros(len(starts), bool)
        done_symbols, done_owners = [symbols[:0]], [owner[:0]]
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.repeat(np.minimum.reduceat(when, first), np.diff(np.append(first, len(owner))))
            done = least == _NEVER
            if done.any():
                done_symbols.append(symbols[done])
                done_owners.append(owner[done])
                symbols, owner, when, made, least = (x[~done] for x in (symbols, owner, when, made, least))
            hits = np.flatnonzero(when == least)
            # Overlapping occurrences stand side by side: every other one merges, from the left.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            offset = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[offset % 2 == 0]
            limit, word = when[hits], owner[hits]
            symbols = symbols.copy() if symbols is original else symbols
            symbols[hits] = made[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            symbols, owner, when, made = (x[stays] for x in (symbols, owner, when, made))
            hits = hits - np.arange(len(hits))
            again = np.zeros(len(word), bool)
            for left in (hits - 1, hits):
                ok = (left >= 0) & (left + 1 < len(symbols))
                ok[ok] = owner[left[ok]] == owner[left[ok] + 1]
                rank = np.full(len(hits), _NEVER, np.int32)
                rank[ok], made[left[ok]] = self._look_up(symbols[left[ok]], symbols[left[ok] + 1])
                own = (left >= 0) & (owner[np.maximum(left, 0)] == word) if len(owner) else ok
                when[left[own]] = rank[own]
                again |= rank <= limit
            if again.any():
                redo[word[again]] = True
        owner, symbols = np.concatenate(done_owners), np.concatenate(done_symbols)
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], symbols[order]
        if redo.any():
            keep = ~redo[owner]
            rows = np.flatnonzero(redo)
            exact = [self._merge_in_order(original[bounds[i]:bounds[i + 1]].tolist()) for i in rows.tolist()]
            owner = np.concatenate([owner[keep], np.repeat(rows, [len(x) for x in exact]).astype(owner.dtype)])
            symbols = np.concatenate([symbols[keep], *[np.array(x, np.int32) for x in exact]])
            order = np.argsort(owner, kind="stable")
            owner, symbols = owner[order], symbols[order]
        return symbols, np.bincount(owner, minlength=len(starts))

    def _encode_words(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has.  A word begins with its spaces."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        chars = np.frombuffer(data.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbols = self._of_char[chars]
        before = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets - offsets[0]]
        # Words fall into parts that no merge can join.
        keys = symbols[:-1].astype(np.int64) << _SHIFT | symbols[1:]
        at = np.searchsorted(self._inner, keys)
        cut = np.append(self._inner[at] != keys, True)
        cut[before[1:] - 1] = True
        when = np.where(cut, _NEVER, np.append(self._inner_when[at], _NEVER))
        starts = np.append(0, np.flatnonzero(cut)[:-1] + 1)
        ids, counts = self._merge(symbols, starts, when, np.append(self._inner_made[at], 0))
        counts = np.add.reduceat(counts, np.searchsorted(starts, before[:-1]))
        strange = np.flatnonzero(ids >= self.size)
        if len(strange):
            spelled = np.frombuffer((ids[strange] - self.size).astype(np.uint32).tobytes().decode("utf-32-le").encode(),
                                    np.uint8)
            sizes = np.ones(len(ids), np.int64)
            sizes[strange] = np.diff(np.append(np.flatnonzero((spelled & 0xC0) != 0x80), len(spelled)))
            owner = np.repeat(np.arange(len(counts)), counts)
            counts = np.bincount(np.repeat(owner, sizes), minlength=len(counts))
            place = np.repeat(ids >= self.size, sizes)
            ids = np.repeat(ids, sizes)
            ids[place] = self._byte_ids[spelled]
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins (one more bound than texts)."""
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), empty), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for block in text_blocks(texts, BLOCK_BYTES):
            if not len(block.data):
                sizes.append(np.zeros(len(block.starts), np.int64))
                continue
            space = block.data == 0x20
            opens = space.copy()
            opens[1:] &= ~space[:-1]
            opens[block.starts[block.starts < block.ends]] = True
            first = np.flatnonzero(opens)
            words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [
                None, pa.py_buffer(np.append(first, len(block.data))), pa.py_buffer(np.ascontiguousarray(block.data))])
            coded = words.dictionary_encode()
            own, counts = self._encode_words(coded.dictionary)
            word = coded.indices.to_numpy()
            many = counts[word]
            ends = np.cumsum(many)
            begin = np.cumsum(counts) - counts
            ids.append(own[np.arange(int(ends[-1])) + np.repeat(begin[word] - (ends - many), many)])
            at = np.append(0, ends)[np.append(np.searchsorted(first, block.starts), len(first))]
            sizes.append(np.diff(at))
        return np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(sizes)))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids between two bounds; every byte that is no UTF-8 becomes U+FFFD."""
        out: list[str] = []
        while len(out) < len(bounds) - 1:
            end = int(np.searchsorted(bounds, bounds[len(out)] + IDS_DECODED, side="right"))
            own = bounds[len(out):max(end, len(out) + 2)]
            out += self._decode(ids[own[0]:own[-1]], own - own[0])
        return out

    def _decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        sizes = self._lengths[ids]
        ends = np.cumsum(sizes)
        data = self._bytes[np.arange(int(ends[-1]) if len(ends) else 0)
                           + np.repeat(self._offsets[ids] - (ends - sizes), sizes)].tobytes()
        cuts = np.append(0, ends)[bounds]
        # The space that encoding puts before a text goes again.
        heard = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
        first = heard[np.searchsorted(heard, bounds[:-1])]
        spaced = first < bounds[1:]
        spaced[spaced] = self._opens_with_space[ids[first[spaced]]]
        return [data[a:b].decode("utf-8", "each_byte_replaced")
                for a, b in zip((cuts[:-1] + spaced).tolist(), cuts[1:].tolist())]


def _replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte_replaced", _replace_each_byte)


@functools.lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model; Python workers keep it between tasks."""
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """The content of a model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, text: str = "text", *, model: bytes | None = None, ids_col: str | None = "piece_ids",
                count_col: str | None = None, decoded_col: str | None = None) -> DataFrame:
    """`docs` with its texts' piece ids, their number, and the text decoded from them, as far as named.

    `model` is the content of a model file (see `read_model`).  No begin or end ids
    are added, and names of control pieces inside a text are ordinary text.  Null and
    empty texts have no ids and decode to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or read_model())
    wanted = [(ids_col, T.ArrayType(T.IntegerType())), (count_col, T.LongType()), (decoded_col, T.StringType())]

    def start():
        pieces = piece_codec(shared.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            ids, bounds = pieces.encode(column)
            out = []
            if ids_col:
                out.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)))
            if count_col:
                out.append(pa.array(np.diff(bounds)))
            if decoded_col:
                out.append(pa.array(pieces.decode(ids, bounds), pa.string()))
            return out

        return compute

    return with_text_columns(docs, text, [(name, kind) for name, kind in wanted if name], start)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document of a corpus folder in pieces and decode it again.

    One row per document: its pieces, a digest of their ids, and a digest of the decoded text.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    done = with_pieces(docs, count_col="n_tokens", decoded_col="text")
    return done.select("doc_id", "n_tokens", F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256)
                       .alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
