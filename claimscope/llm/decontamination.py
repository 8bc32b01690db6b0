"""Finding benchmark passages inside training documents by winnowing.

A passage counts when `window` consecutive words of a benchmark item (or all
words of a shorter item) stand in a document.  Both sides keep the least hash
of every `window` words' k-grams: two equal windows keep the same k-gram, so
every shared window shows up as a shared fingerprint.  Only windows whose
fingerprint the benchmark knows are compared in full, and overlapping hits
grow into the whole shared passage.

The benchmark is the query set.  It goes to the tasks in blocks of bounded
size, and each block is held against all documents; a benchmark of any size is
searched whole, at the price of one pass over the documents per block.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.bytescan import SpanHash, lower_ascii, sliding_argmin, text_blocks, word_spans
from claimscope.llm.columns import read_corpus_table, with_text_columns

WINDOW_WORDS = 10
GRAM_WORDS = 5
BENCHMARK_BLOCK_BYTES = 32 << 20

_LOWER = lower_ascii()
# Digits, letters and every byte of a character beyond ASCII make up words.
_WORD = np.zeros(256, bool)
_WORD[0x30:0x3A] = _WORD[0x61:0x7B] = _WORD[0x80:] = True


@dataclass
class _Words:
    """The word hashes of a block of texts and the first word of each text."""

    hashes: SpanHash
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray) -> _Words:
        data = _LOWER[data]
        opens, closes = word_spans(data, _WORD, starts)
        words = SpanHash.of_bytes(data).spans(opens, closes)
        return cls(SpanHash(words), np.append(np.searchsorted(opens, starts), len(opens)))

    def whole_windows(self, size: int) -> np.ndarray:
        """Positions at which `size` words lie inside one text."""
        total = len(self.hashes.prefix) - size
        inside = np.ones(max(total, 0), bool)
        for back in range(1, size):
            ends = self.bounds[1:-1] - back
            inside[ends[(ends >= 0) & (ends < total)]] = False
        return np.flatnonzero(inside)


@dataclass
class BenchmarkIndex:
    """Fingerprints and windows of some benchmark items, sorted for look-up."""

    window: int
    gram: int
    fingerprints: np.ndarray
    # By window length in words: sorted window hashes, and the item of each.
    windows: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    items: list[str] = field(default_factory=list)

    @classmethod
    def build(cls, ids: list[str], texts: list[str | None], window: int, gram: int,
              short_items: bool = True) -> BenchmarkIndex:
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        prints = [np.empty(0, np.uint64)]
        for block in text_blocks(pa.array(texts, pa.large_string())):
            words = _Words.of(block.data, block.starts)
            grams, least = words.hashes.grams(gram), sliding_argmin(words.hashes.grams(gram), window - gram + 1)
            at = words.whole_windows(window)
            prints.append(grams[least[at]])
            item = np.searchsorted(words.bounds[1:], at, side="right")
            found.setdefault(window, []).append((words.hashes.grams(window)[at], item + block.first))
            sizes = np.diff(words.bounds)
            for size in np.unique(sizes[(sizes > 0) & (sizes < window)]).tolist() if short_items else []:
                short = np.flatnonzero(sizes == size)
                found.setdefault(size, []).append(
                    (words.hashes.grams(size)[words.bounds[short]], short + block.first))
        windows = {}
        for size, parts in found.items():
            hashes, items = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((items, hashes))
            once = np.ones(len(order), bool)
            once[1:] = (np.diff(hashes[order]) != 0) | (np.diff(items[order]) != 0)
            windows[size] = hashes[order][once], items[order][once]
        return cls(window, gram, np.unique(np.concatenate(prints)), windows, ids)

    def search(self, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hits as (first word, number of words, item number), one per window and item."""
        starts, sizes, items = [], [], []
        for size, (hashes, owners) in self.windows.items():
            at = words.whole_windows(size)
            if not len(at) or not len(hashes):
                continue
            if size == self.window:
                grams = words.hashes.grams(self.gram)
                least = sliding_argmin(grams, size - self.gram + 1)[at]
                at = at[_is_in(grams[least], self.fingerprints)]
            own = words.hashes.grams(size)[at]
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            counts = high - low
            starts.append(np.repeat(at, counts))
            sizes.append(np.full(int(counts.sum()), size))
            items.append(owners[_ranges(low, counts)])
        join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return join(starts), join(sizes), join(items)


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for counts[i] numbers, for every i in turn."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - counts - first, counts)


def _benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, window: int, gram: int,
                      max_bytes: int, short_items: bool) -> Iterator[BenchmarkIndex]:
    ids: list[str] = []
    texts: list[str | None] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).where(
        F.col(text).isNotNull() & F.col(item_id).isNotNull())
    for ident, content in rows.toLocalIterator():
        ids.append(ident)
        texts.append(content)
        size += len(content)
        if size >= max_bytes:
            yield BenchmarkIndex.build(ids, texts, window, gram, short_items)
            ids, texts, size = [], [], 0
    yield BenchmarkIndex.build(ids, texts, window, gram, short_items)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                            gram: int = GRAM_WORDS, block_bytes: int = BENCHMARK_BLOCK_BYTES,
                            short_items: bool = True) -> DataFrame:
    """Per document: its words, the word positions inside benchmark passages, and the items these come from.

    Returns `doc_id`, `n_words` long, `hit_words` array<int> (positions, rising)
    and `items` array<string> (sorted, each once).  Null and empty texts have no
    words.  Items that are null or have a null id are left out; repeated items
    count once.  Other columns of either table play no part.  An item of fewer than
    `window` words is looked for as a whole, unless `short_items` is off.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = 0
    for index in _benchmark_blocks(benchmark, item_id, item_text, window, gram, block_bytes, short_items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        fields = [("n_words", T.LongType()), (f"hits{blocks}", T.ArrayType(T.IntegerType())),
                  (f"items{blocks}", T.ArrayType(T.StringType()))]
        found = with_text_columns(found, "text", fields, lambda s=shared: lambda column: _search_column(column, s.value))
        blocks += 1
    merged = lambda name: (F.array_sort(F.array_distinct(F.concat(*[f"{name}{i}" for i in range(blocks)])))
                           if blocks > 1 else F.col(f"{name}0"))
    return found.select("doc_id", "n_words", merged("hits").alias("hit_words"), merged("items").alias("items"))


def _search_column(column: pa.Array, index: BenchmarkIndex) -> list[pa.Array]:
    n_words, hit_words, items = [], [], []
    for block in text_blocks(column):
        words = _Words.of(block.data, block.starts)
        sizes = np.diff(words.bounds)
        n_words.append(sizes)
        own_hits: list[list[int]] = [[] for _ in sizes]
        own_items: list[list[str]] = [[] for _ in sizes]
        starts, lengths, owners = index.search(words)
        rows = np.searchsorted(words.bounds[1:], starts, side="right")
        order = np.argsort(rows, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(rows[order])) + 1) if len(order) else []:
            row = rows[part[0]]
            covered = np.unique(_ranges(starts[part], lengths[part])) - words.bounds[row]
            own_hits[row] = covered.tolist()
            own_items[row] = sorted({index.items[i] for i in np.unique(owners[part])})
        hit_words += own_hits
        items += own_items
    return [pa.array(np.concatenate([np.empty(0, np.int64), *n_words])), pa.array(hit_words, pa.list_(pa.int32())),
            pa.array(items, pa.list_(pa.string()))]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of a corpus folder stands in its benchmark.

    One row per document: words, words inside benchmark passages, the number of
    items they come from, a digest of those items' ids, and whether any was found.
    """
    found = find_benchmark_passages(read_corpus_table(spark, data_dir, "documents"),
                                    read_corpus_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
