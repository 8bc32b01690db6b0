"""Removing long passages that an earlier document, or an earlier place, already holds.

A byte goes if a string of `length` bytes covers it that also starts earlier in
the corpus.  Texts are cut into segments at content-defined marks, so that equal
strings fall into segments with equal marks wherever they lie:

0. A sample of the documents shows which strings are common.  A mark is the rarest
   choice that a string offers, so a sentence that many documents hold in different
   surroundings does not bring all of them together.
1. Segments meet by mark.  Copies of a whole segment are told by a digest, and
   all but the earliest go.  Segments that share a mark but differ may still
   share strings; only the earliest copy of each is looked at further.
2. The texts of those segments form one small, repetitive collection per part of
   the corpus.  Each part gets a run-length index: a Burrows-Wheeler transform
   whose runs carry a suffix sample and its longest match.  Streaming over the text
   from sample to sample gives every position's matching statistics, and strings
   that match over the full length go, except the earliest.
3. Documents meet the spans found for them and lose the covered bytes.

Rows between the steps are packed arrays, dealt by mark or by document.
"""
from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.bytescan import SpanHash, sliding_argmin, text_blocks
from claimscope.llm.columns import read_corpus_table
from claimscope.operators.checkpoints import checkpointed

REPEAT_BYTES = 100
GRAM_BYTES = 44
# Parts of the index for each shuffle partition; an index needs about 150 bytes of memory per byte of text.
INDEX_PARTS = 4
# One document in so many is looked at for common strings; those seen this often there count as common.
SAMPLE_ONE_IN = 1024
COMMON_TIMES = 4
MOST_COMMON = 1 << 20

_SPANS = "part int, open boolean, docs binary, starts binary, ends binary, marks binary"
_Spans = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
_KINDS = (np.int64, np.uint32, np.uint32, np.uint32)
# How much longer than the least length a segment is: less than that length again.
_MORE = np.uint16


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts])


def _cuts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.append(np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])[:len(sorted_keys)]), len(sorted_keys))


def _packed(part: np.ndarray, columns: list[np.ndarray], names: list[str], **fixed: pa.Scalar) -> pa.RecordBatch:
    """One row per part, with the values of each column as bytes."""
    order = np.argsort(part, kind="stable")
    cuts = _cuts(part[order])
    arrays = [pa.array(part[order][cuts[:-1]].astype(np.int32))]
    arrays += [pa.repeat(value, len(cuts) - 1) for value in fixed.values()]
    for column in columns:
        own = column[order]
        arrays.append(pa.array([own[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *fixed, *names])


def _unpacked(column: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column if x.is_valid]


@dataclass(frozen=True)
class CommonGrams:
    """Hashes of common grams in rising order, and the power of two that their number in the sample reaches."""

    grams: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, times: np.ndarray) -> CommonGrams:
        order = np.argsort(grams)
        return cls(grams[order], np.log2(times[order]).astype(np.uint64))

    def rarest_first(self, grams: np.ndarray) -> np.ndarray:
        """Keys that put rare grams before common ones, and equally common ones in the order of their hashes."""
        keys = grams >> np.uint64(6)
        if len(self.grams):
            known = np.zeros(1 << 20, bool)
            known[self.grams >> np.uint64(44)] = True
            at = np.flatnonzero(known[grams >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
            found = self.grams[place] == grams[at]
            keys[at[found]] |= self.levels[place[found]] << np.uint64(58)
        return keys


def _count_grams(batches: Iterable[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            grams, times = np.unique(SpanHash.of_bytes(block.data).grams(gram), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times)], names=["gram", "times"])


def common_grams(docs: DataFrame, gram: int, one_in: int = SAMPLE_ONE_IN) -> CommonGrams:
    """The common grams of `docs`.  They only steer the choice of marks; any sample leads to the same result."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
    found = (sample.mapInArrow(lambda b: _count_grams(b, gram), "gram long, times long")
             .groupBy("gram").agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON_TIMES)
             .orderBy(F.desc("times"), "gram").limit(MOST_COMMON).toArrow())
    return CommonGrams.of(found["gram"].to_numpy().view(np.uint64), found["times"].to_numpy())


def _segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, gram: int,
              common: CommonGrams) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same mark: text number, first and last start, mark and digest."""
    inside = np.zeros(len(data) + 1, np.int32)
    long_enough = ends - starts >= length
    np.add.at(inside, starts[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    spans = SpanHash.of_bytes(data)
    grams = spans.grams(gram)
    mark = sliding_argmin(common.rarest_first(grams), length - gram + 1)[at] if len(at) else at
    cuts = np.append(np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (np.diff(at) != 1))[:len(at)]), len(at))
    first, last = at[cuts[:-1]], at[cuts[1:] - 1]
    return (np.searchsorted(starts, first, side="right") - 1, first, last, grams[mark[cuts[:-1]]],
            spans.spans(first, last + length))


def _mark_texts(batches: Iterable[pa.RecordBatch], length: int, gram: int, parts: int,
                common: CommonGrams) -> Iterator[pa.RecordBatch]:
    """Segments dealt by mark; those with an earlier copy in their batch are settled and dealt by document, without a mark."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        found: list[list[np.ndarray]] = [[] for _ in range(5)]
        for block in text_blocks(batch.column(1)):
            # Empty texts share their start with the next one.
            full = block.ends > block.starts
            text, first, last, mark, digest = _segments(block.data, block.starts[full], block.ends[full], length, gram, common)
            own = np.flatnonzero(full)[text]
            for column, values in zip(found, (ids[own + block.first], (first - block.starts[own]).astype(np.uint32),
                                              (last - first).astype(_MORE), mark, digest), strict=True):
                column.append(values)
        docs, first, more, mark, digest = map(_joined, found, (np.int64, np.uint32, _MORE, np.uint64, np.uint64))
        order = np.lexsort((first, docs, digest))
        docs, first, more, mark, digest = (c[order] for c in (docs, first, more, mark, digest))
        new = np.append(True, digest[1:] != digest[:-1])[:len(digest)]
        names = ["docs", "starts", "more", "marks", "digests"]
        yield _packed((mark[new] % np.uint64(parts)).astype(np.int32),
                      [docs[new], first[new], more[new], (mark[new] >> np.uint64(32)).astype(np.uint32), digest[new]], names)
        none = pa.scalar(None, pa.binary())
        yield _packed(docs[~new] % parts, [docs[~new], first[~new], more[~new]], names[:3],
                      marks=none, digests=none).select(["part", *names])


def _spans_by_document(spans: _Spans, parts: int, opened: bool) -> pa.RecordBatch:
    return _packed(spans[0] % parts, [c.astype(k) for c, k in zip(spans, _KINDS, strict=True)],
                   ["docs", "starts", "ends", "marks"], open=pa.scalar(opened))


def _compare_segments(batches: Iterable[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Spans of copied segments, and open segments whose mark has others with different text."""
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    for batch in batches:
        settled = batch.filter(batch.column(4).is_null())
        if settled.num_rows:
            docs, first, more = (_joined(_unpacked(settled.column(i + 1), kind), kind)
                                 for i, kind in enumerate((np.int64, np.uint32, _MORE)))
            yield _spans_by_document((docs, first, first + more + np.uint32(length), np.zeros(len(docs), np.uint32)), parts, False)
        batch = batch.filter(batch.column(4).is_valid())
        for i, kind in enumerate((np.int64, np.uint32, _MORE, np.uint32, np.uint64)):
            columns[i] += _unpacked(batch.column(i + 1), kind)
    docs, first, more, mark, digest = map(_joined, columns, (np.int64, np.uint32, _MORE, np.uint32, np.uint64))
    del columns
    order = np.lexsort((first, docs, digest, mark))
    docs, first, more, mark, digest = (c[order] for c in (docs, first, more, mark, digest))
    end = first + more + np.uint32(length)
    new_mark = np.append(True, mark[1:] != mark[:-1])[:len(mark)]
    earliest = new_mark | np.append(True, digest[1:] != digest[:-1])[:len(mark)]
    group = np.cumsum(new_mark) - 1
    several = np.bincount(group, earliest, minlength=1)[group] > 1 if len(group) else group.astype(bool)
    for opened, rows in ((False, ~earliest), (True, earliest & several)):
        yield _spans_by_document((docs[rows], first[rows], end[rows], mark[rows]), parts, opened)


def _meet_documents(docs: DataFrame, spans: DataFrame, parts: int) -> DataFrame:
    """Documents and the packed spans found for them in the same partitions, spans first."""
    own = docs.select(F.pmod("doc_id", F.lit(parts)).cast("int").alias("part"), "doc_id", "text")
    none = F.lit(None).cast("binary")
    both = own.select("*", *[none.alias(c) for c in ("docs", "starts", "ends", "marks")]).unionByName(
        spans.select("part", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
                     "docs", "starts", "ends", "marks"))
    return both.repartition(parts, "part").sortWithinPartitions(F.col("doc_id").isNotNull()).drop("part")


def _documents_with_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, _Spans, np.ndarray]]:
    """Batches of document ids and texts, all spans by document, and each document's place in them."""
    waiting: list[list[np.ndarray]] = [[] for _ in _KINDS]
    spans: _Spans | None = None
    for batch in batches:
        is_doc = batch.column(0).is_valid()
        for i, kind in enumerate(_KINDS):
            waiting[i] += _unpacked(batch.column(i + 2), kind)
        rows = batch.filter(is_doc)
        if not rows.num_rows:
            continue
        if spans is None:
            columns = [_joined(c, k) for c, k in zip(waiting, _KINDS, strict=True)]
            order = np.lexsort((columns[1], columns[0]))
            spans = tuple(c[order] for c in columns)
        ids = rows.column(0).to_numpy(zero_copy_only=False)
        places = np.stack([np.searchsorted(spans[0], ids), np.searchsorted(spans[0], ids, side="right")])
        yield ids, rows.column(1), spans, places


def _fetch_segments(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The texts of open segments, dealt by mark."""
    for ids, texts, spans, places in _documents_with_spans(batches):
        for block in text_blocks(texts):
            low, high = places[:, block.first:block.first + len(block.starts)]
            counts = high - low
            rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
            base = np.repeat(block.starts, counts)
            docs, first, end, mark = (c[rows] for c in spans)
            part = mark % np.uint32(parts)
            order = np.argsort(part, kind="stable")
            docs, first, end, mark, part, base = (c[order] for c in (docs, first, end, mark, part, base))
            sizes = (end - first).astype(np.int64)
            ends = np.cumsum(sizes)
            data = block.data[np.arange(int(sizes.sum())) + np.repeat(base + first - (ends - sizes), sizes)]
            cuts, bounds = _cuts(part), np.append(0, ends)
            columns = [[c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for c in (docs, first, end)]
            columns.append([data[bounds[a]:bounds[b]].tobytes() for a, b in zip(cuts, cuts[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]].astype(np.int32)),
                                              *[pa.array(c, pa.binary()) for c in columns]],
                                             names=["part", "docs", "starts", "ends", "texts"])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by sorting on prefixes of doubling length."""
    count = len(text)
    padded = np.zeros(count + 8, np.uint64)
    padded[:count] = text.astype(np.uint64) + np.uint64(1)
    key = np.zeros(count, np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | padded[i:count + i]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])[:count]
    rank = np.zeros(count + 1, np.int64)
    # A suffix's rank is the place of the first suffix that it ties with, counted from 1; 0 is the end.
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(count), 0)) + 1
    depth = 7
    while True:
        tied = ~new | ~np.append(new[1:], True)
        place = np.flatnonzero(tied[:count])
        if not len(place):
            return order
        some = order[place]
        after = rank[np.minimum(some + depth, count)]
        by = np.lexsort((after, rank[some]))
        some, after, group = some[by], after[by], rank[some][by]
        order[place] = some
        fresh = np.append(True, (group[1:] != group[:-1]) | (after[1:] != after[:-1]))
        new[place] = fresh
        rank[some] = np.maximum.accumulate(np.where(fresh, place, 0)) + 1
        depth *= 2


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform with samples at its runs.

    `letters` and `lengths` are the runs.  For each run, `samples` has the text
    position of its first suffix in rising order of positions, and `matches` how
    far that suffix agrees with the one sorted just before it.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.order = suffix_array(text)
        before = np.append(-1, text.astype(np.int16))[self.order]
        heads = _cuts(before)
        self.letters, self.lengths = before[heads[:-1]], np.diff(heads)
        samples = self.order[heads[:-1]]
        previous = np.where(heads[:-1] > 0, self.order[heads[:-1] - 1], -1)
        by_place = np.argsort(samples)
        self.samples = samples[by_place]
        self.matches = self._agreement(text, self.samples, previous[by_place])

    @staticmethod
    def _agreement(text: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of the common beginning of two suffixes, by bisection over span hashes."""
        spans = SpanHash.of_bytes(text)
        low = np.zeros(len(one), np.int64)
        high = np.where(two < 0, 0, len(text) - np.maximum(one, two))
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = (two >= 0) & (spans.spans(one, one + middle) == spans.spans(np.maximum(two, 0), np.maximum(two, 0) + middle))
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def matching_statistics(self, count: int) -> np.ndarray:
        """For every text position, how far its suffix agrees with the one sorted just before it.

        Inside a run both suffixes have the same letter before them, so the
        match of the next text position is shorter by one; only samples start anew.
        """
        gaps = np.diff(np.append(self.samples, count))
        return np.repeat(self.matches + self.samples, gaps) - np.arange(count)


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of `length` bytes at each position also starts earlier in `text`."""
    if not len(text):
        return np.zeros(0, bool)
    index = RunLengthIndex(text)
    match = index.matching_statistics(len(text))[index.order]
    groups = np.flatnonzero(np.append(True, match[1:] < length))
    earliest = np.minimum.reduceat(index.order, groups)
    out = np.empty(len(text), bool)
    out[index.order] = index.order > np.repeat(earliest, np.diff(np.append(groups, len(text))))
    return out


def _index_segments(batches: Iterable[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Spans of strings that an earlier segment of the same part holds."""
    columns: list[list[np.ndarray]] = [[] for _ in range(4)]
    for batch in batches:
        for i, kind in enumerate((np.int64, np.uint32, np.uint32, np.uint8)):
            columns[i] += _unpacked(batch.column(i + 1), kind)
    docs, first, end, text = map(_joined, columns, (np.int64, np.uint32, np.uint32, np.uint8))
    sizes = (end - first).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    order = np.lexsort((first, docs))
    docs, first, sizes, offsets = docs[order], first[order], sizes[order], offsets[order]
    # A byte that UTF-8 never uses ends each segment: no string that reaches beyond equals one inside.
    sizes += 1
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(owner)) - np.repeat(ends - sizes, sizes)
    last = place == sizes[owner] - 1
    apart = np.full(len(owner), 0xFF, np.uint8)
    apart[~last] = text[(place + offsets[owner])[~last]]
    again = repeated_strings(apart, length)
    at = np.flatnonzero(again & (place < sizes[owner] - length))
    runs = np.append(np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))[:len(at)]), len(at))
    low, high = at[runs[:-1]], at[runs[1:] - 1]
    own = owner[low]
    start = first[own].astype(np.int64) + place[low]
    yield _spans_by_document((docs[own], start, start + high - low + length, np.zeros(len(own), np.uint32)), parts, False)


def _cut_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, spans, places in _documents_with_spans(batches):
        kept, sizes, removed, runs = [], [], [], []
        for block in text_blocks(texts):
            for row, (start, end) in enumerate(zip(block.starts, block.ends), block.first):
                data, (low, high) = block.data[start:end], places[:, row]
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, spans[1][low:high], 1)
                np.add.at(change, spans[2][low:high], -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(data[~gone].tobytes())
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (sizes, removed, runs)]],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = REPEAT_BYTES,
                   gram: int = GRAM_BYTES) -> DataFrame:
    """Per document: `kept` (the bytes that stay), `n_bytes`, `n_removed` and `n_spans` (removed runs).

    Of equal strings the one in the document with the smallest id stays, and in
    it the first.  Ids are unique numbers.  Null texts count as empty; texts
    shorter than `length` bytes lose nothing.  `length` is at most 30,000.
    """
    if length > 30_000:
        raise ValueError("length is at most 30,000 bytes")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))

    def step(rows: DataFrame, work: Callable, schema: str, tasks: int = parts) -> DataFrame:
        return rows.repartition(tasks, "part").mapInArrow(work, schema)

    common = common_grams(source, gram)
    marked = source.mapInArrow(lambda b: _mark_texts(b, length, gram, parts, common),
                               "part int, docs binary, starts binary, more binary, marks binary, digests binary")
    compared = step(marked, lambda b: _compare_segments(b, length, parts), _SPANS).transform(checkpointed)
    segments = _meet_documents(source, compared.where("open"), parts).mapInArrow(
        lambda b: _fetch_segments(b, parts * INDEX_PARTS), "part int, docs binary, starts binary, ends binary, texts binary")
    indexed = step(segments, lambda b: _index_segments(b, length, parts), _SPANS, parts * INDEX_PARTS).transform(checkpointed)
    spans = compared.where("NOT open").unionByName(indexed)
    return _meet_documents(source, spans, parts).mapInArrow(
        _cut_documents, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document of a corpus folder keeps when passages of 100 bytes or more are held only once."""
    cut = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
