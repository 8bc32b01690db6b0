"""Phrases whose words stand together more often than their parts would let expect.

Every word is counted once, together with the words that follow it in its piece of
text: a window of the longest phrases' length, padded where the piece ends.  Spark's
ROLLUP sums these counts over ever shorter beginnings of the windows, which gives the
number of occurrences of every shorter phrase without counting it apart.

Most windows of a large corpus occur once and cannot matter.  A first pass counts 64-bit
hashes of phrases and notes the frequent ones in a filter of fixed size.  Every window is
padded from where its beginning is certainly rare, so few different windows remain.  A
phrase that reaches the least count begins no such window: all counts stay exact.
"""
from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.llm.bytescan import (
    Block, SpanHash, lower_ascii, mix, pack_rising, text_blocks, unpack_rising, utf8_column, word_spans,
)
from claimscope.llm.columns import read_corpus_table
from claimscope.operators.checkpoints import checkpointed

LONGEST = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP_PHRASES = 2000
SCALE = 1_000_000
NO_LANGUAGE = "und"
# The filter of frequent phrases: 16 MB, whatever the corpus.  A fuller filter only shortens fewer windows.
FILTER_BITS = 1 << 27

BLOCK_BYTES = 1 << 21
# Hashes that a task gathers before it sends them off.
HASHES_HELD = 1 << 19
# Parts of the hashes per shuffle partition: a task sorts one part in memory.
HASH_PARTS = 4
_LOWER = lower_ascii()
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_STOP
_WORD[[0x20, 0x09]] = False


@dataclass
class _Words:
    """The words of a block in codes, and the row of each.

    `phrases` has, per number of words, which words begin a phrase of that length, and its hashes.
    """

    dictionary: pa.Array
    code: np.ndarray
    row: np.ndarray
    phrases: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, block: Block, row_seeds: np.ndarray, longest: int) -> _Words:
        data = _LOWER[block.data]
        opens, closes = word_spans(data, _WORD, block.starts)
        row = np.searchsorted(block.starts, opens, side="right") - 1
        stops = np.append(0, np.cumsum(_STOP[data], dtype=np.int32))
        followed = np.append((row[1:] == row[:-1]) & (stops[opens[1:]] == stops[closes[:-1]]), False)[:len(opens)]
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(opens), [
            None, pa.py_buffer(np.append(0, np.cumsum(closes - opens))), pa.py_buffer(data[_WORD[data]])]).dictionary_encode()
        code = coded.indices.to_numpy()
        content, ends = utf8_column(coded.dictionary.cast(pa.large_string()))
        words = SpanHash.of_bytes(content).spans(ends[:-1], ends[1:])[code]
        row = block.first + row
        begins, hashes = np.ones(len(words), bool), words ^ row_seeds[row]
        phrases = [(begins, hashes)]
        for lead in range(1, longest):
            begins = begins & np.append(followed[lead - 1:], np.zeros(lead - 1, bool))[:len(words)]
            later = np.append(words[lead:], np.zeros(lead, np.uint64))[:len(words)]
            hashes = mix(hashes * np.uint64(0xD6E8FEB86659FD93) + later)
            phrases.append((begins, hashes))
        return cls(coded.dictionary, code, row, phrases)


def _languages(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """A language column in codes, and a number per row that keeps the hashes of languages apart."""
    coded = column.dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in coded.dictionary.to_pylist()], np.uint64)
    return coded, seeds[coded.indices.to_numpy()] if len(column) else np.empty(0, np.uint64)


def _packed(hashes: list[np.ndarray], counts: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Summed counts of hashes, packed into one row per part of all hashes.

    A part and four more bytes stand for a hash.  Hashes that then agree are counted together,
    so some rare phrases pass as frequent, and no frequent one is lost.
    """
    own, count = _summed(hashes, counts)
    part = (own % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    short, count, part = (own[order] >> np.uint64(32)).astype(np.uint32), count[order], part[order]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return pa.RecordBatch.from_arrays([
        pa.array(part[cuts[:-1]]), pa.array([pack_rising(short[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        pa.array([count[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["part", "hashes", "counts"])


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    own, count = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(own)
    own, count = own[order], count[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
    return own[first], np.add.reduceat(count, first, dtype=np.uint32) if len(first) else count


def _count_hashes(batches: Iterable[pa.RecordBatch], longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Hashes of phrases with their numbers, packed by part."""
    hashes, counts = [], []
    for batch in batches:
        seeds = _languages(batch.column(0))[1]
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            for begins, found in _Words.of(block, seeds, longest).phrases:
                found, count = np.unique(found[begins], return_counts=True)
                hashes.append(found)
                counts.append(count.astype(np.uint32))
            if sum(map(len, hashes)) > HASHES_HELD:
                yield _packed(hashes, counts, parts)
                hashes, counts = [], []
    if hashes:
        yield _packed(hashes, counts, parts)


def _mark_frequent(batches: Iterable[pa.RecordBatch], least_count: int, slots: int) -> Iterator[pa.RecordBatch]:
    """The bits of the filter that stand for the frequent hashes of some parts."""
    held: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for batch in batches:
        for part, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
            own = held.setdefault(part, ([], []))
            own[0].append(unpack_rising(hashes))
            own[1].append(np.frombuffer(counts, np.uint32))
    for part in list(held):
        short, count = _summed(*held.pop(part))
        slot, bits = _place(short[count >= least_count], part, slots)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(bits.view(np.int64))], names=["slot", "bits"])


def _count_windows(batches: Iterable[pa.RecordBatch], longest: int, frequent: _Filter, parts: int) -> Iterator[pa.RecordBatch]:
    """Windows, padded from where they are rare, with their number in a block of texts.

    A row holds all windows of a language in one part, in order and a line each: neighbours
    share their first words and compress well.  Windows with equal first words, but for
    the last one, are in one part.
    """
    columns = _window_columns(longest)
    for batch in batches:
        languages, seeds = _languages(batch.column(0))
        for block in text_blocks(batch.column(1), BLOCK_BYTES):
            words = _Words.of(block, seeds, longest)
            if not len(words.code):
                continue
            window, inside, beginning = [], np.ones(len(words.code), bool), seeds[words.row]
            for lead, (begins, hashes) in enumerate(words.phrases):
                inside = inside & begins & frequent.holds(hashes)
                later = np.append(words.code[lead:], np.full(lead, -1, words.code.dtype))[:len(inside)]
                window.append(np.where(inside, later, -1))
                if lead < max(1, longest - 1):
                    beginning = np.where(inside, hashes, beginning)
            part = (mix(beginning) % np.uint64(parts)).astype(np.int32)
            counted = pa.table({"part": part, "lang": languages.indices.to_numpy()[words.row], **dict(zip(columns, window))}).group_by(
                ["part", "lang", *columns], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            text = words.dictionary.cast(pa.large_string()).cast(pa.string())
            places = [counted[name].to_numpy() for name in columns]
            lines = pc.ascii_rtrim(pc.binary_join_element_wise(
                *[text.take(pa.array(p, mask=p < 0)) for p in places], " ", null_handling="replace"), " ")
            ordered = pa.table({"part": counted["part"], "lang": counted["lang"], "line": lines, "n": counted["count_all"]}).sort_by(
                [("part", "ascending"), ("lang", "ascending"), ("line", "ascending")]).combine_chunks()
            part, lang = ordered["part"].to_numpy(), ordered["lang"].to_numpy()
            first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (lang[1:] != lang[:-1])))
            cuts = np.append(first, len(part)).astype(np.int32)
            number = ordered["n"].to_numpy().astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(part[first]), languages.dictionary.take(pa.array(lang[first])),
                pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), ordered["line"].combine_chunks()), "\n"),
                pa.array([number[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                names=["part", "lang", "lines", "counts"])


def _sum_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every different window once, with its number in all texts."""
    held: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        for at, part in enumerate(batch.column(0).to_pylist()):
            held.setdefault(part, []).append(batch.slice(at, 1))
    for part in list(held):
        rows = pa.Table.from_batches(held.pop(part))
        lines = pc.split_pattern(rows["lines"], "\n")
        own = pa.table({
            "lang": rows["lang"].take(pc.list_parent_indices(lines.combine_chunks())), "line": pc.list_flatten(lines),
            "n": np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32).astype(np.int64)})
        yield from own.group_by(["lang", "line"], use_threads=False).aggregate([("n", "sum")]).rename_columns(
            ["lang", "line", "n"]).to_batches(max_chunksize=50_000)


def _window_columns(longest: int) -> list[str]:
    return [f"word{i + 1}" for i in range(longest)]


@dataclass(frozen=True)
class _Filter:
    """The frequent phrases, as two bits each in 64-bit slots."""

    slots: np.ndarray
    parts: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot, bits = _place((hashes >> np.uint64(32)).astype(np.uint32), hashes % np.uint64(self.parts), len(self.slots))
        return self.slots[slot] & bits == bits


def _place(short: np.ndarray, part: np.ndarray | int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and bits of hashes, given their part and their upper half."""
    code = mix(short.astype(np.uint64) << np.uint64(32) ^ np.asarray(part, np.uint64))
    one, low = np.uint64(1), np.uint64(63)
    return (code >> np.uint64(12)) % np.uint64(slots), one << (code & low) | one << (code >> np.uint64(6) & low)


def _frequent_phrases(texts: DataFrame, longest: int, least_count: int, bits: int) -> _Filter:
    """A filter that holds every phrase that occurs `least_count` times."""
    slots = bits // 64
    parts = HASH_PARTS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = (texts.mapInArrow(lambda b: _count_hashes(b, longest, parts), "part int, hashes binary, counts binary")
              .repartition(parts, "part").mapInArrow(lambda b: _mark_frequent(b, least_count, slots), "slot long, bits long")
              .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(slots, np.uint64)
    out[marked["slot"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return _Filter(out, parts)


def phrase_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least_count: int = LEAST_COUNT, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per language: phrases of one to `longest` words that occur at least `least_count` times.

    Columns: `lang`, `words` (array), `n`; the row without words has the number of all
    words of the language.  Words are separated by spaces and tabs, A-Z count as a-z, and
    phrases never cross line ends or any of . , ; : ! ?  Null texts have no words, and a
    null language is `und`.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_phrases(texts, longest, least_count, filter_bits))
    columns = _window_columns(longest)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal windows of all tasks meet first, so that ROLLUP expands few rows.
    lines = (texts.mapInArrow(lambda b: _count_windows(b, longest, shared.value, parts),
                              "part int, lang string, lines string, counts binary")
             .repartition(parts, "part").mapInArrow(_sum_windows, "lang string, line string, n long"))
    word = F.split("line", " ")
    distinct = lines.select("lang", *[F.when(F.col("line") != "", F.get(word, F.lit(i))).alias(name)
                                      for i, name in enumerate(columns)], "n")
    # ROLLUP drops the last columns one by one; bit i of the level is set where the i-th last column is dropped.
    summed = distinct.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    is_phrase = [(F.col("level") == (1 << longest - size) - 1) & F.col(columns[size - 1]).isNotNull()
                 & (F.col("n") >= least_count) for size in range(1, longest + 1)]
    wanted = F.col("level") == (1 << longest) - 1
    for condition in is_phrase:
        wanted = wanted | condition
    return summed.where(wanted).select("lang", F.array_compact(F.array(*columns)).alias("words"), "n")


def binding_score() -> Column:
    """SCALE * a*a / (l*r), rounded down, from columns `a`, `l` and `r`; exact up to 38 digits."""
    return F.expr(f"""(CAST(a AS decimal(19,0)) * CAST(a AS decimal(19,0)) * {SCALE})
                      div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0)))""")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                 least_count: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int | None = TOP_PHRASES,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """The phrases of two to `longest` words that stick together most, per language.

    A phrase with `a` occurrences is cut in two parts that occur `l` and `r` times; its
    `score` is a million times a*a / (l*r), rounded down, at the cut where that is least
    (of equal cuts, the first).  Phrases inside a longer one that has at least
    `covered_percent` of their occurrences are left out.  `rank` counts from 1 by score,
    then `a`, then text; `n` is the number of all words of the language.  `top` limits the
    report per language (None: no limit).  Languages without phrases have no rows.
    """
    counted = phrase_counts(docs, text=text, lang=lang, longest=longest, least_count=least_count,
                            filter_bits=filter_bits).transform(checkpointed)
    size = F.size("words")
    totals = counted.where(size == 0).select("lang", F.col("n").alias("all_words"))
    known = counted.where(size > 0).select("lang", _joined(F.col("words")).alias("part"), F.col("n").alias("part_n"))
    phrases = counted.where(size > 1).select("lang", "words", _joined(F.col("words")).alias("phrase"), F.col("n").alias("a"))

    inner = phrases.where(size > 2).select("lang", F.col("a").alias("longer_a"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: _joined(F.slice("words", i, n)))))).alias("phrase"))
    covering = inner.groupBy("lang", "phrase").agg(F.max("longer_a").alias("longer_a"))
    kept = phrases.join(covering, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer_a") < covered_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), _joined(F.slice("words", F.lit(1), F.col("cut"))).alias("part")),
        F.struct(F.lit(False).alias("is_first"), _joined(F.slice("words", F.col("cut") + 1, size - F.col("cut"))).alias("part"))))
        .alias("side")).select("lang", "phrase", "a", "cut", "side.*")
    # Common words are parts of many phrases; adaptive execution splits them.
    both = parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("is_first"), F.col("part_n"))).alias("l"),
        F.max(F.when(~F.col("is_first"), F.col("part_n"))).alias("r"))
    best = both.withColumn("score", binding_score()).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.select("lang", "phrase", "a", "least.l", "least.r", "least.score").withColumn("rank", place.cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of a corpus folder."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))
