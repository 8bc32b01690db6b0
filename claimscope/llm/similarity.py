"""Exact Jaccard join of documents on word shingles, by partitioning the shingle universe.

Two sets that are alike differ in few shingles: for a similarity `t` and sizes
up to `x`, in at most H = 2x(1 - t)/(1 + t).  Shingles are dealt by hash into
more than H segments, so at least one segment of two such sets is equal.  Sets
therefore meet wherever they agree on a whole segment, and only sets that meet
are compared in full.  Details:

* Sizes form bands, each with its own number of segments.  A set is indexed for
  its own band and for the next one, where its larger partners may lie.
* Small bands may instead use half as many segments and index each together with
  its one-deletion neighbourhood, which tolerates one difference per segment.  The
  cheaper allocation is taken, counting index entries and the entries so short
  that a common phrase matches them.
* A segment may hold none of a set's shingles, and such a segment proves nothing.
  A few spare segments make up for that; a set that runs out of spare ones is
  indexed again with another hash.  As partners share their empty segments, both
  or neither of them get there, so no pair is lost.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.bytescan import SpanHash, lower_ascii, mix, text_blocks, word_spans
from claimscope.llm.columns import read_corpus_table, returning_memory, with_text_columns
from claimscope.operators.checkpoints import checkpointed
from claimscope.operators.graph import label_components
from claimscope.operators.picking import rows_with_keys
from claimscope.operators.skew import join_spread

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Shingling takes many times the memory of its text: small blocks are as fast and need less.
SHINGLED_BYTES = 1 << 19
# Groups up to this size are compared pair by pair; larger ones with their first member first.
SMALL_GROUP = 8
TILE_ROWS = 2048
# So many entries travel with each row of a tile.
LEAST_ENTRIES = 8
# A task sorts its parts of the index in so many slices, one by one.
SLICES = 4
CELLS = 256
SHORT_ENTRY_COST = 20.0
HASHES = 8

_LOWER = lower_ascii()
_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


@dataclass(frozen=True)
class Band:
    """How sets of some sizes are indexed: `segments`, of which `spare` may prove nothing."""

    number: int
    segments: int
    spare: int
    deletions: bool


def differences(one: int, two: int, similarity: float) -> int:
    """The most shingles in which alike sets of these sizes can differ."""
    return int((one + two) * (1 - similarity) / (1 + similarity) + 1e-9)


@lru_cache(maxsize=4)
def band_starts(similarity: float, largest: int) -> np.ndarray:
    """First size of every band; a partner of a set lies in the same or a neighbouring band.

    The list ends two bands beyond that of `largest`.  No start depends on `largest`:
    partners must be indexed alike whatever sets lie beside them.
    """
    starts = [1]
    while len(starts) < 3 or starts[-2] <= largest:
        starts.append(max(starts[-1] + 1, int(np.ceil(starts[-1] / similarity - 1e-9))))
    return np.array(starts)


@lru_cache(maxsize=4096)
def allocate(number: int, low: int, high: int, similarity: float) -> Band | None:
    """The cheaper way to index sets of `low` to `high` shingles; None if alike sets of these sizes are equal."""
    most = differences(high, high, similarity)
    if most == 0:
        return None
    options = []
    for deletions in (False, True):
        needed = most // 2 + 1 if deletions else most + 1
        size = low / needed
        weak = np.exp(-size) * (1 + size * deletions)
        spare = int(np.ceil(needed * weak + 2 * np.sqrt(needed * weak))) if needed > 1 else 0
        segments = needed + spare
        size = low / segments
        short = np.exp(-size) * (size + deletions * size ** 2 / 2)
        cost = segments + deletions * high + SHORT_ENTRY_COST * segments * short
        options.append((cost, Band(number, segments, spare, deletions)))
    return min(options, key=lambda o: o[0])[1]


@dataclass
class ShingleSets:
    """Distinct shingle hashes of some texts, text after text, with the first of each text."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, words: int) -> ShingleSets:
        data = _LOWER[data]
        opens, closes = word_spans(data, _WORD, starts)
        spans = SpanHash(SpanHash.of_bytes(data).spans(opens, closes))
        bounds = np.append(np.searchsorted(opens, starts), len(opens))
        sizes = np.diff(bounds)
        counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
        owner = np.repeat(np.arange(len(sizes)), counts)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - bounds[:-1], counts)
        hashes = spans.spans(first, np.minimum(first + words, bounds[1:][owner]))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        once = np.ones(len(hashes), bool)
        once[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return cls(hashes[once], np.searchsorted(owner[once], np.arange(len(sizes) + 1)))

    def identities(self) -> np.ndarray:
        """One number per text, equal for equal sets; 0 for empty sets."""
        sums = np.zeros(len(self.shingles) + 1, np.uint64)
        np.cumsum(mix(self.shingles ^ np.uint64(0xA5A5A5A55A5A5A5A)), out=sums[1:])
        total = sums[self.bounds[1:]] - sums[self.bounds[:-1]]
        return np.where(np.diff(self.bounds) > 0, mix(total) | np.uint64(1), np.uint64(0)).view(np.int64)

    def index_entries(self, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """Every index entry and the text it belongs to."""
        sizes = np.diff(self.bounds)
        starts = band_starts(similarity, max(1, int(sizes.max(initial=1))))
        own_band = np.searchsorted(starts, sizes, side="right") - 1
        entries, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for step in (0, 1):
            for number in np.unique(own_band[sizes > 0]).tolist():
                at = number + step
                # Smaller partners of a band's sets come from the band below.
                band = allocate(at, int(starts[max(at - 1, 0)]), int(starts[at + 1]) - 1, similarity)
                rows = np.flatnonzero((own_band == number) & (sizes > 0))
                for salt in range(HASHES if band else 0):
                    found, row, weak = self._entries(rows, band, salt, last=salt == HASHES - 1)
                    entries.append(found)
                    owners.append(row)
                    rows = rows[weak > band.spare]
                    if not len(rows):
                        break
        return np.concatenate(entries), np.concatenate(owners)

    def _entries(self, rows: np.ndarray, band: Band, salt: int, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = (self.bounds[1:] - self.bounds[:-1])[rows]
        ends = np.cumsum(sizes)
        own = self.shingles[np.arange(int(ends[-1])) - np.repeat(ends - sizes - self.bounds[rows], sizes)]
        code = mix(own + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64)))
        segment = ((code >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
        place = np.repeat(np.arange(len(rows)) * band.segments, sizes) + segment
        sums = np.zeros(len(rows) * band.segments, np.uint64)
        np.add.at(sums, place, code)
        held = np.bincount(place, minlength=len(sums))
        name = np.arange(band.segments, dtype=np.uint64) + np.uint64((band.number * HASHES + salt) << 32)
        name = mix(name * np.uint64(0xD1342543DE82EF95))
        weak = (held <= int(band.deletions)).reshape(len(rows), -1).sum(axis=1)
        # With the last hash, empty segments are indexed too: nothing is left to fall back on.
        kept = np.arange(len(sums)) if last else np.flatnonzero(held)
        entries, owners = mix(sums[kept] ^ name[kept % band.segments]), rows[kept // band.segments]
        if band.deletions:
            cut = np.arange(len(place)) if last else np.flatnonzero(held[place] > 1)
            less = mix((sums[place[cut]] - code[cut]) ^ name[segment[cut]])
            entries, owners = np.concatenate([entries, less]), np.concatenate([owners, np.repeat(rows, sizes)[cut]])
        return entries, owners, weak

    def cells(self) -> np.ndarray:
        """Shingles counted by hash into CELLS cells, modulo 16 and two to a byte: alike sets have alike counts."""
        sizes = np.diff(self.bounds)
        place = np.repeat(np.arange(len(sizes)) * CELLS, sizes) + (self.shingles >> np.uint64(56)).astype(np.int64)
        counts = (np.bincount(place, minlength=len(sizes) * CELLS) & 15).astype(np.uint8).reshape(-1, CELLS)
        return counts[:, ::2] | counts[:, 1::2] << 4


def _set_columns(column: pa.Array, words: int) -> list[pa.Array]:
    counts, names, cells = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    for block in text_blocks(column, SHINGLED_BYTES):
        sets = ShingleSets.of(block.data, block.starts, words)
        counts.append(np.diff(sets.bounds))
        names.append(sets.identities())
        cells += [row.tobytes() for row in sets.cells()]
    return [pa.array(np.concatenate(counts)), pa.array(np.concatenate(names)), pa.array(cells, pa.binary())]


def _shingle_column(column: pa.Array, words: int) -> list[pa.Array]:
    shingles = []
    for block in text_blocks(column, SHINGLED_BYTES):
        sets = ShingleSets.of(block.data, block.starts, words)
        shingles += [sets.shingles[a:b].tobytes() for a, b in zip(sets.bounds, sets.bounds[1:])]
    return [pa.array(shingles, pa.binary())]


def _index(batches: Iterable[pa.RecordBatch], words: int, similarity: float, parts: int) -> Iterator[pa.RecordBatch]:
    """Index entries of a batch's texts, packed into one row per part of the index.

    A row lists each of its sets once, with the number of its entries, and then the entries.
    A part and four more bytes stand for an entry: entries that then agree by chance
    bring sets together that are compared in vain.
    """
    for batch in batches:
        for block in text_blocks(batch.column(0), 8 << 20):
            entries, names = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            own = pa.LargeStringArray.from_buffers(
                len(block.starts), pa.py_buffer(np.append(block.starts, len(block.data))), pa.py_buffer(block.data))
            for small in text_blocks(own, SHINGLED_BYTES):
                sets = ShingleSets.of(small.data, small.starts, words)
                found, owner = sets.index_entries(similarity)
                entries.append(found)
                names.append(sets.identities()[owner])
            found, name = np.concatenate(entries), np.concatenate(names)
            part = (found % np.uint64(parts)).astype(np.int64)
            found = (found >> np.uint64(32)).astype(np.uint32)
            order = np.lexsort((found, name, part))
            found, name, part = found[order], name[order], part[order]
            new_set = np.append(True, (name[1:] != name[:-1]) | (part[1:] != part[:-1]))[:len(found)]
            once = new_set | np.append(True, found[1:] != found[:-1])[:len(found)]
            found, name, part, new_set = found[once], name[once], part[once], new_set[once]
            first = np.flatnonzero(new_set)
            held = np.diff(np.append(first, len(found))).astype(np.uint32)
            cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            set_cuts = np.searchsorted(first, cuts)
            name = name[first]
            yield pa.RecordBatch.from_arrays([
                pa.array(part[cuts[:-1]].astype(np.int32)),
                pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([name[a:b].tobytes() for a, b in zip(set_cuts, set_cuts[1:])], pa.binary()),
                pa.array([held[a:b].tobytes() for a, b in zip(set_cuts, set_cuts[1:])], pa.binary())],
                names=["part", "entries", "sets", "held"])


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that share an index entry; members of large groups are listed as (entry, set) besides."""
    parts: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for part, entries, names, held in zip(*(c.to_pylist() for c in batch.columns)):
            parts.setdefault(part, []).append(
                (np.frombuffer(entries, np.uint32), np.frombuffer(names, np.int64), np.frombuffer(held, np.uint32)))
    # Sorting needs several times the memory of what is sorted: one slice of a part at a time.
    for part in list(parts):
        rows = parts.pop(part)
        for piece in range(SLICES):
            entry, name = [], []
            for entries, names, held in rows:
                own = entries % SLICES == piece
                entry.append(entries[own])
                name.append(np.repeat(names, held)[own])
            yield from _meet_part(np.concatenate(entry).astype(np.uint64) + np.uint64(part + 1 << 32), np.concatenate(name))


def _meet_part(entry: np.ndarray, name: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.lexsort((name, entry))
    entry, name = entry[order], name[order]
    once = np.ones(len(entry), bool)
    once[1:] = (entry[1:] != entry[:-1]) | (name[1:] != name[:-1])
    entry, name = entry[once], name[once]
    first = np.flatnonzero(np.append(True, entry[1:] != entry[:-1])[:len(entry)])
    counts = np.diff(np.append(first, len(entry)))
    start = np.repeat(first, counts)
    size = np.repeat(counts, counts)
    at = np.arange(len(entry))
    one, two = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for back in range(1, SMALL_GROUP):
        rows = at[(size <= SMALL_GROUP) & (at - start >= back)]
        one.append(name[rows - back])
        two.append(name[rows])
    large = at[size > SMALL_GROUP]
    rest = large[large > start[large]]
    left, right = np.concatenate([*one, name[start[rest]]]), np.concatenate([*two, name[rest]])
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    once = np.ones(len(left), bool)
    once[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    left, right = left[once], right[once]
    columns = [np.concatenate([np.zeros(len(left), np.int64), entry[large].view(np.int64)]),
               np.concatenate([left, np.zeros(len(large), np.int64)]), np.concatenate([right, name[large]])]
    for a in range(0, len(columns[0]), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[a:a + 100_000]) for c in columns], names=["entry", "one", "two"])


def _cell_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, CELLS // 2)
    return np.concatenate([packed & 15, packed >> 4], axis=1).astype(np.int8)


def _may_be_alike(one: np.ndarray, two: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether cell counts leave room for enough shared shingles: they differ by no more than the sets do.

    Of counts modulo 16, the shorter way round is the least difference that they can stand for.
    """
    gap = np.abs(one - two)
    gap = np.minimum(gap, 16 - gap).sum(axis=1, dtype=np.int64)
    return gap <= sizes * (1 - similarity) / (1 + similarity) + 1e-9


def _near(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs that their cell counts do not rule out."""
    for batch in batches:
        one, two = _cell_counts(batch.column("one_cells")), _cell_counts(batch.column("two_cells"))
        keep = _may_be_alike(one, two, batch.column("sizes").to_numpy(), similarity)
        yield batch.select(["one", "two"]).filter(pa.array(keep))


def _alike(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are alike, by exact comparison."""
    share = round(similarity * 10_000)
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("one_shingles"), batch.column("two_shingles")):
            both = np.sort(np.frombuffer(a.as_py() + b.as_py(), np.uint64))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(10_000 * shared >= share * (len(both) - shared))
        yield batch.select(["one", "two"]).filter(pa.array(keep, pa.bool_()))


def _near_across(table: pa.Table, similarity: float) -> pa.Table:
    """Pairs of a tile's rows in different components that their cell counts do not rule out."""
    table = table.sort_by("node")
    node, component, side, size = (table[c].to_numpy() for c in ("node", "component", "side", "size"))
    cells = _cell_counts(table["cells"])
    # A pair that has met at an earlier entry has been found there.
    earlier = [set(own) for own in table["earlier"].to_pylist()]
    one, two = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for row in range(len(node) - 1):
        rest = np.flatnonzero((component[row + 1:] != component[row])
                              & (not table["across"][0].as_py() or side[row + 1:] != side[row])) + row + 1
        found = rest[_may_be_alike(cells[rest], cells[row], size[rest] + size[row], similarity)]
        found = found[[earlier[row].isdisjoint(earlier[i]) for i in found.tolist()]] if len(found) else found
        one.append(np.full(len(found), node[row]))
        two.append(node[found])
    return pa.table({"one": np.concatenate(one), "two": np.concatenate(two)})


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                   similarity: float = SIMILARITY) -> DataFrame:
    """Per document: `n_shingles` and `component_id`, the least id of all documents that links lead to.

    Documents are linked if the Jaccard similarity of their sets of `words`-word
    shingles reaches `similarity`.  A text of fewer words is one shingle.  Null
    texts and texts without words are linked with nothing.  Ids are unique numbers.

    Equal sets are one node from the start, so copies never meet pair by pair.
    Where many sets share an index entry, each is first compared with the entry's
    first set.  Only members that are still in different components afterwards are
    compared with each other, in tiles of bounded size.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = with_text_columns(source, "text", [("n_shingles", T.LongType()), ("set", T.LongType()),
                                               ("cells", T.BinaryType())],
                             lambda: lambda column: _set_columns(column, words), keep=["doc_id"]).transform(checkpointed)
    nodes = sets.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("cells").alias("cells")).transform(checkpointed)
    met = (source.select("text").mapInArrow(lambda b: returning_memory(_index(b, words, similarity, parts)),
                                            "part int, entries binary, sets binary, held binary")
           .repartition(parts, "part").mapInArrow(lambda b: returning_memory(_meet(b)), "entry long, one long, two long").transform(checkpointed))
    known = lambda name: nodes.select(F.col("set").alias(name), F.col("node").alias(f"{name}_node"),
                                      F.col("size").alias(f"{name}_size"), F.col("cells").alias(f"{name}_cells"))
    pairs = (met.where("entry = 0").select("one", "two").distinct().join(known("one"), "one").join(known("two"), "two")
             .select(F.least("one_node", "two_node").alias("one"), F.greatest("one_node", "two_node").alias("two"),
                     (F.col("one_size") + F.col("two_size")).alias("sizes"), "one_cells", "two_cells")
             .mapInArrow(lambda b: returning_memory(_near(b, similarity)), "one long, two long").transform(checkpointed))

    def compare(some: DataFrame) -> DataFrame:
        wanted = some.select(F.explode(F.array("one", "two")).alias("doc_id")).distinct()
        content = with_text_columns(rows_with_keys(source, wanted, "doc_id"), "text", [("shingles", T.BinaryType())],
                                    lambda: lambda column: _shingle_column(column, words), keep=["doc_id"]).transform(checkpointed)
        side = lambda name: content.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_shingles"))
        return some.join(side("one"), "one").join(side("two"), "two").select(
            "one", "two", "one_shingles", "two_shingles").mapInArrow(lambda b: returning_memory(_alike(b, similarity)), "one long, two long")

    links = compare(pairs).transform(checkpointed)
    components = label_components(links, "one", "two")
    members = met.where("entry != 0").join(known("two"), "two").select("entry", F.col("two_node").alias("node")).join(components, "node", "left") \
        .select("entry", "node", F.coalesce("component", "node").alias("component"))
    open_groups = members.groupBy("entry").agg(
        F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low != high").select("entry", F.ceil(F.col("rows") / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    still_open = members.join(open_groups, "entry").transform(checkpointed)
    # The least entries of a set are enough to skip most repeated pairs; `distinct` removes the others.
    entries = still_open.groupBy("node").agg(F.slice(F.array_sort(F.collect_list("entry")), 1, LEAST_ENTRIES).alias("entries"))
    tiled = still_open.withColumn("side", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "entry", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side",
        (F.col("side") != F.col("other")).alias("across"), "node", "component")
    # In a tile across two sides, each row of either side arrives once.
    rest = (tiled.join(nodes.select("node", "size", "cells").join(entries, "node"), "node")
            .withColumn("earlier", F.filter("entries", lambda e: e < F.col("entry"))).drop("entries")
            .groupBy("entry", "low", "high").applyInArrow(lambda t: _near_across(t, similarity), "one long, two long")
            .distinct().join(pairs, ["one", "two"], "left_anti").transform(checkpointed))
    named = nodes.join(components, "node", "left").select("set", F.coalesce("component", "node").alias("component"))
    if not rest.isEmpty():
        # Later links only join components, each of which goes by its lowest node.
        end = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
        joined = compare(rest).join(end("one"), "one", "left").join(end("two"), "two", "left").select(
            *[F.coalesce(f"{name}_component", name).alias(name) for name in ("one", "two")])
        merged = label_components(joined, "one", "two").select(F.col("node").alias("component"), F.col("component").alias("lowest"))
        named = join_spread(named, merged, ["component"], ["set"], "left", copy_all=True).select("set", F.coalesce("lowest", "component").alias("component"))
    named = named.transform(checkpointed)
    return sets.join(named, "set", "left").select("doc_id", "n_shingles",
                                                  F.coalesce("component", "doc_id").alias("component_id"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in a corpus folder: links at 85 % of shared four-word shingles."""
    return similar_groups(read_corpus_table(spark, data_dir, "documents"), words=4, similarity=0.85)
