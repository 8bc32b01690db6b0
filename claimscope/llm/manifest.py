"""A hash tree over a dataset: one digest for all of it, and short proofs for single rows.

Rows are the leaves of one tree per part of the dataset (such as a source), in the order
of a key.  Every `FANOUT` neighbours are hashed into one node above them until one is
left.  The tops of these trees are the leaves of a last tree, the crown, whose top stands
for the whole dataset.

A row's proof is the list of its siblings on the way up.  Proofs are made for many rows at
once: each partition of leaves finds the nodes that it can't work out from its own leaves,
fetches that smallest set in one join, hashes the nodes in between once for all its rows,
and writes out each row's own list.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.columns import read_corpus_table
from claimscope.operators.checkpoints import checkpointed

FANOUT = 3
# Levels of a tree that are hashed on end: a task holds at most FANOUT ** PART_LEVELS leaves of a part.
PART_LEVELS = 8
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Names of trees begin with "=", and the tree of rows without a part has none.
CROWN = "crown"

_NODE = "tree string, level int, index long, width long, digest string"


@dataclass(frozen=True)
class Manifest:
    """`leaves`: every row's place (tree, index, width, tree_index, trees) and `digest`, with its other columns.

    `nodes` holds the digests above them by (tree, level, index); `root` is the digest of all
    rows, or None if there are none.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: `-` for null, else the value's length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(run: Iterable[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def _place_leaves(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `index` and `width` (number of leaves) within each tree, and the tree's own place among all trees."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order, "digest"]
    dealt = rows.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()).transform(checkpointed)
    held = dealt.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("tree", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                         F.sum("_rows").over(whole).alias("width"))
    local = F.row_number().over(Window.partitionBy("_part", "tree").orderBy(*keys[1:])) - 1
    return (dealt.withColumn("_local", local).join(starts, ["tree", "_part"])
            .withColumn("index", F.col("_start") + F.col("_local")).drop("_part", "_start", "_local"))


def _climb(table: pa.Table, levels: int) -> pa.Table:
    """The nodes above some neighbours of one level, up to `levels` levels higher."""
    table = table.sort_by("index")
    tree, level, width = (table[c][0].as_py() for c in ("tree", "level", "width"))
    first, digests = table["index"][0].as_py(), table["digest"].to_pylist()
    out: dict[str, list] = {"level": [], "index": [], "width": [], "digest": []}
    for _ in range(levels):
        if width == 1:
            break
        digests = [_digest(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        level, first, width = level + 1, first // FANOUT, -(-width // FANOUT)
        out["level"] += [level] * len(digests)
        out["index"] += range(first, first + len(digests))
        out["width"] += [width] * len(digests)
        out["digest"] += digests
    return pa.table({"tree": pa.array([tree] * len(out["level"]), pa.string()), "level": pa.array(out["level"], pa.int32()),
                     "index": pa.array(out["index"], pa.int64()), "width": pa.array(out["width"], pa.int64()),
                     "digest": pa.array(out["digest"], pa.string())})


def _part(levels: int) -> Column:
    return F.floor(F.col("index") / FANOUT ** levels).alias("part")


def _grow(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of all trees, leaves included."""
    current = leaves.select("tree", F.lit(0).alias("level"), "index", "width", "digest")
    nodes, level = current, 0
    while True:
        made = current.where("width > 1").groupBy("tree", _part(levels)).applyInArrow(
            lambda t: _climb(t, levels), _NODE).transform(checkpointed)
        nodes, level = nodes.unionByName(made), level + levels
        current = made.where(F.col("level") == level)
        if current.where("width > 1").isEmpty():
            return nodes


def build_manifest(rows: DataFrame, *, columns: Sequence[str] = DOCUMENT_COLUMNS, tree: str = "source",
                   order: Sequence[str] = ("doc_id",), keep: Sequence[str] = ("doc_id",),
                   part_levels: int = PART_LEVELS) -> Manifest:
    """The hash tree of a table: a tree per value of `tree` (null first, then by bytes), rows by `order`.

    `columns` are covered by the digests; `keep` stay beside the leaves.  Rows with equal keys
    are ordered by digest, so equal tables have equal roots however they are stored.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    own = rows.select(named.alias("tree"), row_digest([F.col(c) for c in columns]).alias("digest"),
                      *[F.col(c) for c in dict.fromkeys([*order, *keep])]).transform(checkpointed)
    leaves = _place_leaves(own, order).transform(checkpointed)
    nodes = _grow(leaves, part_levels)
    tops = nodes.where("width = 1").select(F.lit(CROWN).alias("tree"), F.col("tree").alias("name"), "digest")
    crown = _place_leaves(tops, ["name"]).transform(checkpointed)
    above = _grow(crown, part_levels)
    top = above.where("width = 1").select("digest").first()
    trees = crown.select(F.col("name").alias("tree"), F.col("index").alias("tree_index"), F.col("width").alias("trees"))
    return Manifest(_with_tree(leaves.withColumn("part", _part(part_levels)), trees), nodes.unionByName(above), top and top.digest)


def _with_tree(leaves: DataFrame, trees: DataFrame) -> DataFrame:
    # The part of the leaves spreads large trees over tasks.
    parts = leaves.select("tree", "part").distinct().join(trees, "tree")
    return leaves.join(parts, ["tree", "part"])


def _missing(places: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the fewest nodes from which, with the leaves at `places`, the top can be worked out."""
    level = 0
    while width > 1:
        above = np.unique(places // FANOUT)
        runs = (above[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        yield level, np.setdiff1d(runs[runs < width], places)
        places, width, level = above, -(-width // FANOUT), level + 1


def _requests(table: pa.Table) -> pa.Table:
    """Coordinates of the nodes that a part's leaves lack, in their own tree and in the crown."""
    tree, part, width, tree_index, trees = (table[c][0].as_py() for c in ("tree", "part", "width", "tree_index", "trees"))
    found = [(tree, level, i) for level, missing in _missing(np.unique(table["index"].to_numpy()), width)
             for i in missing.tolist()]
    found += [(CROWN, level, i) for level, missing in _missing(np.array([tree_index]), trees) for i in missing.tolist()]
    return pa.table({"of_tree": pa.array([tree] * len(found), pa.string()), "part": pa.array([part] * len(found), pa.int64()),
                     "tree": pa.array([f[0] for f in found], pa.string()),
                     "level": pa.array([f[1] for f in found], pa.int32()),
                     "index": pa.array([f[2] for f in found], pa.int64())})


def _paths(own: dict[int, str], width: int, fetched: dict[int, dict[int, str]]) -> tuple[dict[int, list[str]], str]:
    """Siblings of every leaf on its way to the top, and the top's digest."""
    paths: dict[int, list[str]] = {i: [] for i in own}
    level, nodes = 0, own
    while width > 1:
        known = nodes | fetched.get(level, {})
        runs = {up: [known[i] for i in range(up * FANOUT, min(up * FANOUT + FANOUT, width))]
                for up in {i // FANOUT for i in nodes}}
        below = FANOUT ** level
        for leaf, path in paths.items():
            up, place = divmod(leaf // below, FANOUT)
            path += runs[up][:place] + runs[up][place + 1:]
        nodes = {up: _digest(run) for up, run in runs.items()}
        level, width = level + 1, -(-width // FANOUT)
    return paths, next(iter(nodes.values()))


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proofs of a part's leaves."""
    if not len(leaves):
        return leaves.append_column("subroot", pa.array([], pa.string())).append_column("siblings", pa.array([], pa.list_(pa.string())))
    held: dict[bool, dict[int, dict[int, str]]] = {False: {}, True: {}}
    for tree, level, index, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "index", "digest"))):
        held[tree == CROWN].setdefault(level, {})[index] = digest
    index = leaves["index"].to_pylist()
    paths, top = _paths(dict(zip(index, leaves["digest"].to_pylist())), leaves["width"][0].as_py(), held[False])
    place = leaves["tree_index"][0].as_py()
    crown = _paths({place: top}, leaves["trees"][0].as_py(), held[True])[0][place]
    return leaves.append_column("subroot", pa.array([top] * len(index), pa.string())).append_column(
        "siblings", pa.array([paths[i] + crown for i in index], pa.list_(pa.string())))


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """Some of a manifest's leaves (all by default) with `subroot`, their tree's top, and their `siblings` up to the root.

    Siblings stand level by level, from left to right.  A leaf's place says where it belongs among them.
    """
    leaves = manifest.leaves if wanted is None else wanted
    requests = leaves.select("tree", "part", "index", "width", "tree_index", "trees").groupBy("tree", "part").applyInArrow(
        _requests, "of_tree string, part long, tree string, level int, index long")
    fetched = requests.join(manifest.nodes.select("tree", "level", "index", "digest"), ["tree", "level", "index"])
    schema = T.StructType([*leaves.schema.fields, T.StructField("subroot", T.StringType()),
                           T.StructField("siblings", T.ArrayType(T.StringType()))])
    return leaves.groupBy("tree", "part").cogroup(fetched.groupBy("of_tree", "part")).applyInArrow(_expand, schema)


def _fold(digest: str, places: Iterable[tuple[int, int]], siblings: Sequence[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    at = 0
    for index, width in places:
        while width > 1:
            place, others = index % FANOUT, min(FANOUT, width - index // FANOUT * FANOUT) - 1
            run = siblings[at:at + others]
            digest = _digest([*run[:place], digest, *run[place:]])
            at, index, width = at + others, index // FANOUT, -(-width // FANOUT)
    return digest


def with_folded_root(proofs: DataFrame, digest: str, root_col: str = "folded_root") -> DataFrame:
    """Recompute the root from the column `digest` and each row's siblings: it differs if the row was changed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in (digest, "index", "width", "tree_index", "trees", "siblings")))
            roots = [_fold(d, ((i, w), (t, n)), path) for d, i, w, t, n, path in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())],
                                             names=[*batch.schema.names, root_col])

    return proofs.mapInArrow(run, T.StructType([*proofs.schema.fields, T.StructField(root_col, T.StringType())]))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, proof and root of every document of a corpus folder, and whether damaged rows are noticed.

    Half of the documents are checked as if their text had lost its line ends.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    received = row_digest([joined if c == "text" else F.col(c) for c in DOCUMENT_COLUMNS])
    manifest = build_manifest(docs.withColumn("received", received), keep=("doc_id", "received"))
    proofs = with_folded_root(prove(manifest), "received")
    root = F.lit(manifest.root).cast("string")
    return proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                         F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
