import zlib
from hashlib import sha256

import pytest

from claimscope.llm import manifest as m


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(level):
    """The top of a list of digests, and the siblings of each on the way."""
    at, paths = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for path, i in zip(paths, at):
            first = i // 3 * 3
            path += [d for k, d in enumerate(level[first:first + 3], first) if k != i]
        level, at = [h(*level[i:i + 3]) for i in range(0, len(level), 3)], [i // 3 for i in at]
    return level[0], paths


def brute_force(rows):
    """(doc_id, source, lang, n_chars, text) rows to (leaf, subroot, root, siblings) by doc_id."""
    sources = {}
    for row in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), leaf(r))):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf(r) for r in sources[s]]) for s in names}
    root, above = climb([tops[s][0] for s in names])
    return [(row[0], leaf(row), tops[s][0], root, path + above[k])
            for k, s in enumerate(names) for row, path in zip(sources[s], tops[s][1])]


def test_report_equals_brute_force(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select(*m.DOCUMENT_COLUMNS).collect()]
    found = {r.doc_id: r for r in m.manifest_report(spark, sf0001).collect()}
    assert len(found) == len(rows)
    texts = {r[0]: r[4] for r in rows}
    for doc_id, digest, subroot, root, path in brute_force(rows):
        row = found[doc_id]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (digest, subroot, root, h(*path))
        damaged = zlib.crc32(str(doc_id).encode()) % 2 == 0 and "\n" in (texts[doc_id] or "")
        assert row.verified == (not damaged) == (row.folded_root == root)


@pytest.fixture
def odd_rows():
    rows = [(i, "big", "en", i, f"text {i}") for i in range(40)] + [(100, None, None, None, None), (101, "", "x", 0, "")]
    return rows + [(102, "é", "fr", 1, "a\nb"), (None, "z", "de", 2, "none"), (None, "z", "de", 2, "none"), (103, "Z", None, 3, "-")]


def test_odd_rows_over_several_parts(spark, odd_rows):
    docs = spark.createDataFrame([(*r, r[0]) for r in odd_rows],
                                 "doc_id long, source string, lang string, n_chars long, text string, tree long")
    made = m.build_manifest(docs, part_levels=1)
    found = [(r.doc_id, r.digest, r.subroot, made.root, r.siblings) for r in m.prove(made).collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[4])
    assert sorted(found, key=key) == sorted(brute_force(odd_rows), key=key)
    # Proofs of a few leaves fetch what lies between them.
    few = m.with_folded_root(m.prove(made, made.leaves.where("doc_id in (3, 4, 29, 102)")), "digest").collect()
    assert len(few) == 4 and {r.folded_root for r in few} == {made.root}
    expected = {r[0]: r[4] for r in brute_force(odd_rows)}
    assert all(r.siblings == expected[r.doc_id] for r in few)


def test_empty_table_and_single_row(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows[:1], "doc_id long, source string, lang string, n_chars long, text string")
    one = m.build_manifest(docs)
    assert one.root == leaf(odd_rows[0]) and m.prove(one).first().siblings == []
    none = m.build_manifest(docs.limit(0))
    assert none.root is None and m.prove(none).count() == 0
