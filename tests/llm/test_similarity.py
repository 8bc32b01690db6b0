import random

import numpy as np
import pytest

from claimscope.llm.similarity import ShingleSets, band_starts, similar_groups, similarity_report


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def by_brute_force(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    leader = {i: i for i in sets}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                one, two = sorted((find(a), find(b)))
                leader[two] = one
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10**6)}"
    return " ".join(words)


def make_rows(seed):
    """Groups of copies of many lengths, edited around the threshold, plus a passage that many texts share."""
    pick = random.Random(seed)
    rows = [None, "", " \t\n", "One two", "one TWO", "one two three", "Éa b c d", "éa b c d"]
    for length in (6, 8, 11, 15, 20, 33, 60, 150, 400, 900):
        for _ in range(3):
            base = [f"w{pick.randrange(900)}" for _ in range(length)]
            rows += [edited(pick, base, pick.randrange(0, max(2, length // 18))) for _ in range(5)]
    base = [f"h{i}" for i in range(120)]
    rows += [edited(pick, base, pick.randrange(0, 5)) for _ in range(40)]
    shared = " ".join(f"s{i}" for i in range(60))
    rows += [shared + " " + " ".join(f"w{pick.randrange(900)}" for _ in range(pick.randrange(5, 40))) for _ in range(40)]
    order = list(range(len(rows)))
    pick.shuffle(order)
    return [(7 * place + 3, text) for place, text in zip(order, rows)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_equals_brute_force(spark, words, percent):
    rows = make_rows(words)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(5)
    found = similar_groups(docs, words=words, similarity=percent / 100)
    expected = by_brute_force(rows, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert len({c for _, c in expected.values()}) < len(rows) * 0.8


def entries_alone(text, words, similarity):
    data = np.frombuffer(text.encode(), np.uint8)
    return set(ShingleSets.of(data, np.zeros(1, np.int64), words).index_entries(similarity)[0].tolist())


@pytest.mark.parametrize("similarity", [0.6, 0.8, 0.85])
def test_partners_meet_across_band_borders_from_any_block(similarity):
    for border in band_starts(similarity, 400)[1:-2].tolist():
        for size in (border - 1, border):
            for larger in {size + 1, int(size / similarity + 1e-9)}:
                if larger == size or size < similarity * larger - 1e-9:
                    continue
                for name in "abcdefgh":
                    text = [f"{name}{i}" for i in range(larger)]
                    one, two = (entries_alone(" ".join(text[:n]), 1, similarity) for n in (size, larger))
                    assert one & two, (size, larger)


def test_links_across_band_borders_with_one_document_per_partition(spark):
    rows = []
    for border in band_starts(0.85, 60)[6:-2].tolist():
        text = [f"b{border}w{i}" for i in range(border + 3)]
        rows += [(len(rows), " ".join(text[:-1])), (len(rows) + 1, " ".join(text))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_groups(docs, words=4, similarity=0.85).collect()}
    assert found == {i: i - i % 2 for i in range(len(rows))}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r.component_id for r in similarity_report(spark, sf001).collect()}
    assert set(found) == {d.doc_id for d in docs}
    alike = [(k, v) for k, v in found.items() if k != v]
    assert alike and np.all([v < k for k, v in alike])
