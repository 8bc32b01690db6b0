import hashlib
import random

from pyspark.sql import functions as F

from claimscope.llm.sketches import (
    containment, distinct_shingles, edit_fingerprints, fingerprint_report, merge, resemblance, sketch, with_next)


def shingles(text, n=5):
    words = text.split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_estimates_are_near_the_truth(spark):
    pick = random.Random(7)
    words = [f"w{pick.randrange(5000)}" for _ in range(4000)]
    rows = [(" ".join(words[:a]), " ".join(words[b:c])) for a, b, c in
            ((2000, 0, 2000), (3000, 1000, 4000), (1000, 0, 4000), (1000, 2000, 3000), (90, 30, 100), (3, 0, 3), (3, 0, 2))]
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    out = spark.createDataFrame(rows, "a string, b string").select("a", "b", a.alias("x"), b.alias("y")).select(
        "a", "b", resemblance(F.col("x"), F.col("y")).alias("r"), containment(F.col("x"), F.col("y")).alias("c"),
        distinct_shingles(F.col("x")).alias("n"), F.size(F.array_except(merge(F.col("x"), F.col("y")), F.array_union("x", "y"))).alias("odd"))
    for row in out.collect():
        one, two = shingles(row.a), shingles(row.b)
        assert abs(row.r - len(one & two) / len(one | two)) < 0.15
        assert abs(row.c - len(one & two) / len(one)) < 0.25
        assert abs(row.n / len(one) - 1) < 0.3 and row.odd == 0


def test_next_rows_across_ranges(spark):
    for ids in ([5], [3, 9], [7 * i - 300 for i in range(500)]):
        rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
        found = {r.doc_id: r.next_text for r in with_next(rows, "doc_id", ["text"]).collect()}
        assert found == {i: f"t{n}" for i, n in zip(ids, ids[1:] + ids[:1])}


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (4, "é"), (5, "one two three"), (6, "one two three"), (9, " \n ")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in edit_fingerprints(docs).collect()}
    filled = [(i, t or "") for i, t in texts]
    for (i, t), (_, following) in zip(filled, filled[1:] + filled[:1]):
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert rows[i].n_chars == len(t) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1 and rows[1].fingerprint == ""
    assert edit_fingerprints(docs.limit(0)).count() == 0


def test_corpus_halves_stay_alike(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    order = sorted(docs)
    for r in fingerprint_report(spark, sf0001).collect():
        text, following = docs[r.doc_id], docs[order[(order.index(r.doc_id) + 1) % len(order)]]
        half = len(text) // 2
        one, two = shingles(text), shingles(text[:len(text) - half] + following[:half])
        assert abs(r.near_edited - len(one & two) / max(1, len(one | two))) < 0.25
