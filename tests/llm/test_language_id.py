import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa

from claimscope.llm.language_id import LanguageModel, _main_language, fit, fit_on_sample, language_report, with_language

ENGLISH = "the cat and the dog were sitting with their friends when something strange happened there "
GERMAN = "der hund und die katze saßen mit ihren freunden als plötzlich etwas seltsames geschah "


def test_forward_backward_equals_enumeration():
    pick = np.random.default_rng(5)
    model = LanguageModel(["a", "b", "c"], np.zeros((1, 3), np.float32), pick.normal(size=(3, 3)).astype(np.float32))
    sizes = [4, 0, 1, 6]
    bounds = np.append(0, np.cumsum(sizes))
    scores = pick.normal(size=(sum(sizes), 3)).astype(np.float32)
    found = model.word_probabilities(scores, bounds)
    for first, last in zip(bounds, bounds[1:]):
        expected = np.zeros((last - first, 3))
        for path in product(range(3), repeat=int(last - first)):
            weight = np.exp(sum(scores[first + i, k] for i, k in enumerate(path))
                            + sum(model.transitions[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                expected[i, k] += weight
        if last > first:
            np.testing.assert_allclose(found[first:last], expected / expected.sum(axis=1, keepdims=True), rtol=1e-3, atol=1e-5)


def test_mixed_and_odd_texts(spark):
    model = fit([ENGLISH * 20, GERMAN * 20], ["en", "de"], steps=60)
    rows = [(1, ENGLISH), (2, GERMAN.upper()), (3, ENGLISH + GERMAN * 3), (4, None), (5, ""), (6, "12 — 34 …"), (7, GERMAN * 900)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").coalesce(1)
    found = {r.doc_id: (r.lang_pred, r.score) for r in with_language(docs, model).collect()}
    assert [found[i][0] for i in (1, 3, 7)] == ["en", "de", "de"]
    assert 0.6 < found[3][1] < 0.9 and found[1][1] > 0.9
    assert found[4] == found[5] == found[6] == ("und", 0.0)
    assert with_language(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in with_language(docs, fit([], [])).collect()} == {"und"}


def test_copies_do_not_fill_the_sample(spark, monkeypatch):
    rows = [(f"text {i}", "en") for i in range(6) for _ in range(20)] + [("texte", "fr")] * 9
    taken = []
    monkeypatch.setattr("claimscope.llm.language_id.fit", lambda texts, langs: taken.extend(zip(langs, texts)))
    fit_on_sample(spark.createDataFrame(rows, "text string, lang string"), per_language=4)
    assert len(taken) == len(set(taken)) == 5
    assert [lang for lang, _ in taken] == ["en"] * 4 + ["fr"]


def test_held_out_accuracy_on_a_corpus(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in language_report(spark, sf001).collect() if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.95


def test_neighbours_do_not_matter(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    model = fit_on_sample(docs)
    texts = [r.text for r in docs.select("text").where("text is not null").orderBy("doc_id").collect()]
    texts = texts[:40] + [" ".join(t.split()[:2]) for t in texts]
    together = [c.to_pylist() for c in _main_language(pa.array(texts), model)]
    backwards = [c.to_pylist()[::-1] for c in _main_language(pa.array(texts[::-1]), model)]
    alone = [_main_language(pa.array([t]), model) for t in texts]
    assert together == backwards == [[a[0][0].as_py() for a in alone], [a[1][0].as_py() for a in alone]]


def test_memory_does_not_follow_the_batch():
    model = fit([ENGLISH, GERMAN], ["en", "de"], steps=2)
    texts = pa.array([(ENGLISH + GERMAN) * 10] * 4000)
    tracemalloc.start()
    try:
        names, _ = _main_language(texts, model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(names) == 4000
    assert peak < 12 * texts.nbytes
