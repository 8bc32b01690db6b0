"""Insults below are made-up words."""
import random

import numpy as np

from claimscope.llm.toxicity import fit, fit_on_sample, posterior_labels, toxicity_report, with_toxicity


def make_texts(count, seed):
    pick = random.Random(seed)
    common = ["".join(pick.choice("aeioulmnrst") for _ in range(pick.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(count):
        words = [pick.choice(common) for _ in range(pick.randint(5, 80))]
        toxic = int(i % 6 == 0)
        if toxic:
            for _ in range(pick.randint(1, 4)):
                words.insert(pick.randrange(len(words)), pick.choice(["zorgal", "Blixt!", "quafte" + pick.choice(common)]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_learns_words_and_beginnings(spark):
    rows = make_texts(900, 3)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:500]] + [(10**6, 1), (3, None)], "doc_id long, toxic int")
    model = fit_on_sample(docs, labels, per_class=300)
    scores = {r.doc_id: r.score for r in with_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, _, t in rows[500:]]
    assert np.mean(right) > 0.97


def test_label_model_corrects_a_wrong_label():
    votes = np.zeros((60, 3), np.float32)
    votes[:20] = 1
    labels = np.array([1] * 20 + [0] * 40)
    labels[5], labels[50] = 0, 1
    belief = posterior_labels(votes, labels)
    assert belief[5] > 0.5 > belief[50]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "x" * 90_000, 9), (4, "a b", 9)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for model in (fit_on_sample(docs, none), fit(["a", "b"], [1, 1])):
        assert all(0 <= r.score < 0.5 for r in with_toxicity(docs, model).collect())
    assert with_toxicity(docs.limit(0), fit([], [])).count() == 0


def test_held_out_accuracy_on_a_corpus(spark, sf001):
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in toxicity_report(spark, sf001).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.9
