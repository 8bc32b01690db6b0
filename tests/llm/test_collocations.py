import re
from collections import Counter

import pytest

from claimscope.llm.collocations import binding_score, collocation_report, collocations


def brute_force(rows, longest=3, least=10, percent=50, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + n] for q, b in candidates.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                   if 100 * b >= percent * f[q[i:i + n]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_equals_brute_force_on_a_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = brute_force([tuple(r) for r in docs.select("text", "lang").collect()])
    assert sorted(map(tuple, collocation_report(spark, sf0001).collect())) == expected and len(expected) > 100


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_odd_rows_and_small_filters(spark, longest):
    rows = [("New York  New\tYork, new york! a a a a", "en"), (None, "en"), ("", None), ("x y z w x y z w x y z\rx y", None),
            ("the é É the é\x0bthe é", "fr"), (" \t ", "de"), ("one", "it")] * 2
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "text string, lang string, n string")
    expected = brute_force(rows, longest, least=2, percent=60, top=5)
    for bits in (64, 1 << 12):
        found = collocations(docs, longest=longest, least_count=2, covered_percent=60, top=5, filter_bits=bits)
        assert sorted(map(tuple, found.collect())) == expected
    assert collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    rows = [(3, 7, 11), (10 ** 12 + 1, 10 ** 12 + 3, 10 ** 13 + 7), (999_999_999_989, 10 ** 12 - 3, 999_999_999_989),
            (10 ** 15, 10 ** 15, 10 ** 15 + 1)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", binding_score().alias("score"))
    assert {tuple(r) for r in found.collect()} == {(a, l, r, 1_000_000 * a * a // (l * r)) for a, l, r in rows}
