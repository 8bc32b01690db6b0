import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimscope.llm import repeats
from claimscope.llm.repeats import RunLengthIndex, remove_repeats, repeated_strings, repeats_report, suffix_array


def by_brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(string)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return out


def result(frame):
    return {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in frame.collect()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70), st.integers(1, 6))
def test_index_equals_definitions(letters, length):
    text = np.array(letters, np.uint8)
    data = text.tobytes()
    order = suffix_array(text).tolist()
    assert order == sorted(range(len(data)), key=lambda i: data[i:])
    if letters:
        index = RunLengthIndex(text)
        assert index.lengths.sum() == len(data)
        match = index.matching_statistics(len(data))
        for one, two in zip(order, order[1:]):
            agreed = next((k for k in range(len(data) - max(one, two)) if data[one + k] != data[two + k]), len(data) - max(one, two))
            assert match[two] == agreed
    expected = [data.find(data[i:i + length]) < i for i in range(len(data) - length + 1)]
    assert repeated_strings(text, length)[:max(0, len(data) - length + 1)].tolist() == expected


def make_rows():
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 6)))
    passages = [" ".join(word() for _ in range(pick.randint(15, 120))) for _ in range(12)]
    texts = [None, "", "short", "a" * 3000, "ab" * 400, "xa" + "a" * 150]
    for _ in range(60):
        texts.append(" ".join(pick.choice(passages) if pick.random() < 0.4 else word() for _ in range(pick.randint(1, 12))))
    for text in texts[10:30]:
        place = pick.randrange(max(1, len(text)))
        texts += [text, text[:place] + "#" + text[place:]]
    ids = pick.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


def test_equals_brute_force(spark):
    rows = make_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int").repartition(4)
    assert result(remove_repeats(docs)) == by_brute_force(rows, 100)
    assert result(remove_repeats(docs, length=30, gram=12)) == by_brute_force(rows, 30)
    for length in (320, 800):
        assert result(remove_repeats(docs, length=length)) == by_brute_force(rows, length)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_common_sentence_does_not_bring_its_surroundings_together(spark, monkeypatch):
    pick = random.Random(8)
    noise = lambda: "".join(pick.choice("abcdefgh ") for _ in range(120))
    short, long = "the same short sentence stands in many documents of this corpus", "0123456789 and so on " * 8
    rows = [(i, noise() + (short if i % 2 else long) + noise()) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    common = repeats.common_grams(docs, 44, one_in=4)
    data = np.frombuffer("".join(t for _, t in rows).encode(), np.uint8)
    ends = np.cumsum([len(t) for _, t in rows])
    starts = np.append(0, ends[:-1])

    def largest_group(known):
        """Most segments of different text that share a mark."""
        _, _, _, mark, digest = repeats._segments(data, starts, ends, 100, 44, known)
        return np.unique(np.unique(np.stack([mark, digest]), axis=1)[0], return_counts=True)[1].max()

    none = repeats.CommonGrams.of(np.empty(0, np.uint64), np.empty(0, np.int64))
    assert largest_group(none) >= 300
    assert largest_group(common) < 30
    monkeypatch.setattr(repeats, "common_grams", lambda *_: common)
    assert result(remove_repeats(docs)) == by_brute_force(rows, 100)


def test_corpus(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeats_report(spark, sf0001).collect()}
    assert found == {k: v[1:] for k, v in by_brute_force(rows, 100).items()}
