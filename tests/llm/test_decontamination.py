import re

from claimscope.llm.decontamination import contamination_report, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_brute_force(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words, hit, owners = words_of(text), set(), set()
        for item_id, content in items:
            own = words_of(content)
            size = min(window, len(own))
            wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    owners.add(item_id)
        out[doc_id] = (len(words), sorted(hit), sorted(map(str, owners)))
    return out


def result(frame):
    return {r.doc_id: (r.n_words, list(r.hit_words), list(r["items"])) for r in frame.collect()}


PASSAGE = "One two three four five six seven eight nine ten eleven Ünïcode-12"
DOCS = [(1, "x " + PASSAGE.upper().replace("Ü", "ü").replace("Ï", "ï") + " y"), (2, None), (3, ""), (4, "!!! ..."),
        (5, "two, three; four five six seven eight nine ten eleven"), (6, "short item here"),
        (7, "one two three four five six seven eight nine"), (8, (PASSAGE + " and more ") * 300),
        (9, "short"), (10, "item here short item")]
ITEMS = [(1, PASSAGE), (2, PASSAGE), (3, "Short item"), (4, None), (5, " - "), (None, "one two"), (1, PASSAGE)]


def test_equals_brute_force_on_odd_rows(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    expected = by_brute_force(DOCS, [i for i in ITEMS if i[0] is not None])
    assert result(find_benchmark_passages(docs, items)) == expected
    # The same benchmark cut into many blocks gives the same result.
    assert result(find_benchmark_passages(docs, items, block_bytes=20)) == expected


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "kept out")], "doc_id long, text string, items string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert result(find_benchmark_passages(docs, none)) == {1: (2, [], [])}
    assert result(find_benchmark_passages(docs.limit(0), none)) == {}


def test_report_on_corpus(spark, sf0001):
    report = {r.doc_id: r for r in contamination_report(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()
    expected = by_brute_force(docs, items)
    assert {k: (r.n_words, r.n_hit, r.n_items) for k, r in report.items()} == \
        {k: (n, len(hit), len(own)) for k, (n, hit, own) in expected.items()}
    assert any(r.contaminated for r in report.values())


def test_repeated_ids_stay_apart_and_short_items_can_be_left_out(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (1, "short item"), (1, "short item")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block_bytes in (20, 1 << 20):
        rows = find_benchmark_passages(docs, items, block_bytes=block_bytes).collect()
        assert sorted((r.n_words, list(r["items"])) for r in rows) == [(2, ["3"]), (2, ["3"]), (13, ["1", "2"])]
        rows = find_benchmark_passages(docs, items, block_bytes=block_bytes, short_items=False).collect()
        assert sorted((r.n_words, list(r["items"])) for r in rows) == [(2, []), (2, []), (13, ["1", "2"])]
