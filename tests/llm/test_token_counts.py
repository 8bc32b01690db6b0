from claimscope.llm.bpe import codec, read_vocabulary
from claimscope.llm.token_counts import context_limits, kept_at, length_histogram, token_totals


def expected(lengths):
    rows = {}
    for limit in set(lengths):
        beyond = [n for n in lengths if n > limit]
        rows[limit] = (lengths.count(limit), len(beyond), sum(beyond), sum(min(n, limit) for n in lengths),
                       sum(n - limit for n in beyond), round(1 - len(beyond) / len(lengths), 9))
    return rows


def found(frame):
    return {r.n_tokens: (r.n_documents, r.longer_documents, r.longer_tokens, r.kept_tokens, r.lost_tokens,
                         round(r.share_within, 9)) for r in frame.collect()}


def test_limits_over_many_spans(spark):
    lengths = [0, 0, 3, 3, 900, 1023, 1024, 1500, 5000, 70_000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, n_documents long")
    table = context_limits(histogram)
    assert found(table) == expected(lengths)
    kept = {r.context: r.kept_tokens for r in kept_at(table, [0, 2, 1024, 2048, 10**6]).collect()}
    assert kept == {c: sum(min(n, c) for n in lengths) for c in (0, 2, 1024, 2048, 10**6)}


def test_corpus_totals_and_odd_rows(spark, sf0001):
    bpe = codec(read_vocabulary())
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    lengths = [len(bpe.encode([t])[0]) for t in texts]
    assert found(token_totals(spark, sf0001)) == expected(lengths)
    odd = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "text string, n_tokens long")
    assert {tuple(r) for r in length_histogram(odd).collect()} == {(0, 2), (1, 1)}
    assert context_limits(length_histogram(odd.limit(0))).count() == 0
