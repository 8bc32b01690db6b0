"""Documents, addresses and benchmark items below are made up for the tests."""
import random

from claimscope.llm.bpe import codec, read_vocabulary
from corpus_pipeline import STAGES, run

pick = random.Random(2)
words = lambda n: " ".join("".join(pick.choice("aeioulmnrst") for _ in range(6)) for _ in range(n))
LONG, LEAK = words(200), words(15)


def test_stages_take_effect_on_odd_rows(spark, tmp_path):
    rows = [(1, LONG, "en", "s", 1), (2, LONG + " end", None, None, None), (3, words(40) + " " + LEAK, "en", "s", 1),
            (4, None, "en", "s", 1), (5, "", "en", None, 0), (6, "12 34", None, "s", 5), (7, words(30) + " a.b@c.example", "en", "s", 1),
            (8, "Ünal " + words(9000), "de", "s", 1), (9, "one", "en", "s", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, LEAK), (2, None), (3, "end"), (4, LONG.split()[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 7, 8, 9}
    assert out[7].text.endswith(" <EMAIL>") and out[7].n_chars == len(out[7].text)
    assert list(out[9].token_ids) == codec(read_vocabulary()).encode(["one"])[0].tolist()


def test_empty_corpus(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([], schema)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0


def test_corpus_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = run(spark, sf0001)
    assert docs.count() * 0.6 < kept.count() < docs.count()
    assert kept.columns == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens", "text"]
