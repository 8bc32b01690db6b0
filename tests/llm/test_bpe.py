import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimscope.llm.bpe import codec, read_vocabulary, token_round_trip, with_tokens


@pytest.fixture(scope="module")
def both(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    return codec(read_vocabulary(path)), Tokenizer.from_file(path)


def check(both, texts):
    own, library = both
    ids, bounds = own.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert own.decode(ids, bounds) == [library.decode(e, skip_special_tokens=False) for e in expected]


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text(alphabet="aehnst 'é\n<|", max_size=80))
def test_equals_the_library(both, text):
    check(both, [text])


def test_every_character_splits_alike(both):
    chars = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000] + ["\U0001F600", "\U00020000"]
    check(both, [f"a{c}{c} b 1{c}" for c in chars])


def test_long_and_special_texts(both):
    check(both, ["a" * 30_000, "thntionedst" * 3000, "", "x<|endoftext|>y <|endoftext|>", "  \n\n  end  ", "=" * 999])


def test_columns_and_odd_rows(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "the theme", None)], "doc_id long, text string, n long")
    rows = {r.doc_id: r for r in with_tokens(docs, count_col="n", decoded_col="again").collect()}
    assert [(len(rows[i].token_ids), rows[i].again) for i in (1, 2)] == [(0, ""), (0, "")]
    assert rows[3].again == "the theme" and rows[3].n == len(rows[3].token_ids) == 2
    assert with_tokens(docs.limit(0)).count() == 0


def test_round_trip_of_a_corpus(spark, sf0001, both):
    rows = {r.doc_id: r for r in token_round_trip(spark, sf0001).collect()}
    for doc_id, text in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect():
        ids = both[1].encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
