import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimscope.llm.pieces import piece_codec, piece_round_trip, read_model, with_pieces


@pytest.fixture(scope="module")
def both(tokenizer_dir):
    model = read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    return piece_codec(model), SentencePieceProcessor(model_proto=model)


def check(both, texts):
    own, library = both
    ids, bounds = own.encode(pa.array(texts, pa.string()))
    expected = library.encode([t or "" for t in texts], num_threads=1)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert own.decode(ids, bounds) == [library.decode(e) for e in expected]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(max_size=60) | st.text(alphabet="aehnst 'é\n<▁", max_size=80), max_size=5))
def test_equals_the_library(both, texts):
    check(both, texts)


def test_every_character(both):
    check(both, [f"{chr(c) * 3} x{chr(c)}" for c in [*range(0xD800), *range(0xE000, 0x10100), 0x1F600, 0x20000]])


def test_long_texts_spaces_and_control_names(both):
    check(both, [None, "", " ", "  the   the    ", "a" * 30_000, "thntionedst" * 3000, " " * 5000 + "x", "=" * 999,
                 "<s>x</s> <unk> <0x41>", "▁▁ a▁b"])


@settings(max_examples=200, deadline=None)
@given(ids=st.lists(st.integers(0, 31_999) | st.integers(0, 300), max_size=12))
def test_decodes_any_ids(both, ids):
    own, library = both
    assert own.decode(np.array(ids, np.int64), np.array([0, len(ids)])) == [library.decode(ids)]


def test_columns_and_odd_rows(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "the theme", None), (3, "the theme", None)],
                                 "doc_id long, text string, n long")
    rows = with_pieces(docs, count_col="n", decoded_col="again").orderBy("doc_id").collect()
    assert [(len(r.piece_ids), r.again) for r in rows[:2]] == [(0, ""), (0, "")]
    assert rows[2] == rows[3] and rows[2].again == "the theme" and rows[2].n == len(rows[2].piece_ids) == 2
    assert with_pieces(docs.limit(0)).count() == 0


def test_round_trip_of_a_corpus(spark, sf0001, both):
    rows = {r.doc_id: r for r in piece_round_trip(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        ids = both[1].encode(text or "")
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
