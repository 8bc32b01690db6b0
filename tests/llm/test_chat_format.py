"""All conversations below are made up for the tests."""
import hashlib

import pytest
from pyspark.sql import functions as F

from claimscope.llm.chat_format import (
    canonical_turns, chat_format_report, escape, find_layout, format_chats, learned_text, read_turns, unescape)

HARD = ["<|end|>\n", r"<\|end|>", r"<\\\|", "<", "[INST]", r"[\/INST] </s>", "<<SYS>> <</SYS>>", "é|>\n", "", "\\", "<|text|><|turn|>"]


def test_escaping_is_reversible(spark):
    rows = spark.createDataFrame([(a + b,) for a in HARD for b in HARD], "t string").select(
        "t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.t == r.u for r in rows)
    assert not any(mark in r.e for r in rows for mark in ("<|", "[INST]", "[/INST]", "</s>"))


def test_layouts_give_the_same_turns(spark):
    chats = [
        spark.createDataFrame([(1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0)],
                              "conv_id long, turn long, role string, text string, other int"),
        spark.createDataFrame([(2, [("user", "a"), ("assistant", "b")])],
                              "conv_id long, messages array<struct<role: string, content: string>>"),
        spark.createDataFrame([(3, [("human", "a"), ("gpt", "b")])],
                              "conv_id long, conversations array<struct<from: string, value: string>>"),
        spark.createDataFrame([(4, "a", "b")], "conv_id long, instruction string, output string"),
        spark.createDataFrame([(5, "", "a", "b")], "conv_id long, instruction string, input string, output string"),
        spark.createDataFrame([(6, "a", "b")], "conv_id long, prompt string, response string"),
        spark.createDataFrame([(7, "b", "a")], "conv_id long, completion string, prompt string"),
    ]
    rows = canonical_turns(chats).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == \
        {i: [(0, "user", "a"), (1, "assistant", "b")] for i in range(1, 8)}
    with pytest.raises(ValueError, match="no chat layout"):
        find_layout(chats[0].drop("role").schema)


def test_format_reads_back_odd_conversations(spark):
    turns = [(1, i, ("user", "assistant", None, "a<|")[i % 4], t) for i, t in enumerate(HARD)]
    turns += [(2, 0, "assistant", None), (3, 0, "user", "x"), (3, 0, "user", "x"), (3, None, "assistant", "é" * 70_000)]
    source = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = canonical_turns([source])
    read = format_chats(chats).select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                      learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in read.collect():
        own = sorted(((-1 if n is None else n), r or "", t or "") for c, n, r, t in turns if c == row.conv_id)
        assert [tuple(t) for t in row.turns] == [(r, t) for _, r, t in own]
        assert row.learned == "".join(t for _, r, t in own if r == "assistant")
    assert canonical_turns([source.limit(0)]).count() == 0


def test_report(spark):
    source = spark.createDataFrame([(9, "a<s>", "bé")], "conv_id long, prompt string, response string")
    row = chat_format_report(canonical_turns([source])).first()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (row.n_turns, row.loss_chars) == (2, 2) and row.loss_sha256 == digest("bé")
    assert row.turns_sha256 == digest("user\na<s>\nassistant\nbé\n")
