"""Turning chat records of different layouts into one training format.

A layout is known by a fingerprint: the hash of its nested field paths.  Each
fingerprint selects a declarative mapping, a few SQL expressions that turn a
record into canonical turns (position, role, text).  Turns are then written
with marks between them.  Control strings inside a text are escaped, so the
format can be read back exactly, and spans tell which characters count in the
training loss.
"""
from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_MARK, TEXT_MARK, END_MARK = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

# What may follow an opening bracket in control strings of this and other chat formats:
# <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?SYS>|/?INST\])"


class Layout(NamedTuple):
    """Field paths of a layout, and SQL for a record's turns: array<struct<turn, role, text>>."""

    paths: tuple[str, ...]
    turns: str


def _exchange(question: str, answer: str) -> str:
    return (f"array(struct(0L AS turn, 'user' AS role, {question} AS text), "
            f"struct(1L AS turn, 'assistant' AS role, {answer} AS text))")


def _messages(items: str, role: str, text: str) -> str:
    named = f"CASE m.{role} WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.{role} END"
    return f"transform({items}, (m, i) -> struct(cast(i AS bigint) AS turn, {named} AS role, m.{text} AS text))"


LAYOUTS = (
    Layout(("turn", "role", "text"), "array(struct(cast(turn AS bigint) AS turn, role AS role, text AS text))"),
    Layout(("messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), _messages("conversations", "`from`", "value")),
    Layout(("instruction", "output"), _exchange("instruction", "output")),
    Layout(("instruction", "input", "output"),
           _exchange("concat_ws('\\n\\n', nullif(instruction, ''), nullif(input, ''))", "output")),
    Layout(("prompt", "response"), _exchange("prompt", "response")),
    Layout(("prompt", "completion"), _exchange("prompt", "completion")),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Every leaf of a nested type as a path such as messages[].role."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: Sequence[str]) -> str:
    """The same for equal sets of field paths, in any order and letter case."""
    return hashlib.sha256("\n".join(sorted({p.lower() for p in paths})).encode()).hexdigest()


_KNOWN_PATHS = {p for layout in LAYOUTS for p in layout.paths}
_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def find_layout(schema: T.StructType) -> Layout:
    """The layout of a table; columns that no layout knows are ignored."""
    paths = [p for p in field_paths(schema) if p.lower() in _KNOWN_PATHS]
    layout = _BY_FINGERPRINT.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no chat layout has exactly the fields {sorted(paths)}")
    return layout


def canonical_turns(sources: Sequence[DataFrame], conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation of all sources: `conv_id` and `turns`, in order of position.

    Records that share an id are turns of one conversation.  Turns at the same
    position go by role and text.  Null roles and texts count as empty; records
    whose list of messages is null or empty give no turns.
    """
    parts = None
    for source in sources:
        own = source.select(F.col(conv_id).alias("conv_id"), F.expr(find_layout(source.schema).turns).alias("turns"))
        parts = own if parts is None else parts.unionByName(own)
    filled = F.transform("turns", lambda t: F.struct(t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"),
                                                     F.coalesce(t["text"], F.lit("")).alias("text")))
    return parts.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list(filled))).alias("turns"))


def escape(text: Column) -> Column:
    """`text` with a backslash put into every control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def format_chats(conversations: DataFrame) -> DataFrame:
    """`conv_id`, `formatted` and `loss_spans` of canonical conversations.

    `loss_spans` array<struct<start, length>> marks the assistants' texts, in
    code points from 0.  A conversation without turns gives an empty text.
    """
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_MARK), escape(t["role"]), F.lit(TEXT_MARK)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == LEARNED_ROLE).alias("learned")))
    tail = END_MARK + "\n"
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start: int, length: int>>)").alias("spans"))

    def advance(done: Column, turn: Column) -> Column:
        body = done["at"] + F.length(turn["head"])
        span = F.struct(body.alias("start"), F.length(turn["body"]).alias("length"))
        return F.struct((body + F.length(turn["body"]) + len(tail)).alias("at"),
                        F.when(turn["learned"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return conversations.select("conv_id", written.alias("written")).select(
        "conv_id", F.array_join(F.transform("written", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
        .alias("formatted"), F.aggregate("written", start, advance, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    pieces = F.split(formatted, r"<\|end\|>\n")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT_MARK, 1)
        return F.struct(unescape(F.substr(role, F.lit(len(TURN_MARK) + 1))).alias("role"),
                        unescape(F.substr(piece, F.length(role) + len(TEXT_MARK) + 1)).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_format_report(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the format.

    Per conversation: turns, a digest of roles and texts, characters and digest
    of the text under the loss mask, and characters of the formatted text.
    """
    read = format_chats(conversations).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
