"""Finding and masking personal data.

Regular expressions propose spans, validators (value ranges, digit counts,
Luhn, mod-97) confirm them, and words just before a span raise its score.
Spans below the wanted score are dropped.  Every pattern is written so that a
text is read once, however long its runs of digits or letters are.
"""
from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.columns import read_corpus_table, with_text_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])

_EMAIL_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Searching from the @ sign outwards keeps long words without one cheap.
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_EMAIL_LOCAL))
        domain = _EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn_valid(number: str) -> bool:
    """Whether the digits of `number` pass the Luhn check of payment cards."""
    digits = [int(c) for c in reversed(number) if "0" <= c <= "9"]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def iban_valid(number: str) -> bool:
    """Whether an account number passes the mod-97 check of ISO 13616."""
    plain = number.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(number: str) -> int:
    return sum("0" <= c <= "9" for c in number)


def _matches(pattern: str, confirm: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern)
    return lambda text: (m.span() for m in found.finditer(text) if confirm(m[0]))


class Rule(NamedTuple):
    """One kind of personal data: how to find it, its own score and the words that raise it."""

    kind: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: re.Pattern


# In the order in which spans that start together are listed.
RULES = (
    Rule("email", _emails, 0.9, re.compile(r"mail|contact|write", re.I)),
    Rule("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
                        lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
         0.6, re.compile(r"\bip\b|address|host|server", re.I)),
    Rule("card", _matches(r"[0-9](?:[ -]?[0-9])+", lambda s: 12 <= _digits(s) <= 19 and luhn_valid(s)),
         0.7, re.compile(r"card|visa|credit|debit|payment", re.I)),
    Rule("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= _digits(s) <= 15),
         0.6, re.compile(r"phone|call|mobile|tel\b|fax", re.I)),
    Rule("iban", _matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", iban_valid),
         0.8, re.compile(r"iban|account|bank", re.I)),
    Rule("access_key", _matches(r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", lambda s: True),
         0.8, re.compile(r"key|access|aws", re.I)),
    # Nothing but nearby words tells a secret value or an identity number from other text.
    Rule("secret", _matches(r"(?<=[=:\"' ])[A-Za-z0-9_-]{16,64}(?![A-Za-z0-9_-])", lambda s: _digits(s) >= 3),
         0.2, re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?$", re.I)),
    Rule("id_number", _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda s: True),
         0.3, re.compile(r"\bssn\b|social security|passport|tax id", re.I)),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def find_spans(text: str | None, min_score: float = MIN_SCORE) -> list[Span]:
    """Confirmed spans of one text by start, then by the order of RULES; positions are code points."""
    found = []
    for place, rule in enumerate(RULES) if text else ():
        for start, end in rule.find(text):
            near = rule.context.search(text[max(0, start - CONTEXT_CHARS):start])
            score = min(1.0, rule.score + (CONTEXT_BONUS if near else 0.0))
            if score >= min_score:
                found.append((start, place, Span(rule.kind, start, end, score)))
    return [span for _, _, span in sorted(found)]


def mask_spans(text: str, spans: list[Span]) -> str:
    """`text` with every span replaced by its kind in angle brackets; spans that overlap give one mark."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def with_personal_data(docs: DataFrame, text: str = "text", *, spans_col: str = "spans",
                       masked_col: str | None = None, min_score: float = MIN_SCORE) -> DataFrame:
    """`docs` with `spans_col` array<struct<kind, start, end, score>>, and the masked text if `masked_col` is given.

    Null and empty texts have no spans; a null text stays null when masked.
    `masked_col` may be the text column itself.  Other columns pass unchanged,
    except that a new column replaces one of its name.
    """
    fields = [(spans_col, T.ArrayType(SPAN))] + ([(masked_col, T.StringType())] if masked_col else [])

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        spans = [find_spans(t, min_score) for t in texts]
        out = [pa.array([[s._asdict() for s in row] for row in spans], pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]
        if masked_col:
            out.append(pa.array([mask_spans(t, s) if s else t for t, s in zip(texts, spans, strict=True)], pa.string()))
        return out

    return with_text_columns(docs, text, fields, lambda: compute)


def spans_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of a corpus folder.

    Counts per basic kind (email, ip, card, phone), a digest of the basic spans,
    and all spans, further kinds included.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
