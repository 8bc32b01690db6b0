"""All addresses, numbers and keys below are made up for the tests."""
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from claimscope.llm.personal_data import find_spans, iban_valid, luhn_valid, mask_spans, with_personal_data

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(re.sub(r"\D", "", s)) <= 19 and luhn_valid(s)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
}


def plainly(text):
    order = list(PLAIN)
    return sorted((m.start(), order.index(kind), m.end()) for kind, (pattern, good) in PLAIN.items()
                  for m in re.finditer(pattern, text) if good(m[0]))


def basic(text):
    order = list(PLAIN)
    return [(s.start, order.index(s.kind), s.end) for s in find_spans(text) if s.kind in PLAIN]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a@.1+ -(0é9", max_size=40))
def test_basic_kinds_equal_the_plain_patterns(text):
    assert basic(text) == plainly(text)


def test_known_values():
    text = "é mail a.b@x.example.com, card 4111 1111 1111 1111, ip 10.0.0.255 or 10.0.0.256, +1 (555) 010-9999"
    assert [s.kind for s in find_spans(text)] == ["email", "card", "ip", "phone"]
    assert basic(text) == plainly(text)
    assert iban_valid("GB82 WEST 1234 5698 7654 32") and not iban_valid("GB83 WEST 1234 5698 7654 32")
    assert [s.kind for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]


def test_context_decides_weak_kinds():
    assert [s.kind for s in find_spans("her SSN is 123-45-6789")] == ["id_number"]
    assert find_spans("part 123-45-6789") == []
    assert [s.kind for s in find_spans('token = "0a1b2c3d4e5f60718293"')] == ["secret"]


def test_masking_and_odd_rows(spark):
    rows = [(1, "to a@b.example, ok", "x"), (2, None, "y"), (3, "", "z"), (4, "7" * 50_000, None), (5, "a" * 50_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in with_personal_data(docs, masked_col="text").collect()}
    assert out[1].text == "to <EMAIL>, ok" and out[1].spans[0].start == 3
    assert out[2].text is None and [len(out[k].spans) for k in (2, 3, 4, 5)] == [0, 0, 0, 0]
    assert with_personal_data(docs.limit(0)).count() == 0


def test_overlapping_spans_leave_nothing_behind():
    text = "+4111 1111 1111 1111"
    spans = find_spans(text)
    assert re.search("[0-9]", mask_spans(text, spans)) is None
