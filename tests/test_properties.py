"""Distributed building blocks against brute-force Python on generated rows."""
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimscope.operators.graph import connected_components
from claimscope.operators.windows import modal_value

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from(["a", "b", "c", "d", "e", "Ä", "a ", "B"])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), names), min_size=1, max_size=40))
def test_modal_value_ties_go_lowest(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string").repartition(2)
    got = {r.k: r.v for r in modal_value(df, ["k"], "v").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        counts: dict[str, int] = {}
        for kk, v in rows:
            if kk == k:
                counts[v] = counts.get(v, 0) + 1
        want[k] = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0][0]
    assert got == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}
    return {n: (comp[n], sum(1 for m in nodes if comp[m] == comp[n])) for n in nodes}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1, max_size=40))
def test_components_match_union_find(spark, pairs):
    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in pairs]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_long_chain_converges(spark):
    edges = [(f"v{i:04d}", f"v{i + 1:04d}") for i in range(300)]
    got = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    assert {(r.component, r.size) for r in got.collect()} == {("v0000", 301)}


def _python_claim_date(text):
    """Plain-Python statement of the accepted claim-date shapes."""
    import datetime as dt
    import re
    if text is None:
        return None
    s = text.strip(" \t\n\r\x0b\x0c\xa0")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?", s, re.ASCII)
    if m:
        y, mo, d, h, mi, se = (int(x) if x else 0 for x in m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", s, re.ASCII)
        if not m:
            return None
        d, mo, y, h, mi, se = (int(x) if x else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


date_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(2000, 2030), st.integers(1, 12), st.integers(1, 31), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 32), st.integers(0, 13), st.integers(2000, 2030)),
    st.builds(lambda d, m, y, h, mi: f"{d:02d}/{m}/{y} {h}:{mi:02d}", st.integers(1, 31), st.integers(1, 12),
              st.integers(2000, 2030), st.integers(0, 24), st.integers(0, 60)),
    st.sampled_from(["45123", "sem data", "", " ", "2026-3-4", "4-3-2026", "04/03/26", "2026/03/04"]),
    st.text(alphabet="0123456789/-: ", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(date_texts, st.sampled_from(["", " ", "\t", "\xa0"])), min_size=1, max_size=60))
def test_claim_date_matches_python(spark, items):
    from claimscope.functions import parse_claim_date
    texts = [pad + t + pad for t, pad in items]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.o for r in df.select("i", parse_claim_date("t").alias("o")).orderBy("i").collect()]
    assert got == [_python_claim_date(t) for t in texts]
