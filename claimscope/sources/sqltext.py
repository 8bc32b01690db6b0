"""DuckDB SQL fragments that restate the cleaning rules.

The library's own tests run these fragments in DuckDB, over the same landing
tables, as an independent statement of what each Spark job must return.
"""
from __future__ import annotations

from claimscope.constants import MONTH_LABELS, NA_TOKENS, UNKNOWN, WHITESPACE


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


WS = quote(WHITESPACE)
NA_LIST = ", ".join(quote(t) for t in NA_TOKENS)
MONTHS = "[" + ", ".join(quote(m) for m in MONTH_LABELS) + "]"
UNK = quote(UNKNOWN)


def is_na(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({NA_LIST}))"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    return (f"(CASE WHEN {is_na(x)} OR lower({strip(x)}) = 'nan' THEN {UNK} "
            f"ELSE {strip(x)} END)")


def first_valid(*cols: str) -> str:
    whens = " ".join(f"WHEN NOT {is_na(c)} THEN {c}" for c in cols[:-1])
    return f"(CASE {whens} ELSE {cols[-1]} END)" if whens else cols[-1]


def route(x: str) -> str:
    return f"regexp_replace({clean(x)}, '\\.0$', '')"


def order_number(cleaned: str) -> str:
    return (f"(CASE WHEN {cleaned} <> {UNK} THEN "
            f"nullif(ltrim(regexp_replace({cleaned}, '\\.0$', ''), '0'), '') END)")


def quantity(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN {is_na(x)} THEN 0.0 "
            f"WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) "
            f"ELSE 0.0 END)")


def decimal_comma(x: str) -> str:
    s = strip(f"replace({x}, ',', '.')")
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def claim_date(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN coalesce(try_strptime({s}, '%Y-%m-%d %H:%M:%S'), try_strptime({s}, '%Y-%m-%d')) "
        f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
        f"THEN coalesce(try_strptime({s}, '%d/%m/%Y %H:%M:%S'), try_strptime({s}, '%d/%m/%Y %H:%M'), "
        f"try_strptime({s}, '%d/%m/%Y')) END)")


def month_label(ts: str) -> str:
    return f"coalesce(list_extract({MONTHS}, month({ts})), {UNK})"


def month_ordinal(label: str) -> str:
    return f"CAST(nullif(list_position({MONTHS}, {label}), 0) AS INTEGER)"


def unknown_key(x: str, strict: bool = True) -> str:
    keys = "'NÃO IDENTIFICADO', 'NAN', ''" + (", 'N/A'" if strict else "")
    return f"(upper({x}) IN ({keys}))"
