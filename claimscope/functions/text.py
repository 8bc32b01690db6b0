"""Column expressions that clean raw export text.

All of them are native Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.constants import (
    NA_TOKENS, UNKNOWN, UNKNOWN_KEYS_LOOSE, UNKNOWN_KEYS_STRICT, WHITESPACE,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na(c: Column | str) -> Column:
    """True when a raw value is null or a whole-value missing-cell token."""
    c = _col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, stripped: Column | None = None) -> Column:
    """Null or missing-cell token -> unknown; otherwise the stripped text.

    Case and inner spaces are kept; a stripped value equal to 'nan' in any
    case is also unknown.  Blank text becomes the empty string.  Pass
    `stripped` (strip_ws of `c` computed in an earlier projection) to strip
    each value only once.
    """
    c = _col(c)
    stripped = strip_ws(c) if stripped is None else stripped
    return (F.when(is_na(c) | (F.lower(stripped) == "nan"), F.lit(UNKNOWN))
            .otherwise(stripped))


def route_key(c: Column | str, stripped: Column | None = None) -> Column:
    """Cleaned route code with one trailing '.0' removed ('12.0' -> '12')."""
    return drop_dot_zero(clean_text(c, stripped))


def drop_dot_zero(c: Column) -> Column:
    """Text without one trailing '.0' (a suffix test, no regular expression)."""
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def first_valid(*cols: Column) -> Column:
    """Resolve alias columns: the first value that is neither null nor a
    missing-cell token; when none is, the last alias as written."""
    expr = cols[-1]
    for c in reversed(cols[:-1]):
        expr = F.when(~is_na(c), c).otherwise(expr)
    return expr


def real_value(c: Column | str) -> Column:
    """The raw value as written, or null for a missing-cell token."""
    c = _col(c)
    return F.when(~is_na(c), c)


def order_number(cleaned: Column | str) -> Column:
    """The form in which order numbers of different exports agree.

    Takes cleaned text; one trailing '.0' and leading zeros go.  Null when the
    order is unknown or nothing is left.
    """
    c = _col(cleaned)
    digits = F.ltrim(drop_dot_zero(c), F.lit("0"))
    return F.when((c != UNKNOWN) & (digits != ""), digits)


def is_unknown_key(c: Column | str, strict: bool = True) -> Column:
    """True when a key means 'nobody' once upper-cased (strict adds 'N/A')."""
    keys = UNKNOWN_KEYS_STRICT if strict else UNKNOWN_KEYS_LOOSE
    return F.upper(_col(c)).isin(*keys)
