"""Dashboard filters over the claims table.

Every filter is a single `where`, so consecutive filters fuse into one
predicate and, on a stored claims table, reach the Parquet scan as pushed
filters.  Unset parameters add no predicate at all.
"""
from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.functions import is_na, is_unknown_key
from claimscope.sources.feeds import with_claims


def quantity_cap_predicate(cap: float | None) -> Column | None:
    return None if cap is None else F.col("quantity") <= F.lit(float(cap))


def date_range_predicate(start_date: dt.date | None, end_date: dt.date | None) -> Column | None:
    """Whole days from start 00:00 up to, not including, the day after end."""
    if start_date is None or end_date is None:
        return None
    lo = F.lit(start_date).cast("timestamp_ntz")
    hi = F.date_add(F.lit(end_date), 1).cast("timestamp_ntz")
    return (F.col("occurred_at") >= lo) & (F.col("occurred_at") < hi)


def equals_predicate(courier: str | None = None, branch: str | None = None,
                     company: str | None = None) -> Column | None:
    preds = [F.col(name) == F.lit(value)
             for name, value in (("courier", courier), ("branch", branch), ("company", company))
             if value is not None]
    return _and(preds)


def channels_predicate(channels: Sequence[str] | None) -> Column | None:
    return F.col("channel").isin(*channels) if channels else None


def _and(preds: list[Column | None]) -> Column | None:
    out = None
    for p in preds:
        if p is not None:
            out = p if out is None else out & p
    return out


def _where(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.where(pred)


def filter_quantity_cap(claims: DataFrame, cap: float | None) -> DataFrame:
    """Hide outliers: keep lines with quantity <= cap."""
    return _where(claims, quantity_cap_predicate(cap))


def filter_date_range(claims: DataFrame, start_date: dt.date | None,
                      end_date: dt.date | None) -> DataFrame:
    """Keep lines dated within whole days [start, end]; needs both ends."""
    return _where(claims, date_range_predicate(start_date, end_date))


def filter_equals(claims: DataFrame, courier: str | None = None, branch: str | None = None,
                  company: str | None = None) -> DataFrame:
    """Exact, case-sensitive equality on each given courier, branch and company."""
    return _where(claims, equals_predicate(courier, branch, company))


def filter_channels(claims: DataFrame, channels: Sequence[str] | None) -> DataFrame:
    """Keep lines whose channel is listed; an empty list keeps everything."""
    return _where(claims, channels_predicate(channels))


@dataclass(frozen=True)
class FilterSpec:
    """The dashboard's sidebar selection.  An empty spec selects every line."""
    cap: float | None = None
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    courier: str | None = None
    branch: str | None = None
    company: str | None = None
    channels: tuple[str, ...] = field(default_factory=tuple)

    def predicate(self) -> Column | None:
        return _and([
            quantity_cap_predicate(self.cap),
            date_range_predicate(self.start_date, self.end_date),
            equals_predicate(self.courier, self.branch, self.company),
            channels_predicate(self.channels),
        ])


def apply_filters(claims: DataFrame, spec: FilterSpec | None = None) -> DataFrame:
    """All sidebar conditions in one `where`; analytics run on the result."""
    return claims if spec is None else _where(claims, spec.predicate())


def drop_unknown(df: DataFrame, key: str = "courier", strict: bool = True) -> DataFrame:
    """Drop lines whose key is unknown or blank (strict also drops 'N/A')."""
    return df.where(~is_unknown_key(key, strict))


def drop_incomplete(notes: DataFrame, subset: Sequence[str] = ("rota", "latitude", "longitude"),
                    how: str = "any") -> DataFrame:
    """Drop rows missing any (or all) of the given columns."""
    return notes.dropna(how=how, subset=list(subset))


def drop_blank_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Drop rows whose columns outside `keep` are all null."""
    data = [c for c in df.columns if c not in keep]
    return df.dropna(how="all", subset=data) if data else df


def valid_text(c: str) -> Column:
    """True when a raw text cell holds a real value (not null, not a token)."""
    return ~is_na(c)


# DuckDB statement of drop_unknown with its defaults (courier, strict).
DROP_UNKNOWN_SQL = with_claims(
    "SELECT * FROM claims WHERE NOT (upper(courier) IN ('NÃO IDENTIFICADO', 'NAN', '', 'N/A'))")

# DuckDB statement of drop_incomplete over the raw delivery notes.
DROP_INCOMPLETE_SQL = ("SELECT * FROM delivery_notes WHERE rota IS NOT NULL "
                       "AND latitude IS NOT NULL AND longitude IS NOT NULL")
