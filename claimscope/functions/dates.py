"""Column expressions for claim dates and year-less month labels."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.constants import MONTH_LABELS, UNKNOWN
from claimscope.functions.text import _col, strip_ws

# yyyy-MM-dd, optionally followed by HH:mm:ss.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# d/M/yyyy (day first, one or two digits), optionally followed by H:mm[:ss].
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"


def claim_date_fields(stripped: Column) -> Column:
    """Shape check and numeric fields of stripped date text, as one struct.

    Fields: iso / dmy (which shape matched) and the six numbers in text
    order.  Computing this struct in its own projection lets Spark split
    and check the text once per value.
    """
    parts = F.split(stripped, "[-/ :]")

    def part(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i)).try_cast("int"), F.lit(0))

    return F.struct(stripped.rlike(ISO_DATE).alias("iso"), stripped.rlike(DAY_FIRST_DATE).alias("dmy"),
                    *[part(i).alias(f"p{i}") for i in range(1, 7)])


def claim_date_from_fields(f: Column) -> Column:
    """The TIMESTAMP_NTZ described by `claim_date_fields`, null when it is no real date."""
    iso = f["iso"]
    year = F.when(iso, f["p1"]).otherwise(f["p3"])
    day = F.when(iso, f["p3"]).otherwise(f["p1"])
    month, hour, minute, second = f["p2"], f["p4"], f["p5"], f["p6"]
    valid = (iso | f["dmy"]) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_claim_date(c: Column | str) -> Column:
    """Parse claim date text into a TIMESTAMP_NTZ, null when it is no real date.

    The shape is checked by a regular expression first, then the text is turned
    year first and cast, which rejects impossible dates such as 31/02/2026.
    Spreadsheet serials ('45123') and other text give null.  The stripped text
    is used twice only: Spark repeats its work for every use in an expression.
    """
    stripped = strip_ws(_col(c))
    year_first = F.regexp_replace(stripped, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$2-$1")
    return F.when(stripped.rlike(f"{ISO_DATE}|{DAY_FIRST_DATE}"), year_first.try_cast("timestamp_ntz"))


def month_label(ts: Column | str) -> Column:
    """Year-less month label (Jan..Dez) of a timestamp; unknown when null."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.coalesce(F.try_element_at(labels, F.month(_col(ts))), F.lit(UNKNOWN))


def month_ordinal(label: Column | str) -> Column:
    """Calendar position 1..12 of a month label; null for any other text."""
    labels = F.array(*[F.lit(m) for m in MONTH_LABELS])
    return F.nullif(F.array_position(labels, _col(label)), F.lit(0)).cast("int")
