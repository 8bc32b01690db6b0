"""Column expressions that turn raw export text into numbers."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscope.functions.text import _col, is_na, strip_ws

# A plain decimal: optional sign, ASCII digits, optionally a point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_quantity(c: Column | str, stripped: Column | None = None) -> Column:
    """Claimed quantity as a double; 0 when the text is not a plain number.

    '1,5', 'nan', 'inf', '1d' and '1e3' are rejected on purpose: a bare cast
    would accept some of them and NaN would then pass every threshold.
    """
    c = _col(c)
    stripped = strip_ws(c) if stripped is None else stripped
    return (F.when(is_na(c), F.lit(0.0))
            .when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))
            .otherwise(F.lit(0.0)))


def parse_decimal_comma(c: Column | str) -> Column:
    """Coordinate written with a decimal comma ('-23,5') as a double, else null."""
    stripped = strip_ws(F.translate(_col(c), ",", "."))
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))


def parse_brazilian_number(c: Column | str) -> Column:
    """Amount written as '1.234,56' (point thousands, comma decimals) as a double, else null."""
    stripped = strip_ws(_col(c))
    plain = F.translate(F.regexp_replace(stripped, r"\.", ""), ",", ".")
    shaped = stripped.rlike(r"^[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?$") | \
        stripped.rlike(r"^[+-]?[0-9]+(,[0-9]+)?$")
    return F.when(shaped, plain.try_cast("double"))
