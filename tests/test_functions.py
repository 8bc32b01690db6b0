"""Dirty raw values and what the cleaning functions make of them.

Every value here (names included) is made up for the tests.
"""
import datetime as dt

from pyspark.sql import functions as F

from claimscope.functions import (
    clean_text, is_unknown_key, month_label, month_ordinal, parse_claim_date,
    parse_decimal_comma, parse_quantity, route_key,
)


def apply(spark, fn, values, out_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_clean_text(spark):
    got = apply(spark, clean_text, ["\tAna ", "NaN", None, "   ", " N/A ", "N/A", " nan ", "Zé  Silva", "NAN"])
    assert got == ["Ana", "Não Identificado", "Não Identificado", "", "N/A", "Não Identificado",
                   "Não Identificado", "Zé  Silva", "Não Identificado"]


def test_parse_quantity(spark):
    got = apply(spark, parse_quantity, [" 3 ", "2.5", "-1", "1,5", "nan", "1d", None, "inf", "2.0",
                                        "1e3", "", "dez", "+4", ".5"])
    assert got == [3.0, 2.5, -1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0, 4.0, 0.0]


def test_parse_claim_date(spark):
    got = apply(spark, parse_claim_date, [
        "2026-04-03", "03/04/2026", "3/4/2026", "31/02/2026", "45123", "junk", None, "",
        " 2026-03-04 10:22:00 ", "4/3/2026 9:05", "4/3/2026 9:05:07", "2026-13-01", "2026-3-4",
        "4/3/2026 24:00", "sem data"])
    assert got == [
        dt.datetime(2026, 4, 3), dt.datetime(2026, 4, 3), dt.datetime(2026, 4, 3), None, None, None, None,
        None, dt.datetime(2026, 3, 4, 10, 22), dt.datetime(2026, 3, 4, 9, 5),
        dt.datetime(2026, 3, 4, 9, 5, 7), None, None, None, None]


def test_route_key(spark):
    got = apply(spark, route_key, ["12.0", " 12 ", "12.00", "120", None, "N/A", "12.0.0"])
    assert got == ["12", "12", "12.00", "120", "Não Identificado", "Não Identificado", "12.0"]


def test_parse_decimal_comma(spark):
    got = apply(spark, parse_decimal_comma, ["-23,5", "1.234,5", "x", "", None, " -46,25 ", "7"])
    assert got == [-23.5, None, None, None, None, -46.25, 7.0]


def test_month_label_and_ordinal(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 9),), (dt.datetime(2026, 12, 1),), (None,)],
                               "t timestamp_ntz")
    labels = [r.p for r in df.select(month_label("t").alias("p")).collect()]
    assert labels == ["Jan", "Dez", "Não Identificado"]
    got = apply(spark, month_ordinal, ["Jan", "Dez", "Não Identificado", "jan"])
    assert got == [1, 12, None, None]


def test_unknown_keys(spark):
    values = ["não identificado", "NaN", "", "N/A", "n/a", "Ana", None]
    strict = apply(spark, lambda c: is_unknown_key(c, True), values)
    loose = apply(spark, lambda c: is_unknown_key(c, False), values)
    assert strict == [True, True, True, True, True, False, None]
    assert loose == [True, True, True, False, False, False, None]


def test_parse_brazilian_number(spark):
    from claimscope.functions import parse_brazilian_number
    got = apply(spark, parse_brazilian_number, ["1.234,56", "312,17", " 45 ", "1,234.56", "x", None, "12.34", "-7,5"])
    assert got == [1234.56, 312.17, 45.0, None, None, None, None, -7.5]
