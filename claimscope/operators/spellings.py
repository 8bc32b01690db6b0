"""Names that the exports write in several ways."""
from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.constants import DAMAGE
from claimscope.sources.feeds import with_claims

# Claim columns that hold names.
NAME_FIELDS = ("customer", "courier", "branch", "category", "channel", "company")


def plain_name(name: str) -> str:
    """The name without accents, in lower case, each run of white space as one space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.lower())


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def _field_value(field: str):
    """A name column; the company of shortage lines is stamped on them, not written by an export."""
    return F.when(F.col("kind") == DAMAGE, F.col(field)) if field == "company" else F.col(field)


def unify_spellings(claims: DataFrame) -> DataFrame:
    """Each written form of a name, its main form and the claim lines of both.

    Forms that differ only in case, accents or spacing are one name; its main form
    is the one on most lines, then the lowest.  Lines are counted per form before
    anything else, so Python sees each form once.
    """
    forms = (claims.select(F.explode(F.array(*[
                F.struct(F.lit(f).alias("field"), _field_value(f).alias("value")) for f in NAME_FIELDS])).alias("_f"))
             .select("_f.*").where(F.col("value").isNotNull())
             .groupBy("field", "value").agg(F.count(F.lit(1)).alias("claim_lines"))
             .withColumn("_name", _plain_names("value")))
    names = forms.groupBy("field", "_name").agg(
        F.min(F.struct((-F.col("claim_lines")).alias("n"), "value")).alias("_main"),
        F.sum("claim_lines").alias("name_lines"))
    return forms.join(names, ["field", "_name"]).select(
        "field", "value", F.col("_main.value").alias("main_value"), "claim_lines", "name_lines")


def with_main_spellings(claims: DataFrame, spellings: DataFrame) -> DataFrame:
    """The claims with every name in its main form; `spellings` is a stored result of `unify_spellings`."""
    out = claims
    for field in NAME_FIELDS:
        variants = (spellings.where((F.col("field") == field) & (F.col("value") != F.col("main_value")))
                    .select(F.col("value").alias("_value"), F.col("main_value").alias("_main")))
        out = (out.join(variants, _field_value(field) == F.col("_value"), "left")
               .withColumn(field, F.coalesce("_main", field)).drop("_value", "_main"))
    return out.select(*claims.columns)


# DuckDB statement of unify_spellings.
UNIFY_SPELLINGS_SQL = with_claims(r"""
, f AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value FROM claims" + (f" WHERE kind = '{DAMAGE}'" if f == "company" else "")
    for f in NAME_FIELDS) + r"""),
c AS (SELECT field, value, count(*) AS claim_lines,
             regexp_replace(lower(strip_accents(value)), '[\s\x{A0}]+', ' ', 'g') AS name FROM f GROUP BY field, value)
SELECT field, value, first_value(value) OVER (PARTITION BY field, name ORDER BY claim_lines DESC, value) AS main_value,
       claim_lines, CAST(sum(claim_lines) OVER (PARTITION BY field, name) AS BIGINT) AS name_lines FROM c""")
