"""Readers for the raw CSV exports the claim feeds arrive as.

Exports are Latin-1, ';'-separated, with a header line; delivery-note
exports put a banner of several lines above their header.  Every field is
read as text and typed later by the cleaning functions.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.constants import NA_TOKENS

_BOMS = ("﻿", "ï»¿")


def normalize_header(name: str) -> str:
    """Header without byte-order mark, stripped and lower-cased."""
    for bom in _BOMS:
        name = name.replace(bom, "")
    return name.strip().lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with `normalize_header` (a metadata-only change)."""
    names = [normalize_header(c) for c in df.columns]
    return df if names == df.columns else df.toDF(*names)


def null_tokens(df: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Turn whole-value missing-cell tokens into nulls in every string column."""
    cols = [F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def _csv(spark: SparkSession, sep: str, encoding: str, header: bool):
    return (spark.read.option("header", header).option("sep", sep)
            .option("encoding", encoding).option("quote", '"').option("escape", '"')
            .option("inferSchema", False).option("mode", "PERMISSIVE"))


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ";",
                   encoding: str = "ISO-8859-1", nulls: bool = True) -> DataFrame:
    """CSV exports with a header line, every field as text.

    Headers are normalised (BOM removed, stripped, lower-cased) and, unless
    `nulls` is False, missing-cell tokens become nulls.  Quoted fields may hold
    line breaks.  All files must order their columns alike; `sources.exports`
    reads those that don't.
    """
    df = normalize_headers(_csv(spark, sep, encoding, True).option("multiLine", True).csv(paths))
    return null_tokens(df) if nulls else df


def scan_with_preamble(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                       header_marker: str, sep: str = ";",
                       encoding: str = "ISO-8859-1") -> DataFrame:
    """CSV exports whose header line follows a banner of unknown length.

    Files are read headerless with `columns` as an all-text schema.  The
    header line of each file is the first row whose first field equals
    `header_marker`; rows after it are data.  A row's position in its file is
    (start offset of its split, id within the split), which orders rows
    correctly however a file is split.  Header positions are one row per
    file, so that table is bounded by the number of files.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (_csv(spark, sep, encoding, False).schema(schema).csv(paths)
            .withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_pos", F.struct(F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("row"))))
    headers = (rows.where(F.col(columns[0]) == header_marker)
               .groupBy("_file").agg(F.min("_pos").alias("_header_pos")))
    data = rows.join(F.broadcast(headers), "_file").where(F.col("_pos") > F.col("_header_pos"))
    return null_tokens(data.select(*columns))
