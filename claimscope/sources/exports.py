"""Landing tables from the CSV exports of the source systems.

Exports are Latin-1 files with ';' between fields.  Files of one feed may order
their columns differently, spell headers in their own way, hold line breaks
inside quoted fields and put a banner above the header line.  Every file is
therefore read by its own header, and all files of a feed in one pass.  The
landing tables have the layout that all other jobs start from.
"""
from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.functions import real_value, strip_ws
from claimscope.plans.output import write_table
from claimscope.sources.tables import RAW_SCHEMAS, table_path

log = logging.getLogger(__name__)

# A line's number is its file's number times this, plus its row in the file.
ROWS_PER_FILE = 1 << 32

_COURIER = ("motorista_ultima_viagem", "motorista ultima viagem", "motorista última viagem")


@dataclass(frozen=True)
class Export:
    """How one kind of export becomes a landing table.

    `header` names columns that only a header line names together.  `file_column`
    takes the file's name and `row_column` the line's place in the feed.
    `first_column` is the first one of the file, whatever its header says.
    """
    table: str
    header: tuple[str, ...]
    file_column: str
    row_column: str | None = None
    first_column: str | None = None
    spellings: dict[str, tuple[str, ...]] = field(default_factory=dict)


EXPORTS = (
    Export("damage_claims", ("filial", "qtd_reclamada"), "source_file", "line_id", "data_ocorrencia",
           {"motorista_ultima_viagem": _COURIER}),
    Export("shortage_claims", ("filial", "cantidad_itens"), "source_file", "line_id", "data_ocorrencia",
           {"motorista_ultima_viagem": _COURIER}),
    Export("delivery_notes", ("rota", "cidade"), "export_name"),
    Export("followups", ("motorista",), "sheet", "row_no"),
)


def _header_name(cell: Column) -> Column:
    """A header cell without byte-order mark, quotes and padding, in lower case."""
    plain = F.regexp_replace(F.coalesce(cell, F.lit("")), '﻿|ï»¿|"', "")
    return F.lower(strip_ws(plain))


def _decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_name(path: Column, column: str) -> Column:
    """The file's own name, or the value of its partition folder `column=value`."""
    folder = F.regexp_extract(_decoded(path), f"/{column}=([^/]+)/", 1)
    return F.when(folder != "", _decoded(folder)).otherwise(F.regexp_extract(_decoded(path), "[^/]+$", 0))


def _most_fields(spark: SparkSession, folder: str, header: tuple[str, ...]) -> int:
    """The number of fields in the widest header line of a folder's exports."""
    line = F.lower("value")
    is_header = reduce(lambda a, b: a & b, [line.contains(name) for name in header])
    headers = spark.read.text(folder, recursiveFileLookup=True).where(is_header)
    return headers.agg(F.max(F.size(F.split("value", ";")))).first()[0] or 1


def land_export(spark: SparkSession, exports_dir: str, export: Export, landing_dir: str) -> bool:
    """Write the landing table of one kind of export, found in the sub-folder of the table's name.

    Missing-cell tokens become null, and columns that no file has are null.  Files
    count in the order of their names.  Line breaks inside fields stay (as a plain
    line feed in files whose own lines end in CR LF).  A file without the header line is no
    export of this kind and is left out.  Returns False, with a warning, if the
    folder is missing.
    """
    folder = f"{exports_dir.rstrip('/')}/{export.table}"
    try:
        fields = [f"_c{i}" for i in range(_most_fields(spark, folder, export.header))]
        raw = (spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in fields]))
               .csv(folder, sep=";", encoding="ISO-8859-1", quote='"', escape='"',
                    multiLine=True, recursiveFileLookup=True))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("no export of %s under %s; continuing without it", export.table, exports_dir)
        return False
    # A file is read by one task from top to bottom, so its rows have consecutive numbers.
    lines = write_table(raw.select(F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_at"),
                                   F.array(*fields).alias("_cells")), f"{landing_dir}/lines/{export.table}")
    names = F.transform("_cells", _header_name)
    is_header = reduce(lambda a, b: a & b, [F.array_contains(names, name) for name in export.header])
    layout = RAW_SCHEMAS[export.table]
    read = [c for c in layout if c.name not in (export.file_column, export.row_column)]

    def place(column: str) -> Column:
        if column == export.first_column:
            return F.lit(1)
        found = [F.array_position("_names", F.lit(name)) for name in export.spellings.get(column, (column,))]
        return F.coalesce(*[F.when(at > 0, at.cast("int")) for at in found])

    # One row per file from here on.
    headers = (lines.where(is_header).groupBy("_path").agg(F.min("_at").alias("_header"), F.min_by(names, "_at").alias("_names"))
               .withColumn("_file", _file_name(F.col("_path"), export.file_column)))
    headers = headers.select("_path", "_header", "_file", F.row_number().over(Window.orderBy("_file", "_path")).alias("_file_no"),
                             *[place(c.name).alias(f"_at_{c.name}") for c in read])
    row = F.col("_at") - F.col("_header")
    columns = {c.name: real_value(F.get("_cells", F.col(f"_at_{c.name}") - 1)).try_cast(c.dataType) for c in read}
    columns[export.file_column] = F.col("_file")
    if export.row_column:
        columns[export.row_column] = F.col("_file_no") * F.lit(ROWS_PER_FILE) + row
    # Every task gets all headers: lines are many times more, and none of them is moved.
    landed = lines.join(F.broadcast(headers), "_path").where(row > 0)
    landed.select(*[columns[c.name].alias(c.name) for c in layout]).write.parquet(table_path(landing_dir, export.table))
    return True


def row_in_file(number: str = "line_id") -> Column:
    """A landed line's row in its file, from 1."""
    return F.col(number) % ROWS_PER_FILE


def landed_files(lines: DataFrame, file_column: str = "source_file", number: str = "line_id") -> DataFrame:
    """`file_no` and name of the files that landed lines come from."""
    return lines.select(F.floor(F.col(number) / ROWS_PER_FILE).alias("file_no"), file_column).distinct()
