"""Reading one sheet of many XLSX workbooks in parallel.

Workbooks are read as binary files (one row per file) and decoded inside the
tasks with `mapInPandas`: an XLSX file is a zip of XML parts, so the Python
standard library is enough.  Parallelism is one task per group of files; a
workbook is never sent through the Spark driver.
"""
from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _text(node) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    for s in book.iter(f"{{{_NS['m']}}}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(f"{{{_NS['r']}}}id")]
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def read_sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of a sheet as lists of cell text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return []
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        data = ElementTree.fromstring(z.read(path))
    rows = []
    for row in data.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            idx = _column_index(c.get("r")) if c.get("r") else i
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "s" and v is not None:
                cells[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                cells[idx] = _text(is_) if is_ is not None else None
            else:
                cells[idx] = v.text if v is not None else None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def scan_workbook_sheet(spark: SparkSession, paths: str | Sequence[str], sheet: str,
                        columns: Sequence[str]) -> DataFrame:
    """Rows of sheet `sheet` of every workbook under `paths`.

    The first row of the sheet is its header; `columns` are matched to it by
    name (missing ones are null).  Output: file, row_no (sheet order, 1 for
    the first data row) and `columns` as text.  Rows whose cells are all
    empty are kept, as row order matters to previews.
    """
    cols = list(columns)
    schema = T.StructType([T.StructField("file", T.StringType()),
                           T.StructField("row_no", T.LongType())] +
                          [T.StructField(c, T.StringType()) for c in cols])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = read_sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [(h or "").strip() for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                out = {"file": [], "row_no": []}
                out.update({c: [] for c in cols})
                for n, r in enumerate(rows[1:], start=1):
                    out["file"].append(path)
                    out["row_no"].append(n)
                    for c in cols:
                        i = pos.get(c)
                        out[c].append(r[i] if i is not None and i < len(r) else None)
                yield pd.DataFrame(out)

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(decode, schema)
