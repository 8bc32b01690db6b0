"""File readers: Latin-1 CSV exports, banner-line exports, workbooks, missing feeds."""
import os
import tempfile
import zipfile

from pyspark.sql import types as T
from claimscope.sources.delimited import normalize_headers, scan_delimited, scan_with_preamble
from claimscope.sources.feeds import load_damage_claims
from claimscope.sources.tables import RAW_SCHEMAS, read_table, scan_or_empty


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_delimited_latin1_quotes_and_tokens(spark):
    folder = scratch()
    # Invented export rows: a UTF-8 byte-order mark before a Latin-1 body (read back
    # as 'ï»¿'), padded and upper-cased headers, accents, quotes and null tokens.
    text = ('Data ; CLIENTE;obs\r\n'
            '2026-01-02;João;"a;b"\r\n'
            '2026-01-03;N/A;"say ""hi""; ok"\r\n'
            '2026-01-04;;plain\r\n')
    with open(os.path.join(folder, "base.csv"), "wb") as f:
        f.write(b"\xef\xbb\xbf" + text.encode("latin-1"))
    df = scan_delimited(spark, folder)
    assert df.columns == ["data", "cliente", "obs"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("2026-01-02", "João", "a;b"), ("2026-01-03", None, 'say "hi"; ok'),
                    ("2026-01-04", None, "plain")]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1,)], ["﻿ FILIAL "])
    assert normalize_headers(df).columns == ["filial"]


def test_preamble_export_every_row_once(spark):
    folder = scratch()
    for n in range(2):
        lines = [f"Relatorio {n}", "", "gerado em hoje", ";;", "", "filtro: todos", ""]
        lines.append("Rota;Cidade;Bairro;LATITUDE;LONGITUDE")
        lines += [f"{n}{i};Cidade {i};Bairro {i};-23,{i};-46,{i}" for i in range(3000)]
        with open(os.path.join(folder, f"notas_{n}.csv"), "w", encoding="latin-1") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = scan_with_preamble(spark, folder, ["Rota", "Cidade", "Bairro", "LATITUDE", "LONGITUDE"], "Rota")
        routes = [r.Rota for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(routes) == 6000 and len(set(routes)) == 6000


def _xlsx(path: str, sheets: dict[str, list[list[str | None]]]) -> None:
    """Write a minimal workbook: shared strings for column A, inline strings elsewhere."""
    shared: list[str] = []
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        book = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>{book}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                       f'Type="worksheet"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            body = []
            for rn, row in enumerate(rows, start=1):
                cells = []
                for cn, v in enumerate(row):
                    if v is None:
                        continue
                    ref = f"{chr(65 + cn)}{rn}"
                    if cn == 0:
                        shared.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                body.append(f'<row r="{rn}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>{sst}</sst>')


def test_missing_feed_is_typed_and_empty(spark):
    missing = os.path.join(scratch(), "nowhere")
    df = scan_or_empty(spark, missing, RAW_SCHEMAS["damage_claims"])
    assert df.count() == 0
    claims = load_damage_claims(df)
    assert claims.count() == 0 and "quantity" in claims.columns
    assert read_table(spark, scratch(), "followups").schema == RAW_SCHEMAS["followups"]


def test_schema_types_are_stable(spark):
    empty = spark.createDataFrame([], RAW_SCHEMAS["shortage_claims"])
    from claimscope.sources.feeds import load_shortage_claims
    schema = load_shortage_claims(empty).schema
    assert schema["quantity"].dataType == T.DoubleType()
    assert schema["occurred_at"].dataType == T.TimestampNTZType()


def test_conform_schema_and_tags(spark):
    from claimscope.sources.feeds import conform_schema, tag_source, union_notes
    df = spark.createDataFrame([("C1", None, "3"), (None, "B", None)], "customer string, branch string, quantity string")
    out = conform_schema(tag_source(df, {"kind": "Dano", "channel": "N/A"}))
    rows = [tuple(r) for r in out.select("kind", "customer", "branch", "quantity", "channel", "route").collect()]
    assert rows == [("Dano", "C1", "Não Identificado", 3.0, "N/A", "Não Identificado"),
                    ("Dano", "Não Identificado", "B", 0.0, "N/A", "Não Identificado")]
    a = spark.createDataFrame([("1", "X")], "rota string, cidade string")
    b = spark.createDataFrame([("1", "Y")], "rota string, bairro string")
    assert union_notes(a, b, a).count() == 3


def test_csv_export_round_trip_matches_parquet(spark, sf0001):
    """A feed exported as a Latin-1 ';' CSV conforms to the same claims as the table."""
    from pyspark.sql import functions as F
    from claimscope.sources.feeds import load_damage_claims
    raw = read_table(spark, sf0001, "damage_claims")
    text_cols = [F.col(c).cast("string").alias(c) for c in raw.columns]
    latin = raw.select(*text_cols).where(
        F.coalesce(F.concat_ws("", *raw.columns).rlike("[^\\x{00}-\\x{FF}]"), F.lit(False)) == F.lit(False))
    folder = scratch()
    (latin.write.option("header", True).option("sep", ";").option("encoding", "ISO-8859-1")
     .option("quote", '"').option("escape", '"').option("emptyValue", "").option("nullValue", None)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder + "/csv"))
    back = scan_delimited(spark, folder + "/csv", nulls=False)
    back = back.select(*[F.col(c).cast(raw.schema[c].dataType).alias(c) if c in ("line_id",) else F.col(c)
                         for c in back.columns])
    a = load_damage_claims(back).drop("description")
    b = load_damage_claims(latin.withColumn("line_id", F.col("line_id").cast("bigint"))).drop("description")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0
