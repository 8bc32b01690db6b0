"""Report tables: drill-down layouts, printable extracts and dataset export."""
from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.constants import KIND_LAYOUT, OVERVIEW_LAYOUT
from claimscope.sources import sqltext as q
from claimscope.sources.feeds import LOAD_DAMAGE_CLAIMS_SQL, feed_order, with_claims

# Columns left out of every detail layout.
HIDDEN_COLUMNS = ("kind", "occurred_at", "line_id", "transportadora", "nome_transportadora",
                  "desvio_logistico", "mes_limpo", "mes")


def drill_down(df: DataFrame, layout: Sequence[str] = OVERVIEW_LAYOUT) -> DataFrame:
    """Detail rows: the layout's columns first, then any other visible column."""
    lead = [c for c in layout if c in df.columns]
    rest = [c for c in df.columns if c not in lead and c not in HIDDEN_COLUMNS]
    return df.select(*lead, *rest)


def kind_drill_down(df: DataFrame) -> DataFrame:
    """Detail rows in the per-kind layout (courier, branch, quantity first)."""
    return drill_down(df, KIND_LAYOUT)


# DuckDB statement of the detail table of all damage lines.
DAMAGE_DETAIL_SQL = f"""
WITH claims AS ({LOAD_DAMAGE_CLAIMS_SQL.replace("description FROM", "description, descricao_ocorrencia FROM")})
SELECT courier, branch, quantity, CASE WHEN NOT {q.is_na('descricao_ocorrencia')} THEN descricao_ocorrencia END
       AS descricao_ocorrencia, customer, order_id, company, channel, route, category, period, description FROM claims"""


def report_line(cols: Sequence[str], width: int = 18, sep: str = " | ") -> Column:
    """Cells cut to `width` characters, joined, without characters above U+00FF."""
    joined = F.concat_ws(sep, *[F.substring(F.col(c).cast("string"), 1, width) for c in cols])
    return F.regexp_replace(joined, "[^\\x{00}-\\x{FF}]", "")


def report_extract(df: DataFrame, order: Sequence[Column], by: str | None = None,
                   n: int = 20, cols: Sequence[str] | None = None) -> DataFrame:
    """The first n rows (by `order`) of each `by` group as printable lines.

    Columns: [by,] line_no, text.  Uses a row_number filter, which Spark
    plans as a partial per-group limit before the shuffle.
    """
    cols = list(cols if cols is not None else [c for c in df.columns if c != by][:4])
    w = (Window.partitionBy(by) if by else Window.partitionBy()).orderBy(*order)
    ranked = df.select(*([by] if by else []), F.row_number().over(w).alias("line_no"),
                       report_line(cols).alias("text"))
    return ranked.where(F.col("line_no") <= n).select(
        *([by] if by else []), F.col("line_no").cast("int").alias("line_no"), "text")


def claims_report_extract(claims: DataFrame, n: int = 20) -> DataFrame:
    """Per-branch extract of claim lines in feed order: customer, company, channel, courier."""
    return report_extract(claims, feed_order(), by="branch", n=n,
                          cols=("customer", "company", "channel", "courier"))


def export_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str,
                   fmt: str = "parquet") -> DataFrame:
    """Write each report as a dataset under out_dir/<name>; list rows written.

    `out_dir` must be new (an existing dataset is never overwritten); jobs
    pass a fresh run folder, so the newest run replaces earlier output for
    readers.  The returned table counts the rows of the written datasets.
    """
    counts = []
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(path)
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        elif fmt == "json":
            reader = reader.schema(df.schema)
        counts.append(reader.load(path).select(F.lit(name).alias("report"),
                                               F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# DuckDB statements of the detail and extract tables.
DRILL_DOWN_SQL = with_claims(
    "SELECT customer, company, channel, courier, branch, order_id, quantity, route, category, period, description FROM claims")

REPORT_EXTRACT_SQL = with_claims(r"""
SELECT branch, CAST(line_no AS INTEGER) AS line_no,
       regexp_replace(concat_ws(' | ', substring(customer, 1, 18), substring(company, 1, 18),
                                substring(channel, 1, 18), substring(courier, 1, 18)),
                      '[^\x{00}-\x{FF}]', '', 'g') AS text
FROM (SELECT *, row_number() OVER (PARTITION BY branch ORDER BY CASE WHEN kind = 'Dano' THEN 0 ELSE 1 END, line_id) AS line_no
      FROM claims) WHERE line_no <= 20""")


def _export_counts_sql() -> str:
    known = "NOT (upper({k}) IN ('NÃO IDENTIFICADO', 'NAN', '', 'N/A'))"
    return with_claims(f"""
SELECT 'overview' AS report, count(*) AS "rows" FROM claims
UNION ALL SELECT 'damage', count(*) FROM claims WHERE kind = 'Dano'
UNION ALL SELECT 'abc', count(DISTINCT courier) FROM claims
UNION ALL SELECT 'courier_recurrence', least(15, count(DISTINCT courier)) FROM claims WHERE {known.format(k='courier')}
UNION ALL SELECT 'customer_recurrence', least(15, count(DISTINCT customer)) FROM claims WHERE {known.format(k='customer')}
UNION ALL SELECT 'followups', count(*) FROM (
  SELECT row_number() OVER (PARTITION BY sheet ORDER BY row_no) AS rn FROM followups
  WHERE NOT (motorista IS NULL AND pedido IS NULL AND aberto_em IS NULL AND status IS NULL
             AND responsavel IS NULL AND valor_ressarcimento IS NULL AND observacao IS NULL)) WHERE rn <= 5""")


# DuckDB statement of the rows export_reports writes per dataset.
EXPORT_REPORTS_SQL = _export_counts_sql()
