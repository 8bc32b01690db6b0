"""Tab jobs: everything one dashboard tab shows, over one filter selection.

A dossier is a main table plus named side tables, all lazy.  `run_dossier`
writes them to the job's folder.  The jobs in `claimscope.plans.jobs` build
dossiers over a claims table written once per job, so the raw feeds are
parsed once per job rather than once per table.
"""
from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, SHORTAGE
from claimscope.operators.audit import RuleSet, alert_summary, fraud_alerts
from claimscope.operators.filters import FilterSpec, apply_filters
from claimscope.operators.followups import followup_preview
from claimscope.operators.geography import (
    route_offenders, top_cities, top_districts,
)
from claimscope.operators.pareto import abc_classes
from claimscope.operators.rankings import courier_leaderboard, top_categories, top_couriers
from claimscope.operators.recurrence import (
    month_matrix, recurrence_summary, top_offender_claims, top_recurrent,
)
from claimscope.operators.reports import drill_down, kind_drill_down, report_extract
from claimscope.operators.summary import kind_kpis, overview_kpis, volume_by_branch, volume_by_kind
from claimscope.operators.trends import month_kind_comparison, trend_monthly, trend_weekly
from claimscope.plans.output import write_table


@dataclass
class Dossier:
    """A tab's main table and its side tables, all lazy."""
    main: DataFrame
    parts: dict[str, DataFrame] = field(default_factory=dict)


def _ranking_report(top: DataFrame) -> DataFrame:
    return report_extract(top, [F.col("rank")], cols=("rank", "courier", "items"))


def overview_dossier(claims: DataFrame, spec: FilterSpec | None = None) -> Dossier:
    """KPIs of the selection plus leaderboard, kind split, categories, detail and report."""
    sel = apply_filters(claims, spec)
    return Dossier(overview_kpis(sel), {
        "courier_leaderboard": courier_leaderboard(sel, 10),
        "volume_by_kind": volume_by_kind(sel),
        "top_categories": top_categories(sel, 10),
        "detail": drill_down(sel),
        "report": _ranking_report(top_couriers(sel, 15)),
    })


def _kind_dossier(claims: DataFrame, spec: FilterSpec | None, kind: str,
                  with_report: bool) -> Dossier:
    sel = apply_filters(claims, spec)
    parts = {
        "courier_leaderboard": courier_leaderboard(sel, 10, kind),
        "volume_by_branch": volume_by_branch(sel, kind),
        "top_categories": top_categories(sel, 10, kind),
        "detail": kind_drill_down(sel.where(F.col("kind") == kind)),
    }
    if with_report:
        parts["report"] = _ranking_report(top_couriers(sel, 15, kind))
    return Dossier(kind_kpis(sel).where(F.col("kind") == kind), parts)


def damage_dossier(claims: DataFrame, spec: FilterSpec | None = None,
                   detail: DataFrame | None = None) -> Dossier:
    """Damage KPIs, leaderboard, branch volumes, categories, detail and report.

    `detail` replaces the detail table, which otherwise lacks the damage reasons
    that the claims table does not keep.
    """
    dossier = _kind_dossier(claims, spec, DAMAGE, with_report=True)
    if detail is not None:
        dossier.parts["detail"] = detail
    return dossier


def shortage_dossier(claims: DataFrame, spec: FilterSpec | None = None) -> Dossier:
    """Shortage KPIs, leaderboard, branch volumes, categories and detail."""
    return _kind_dossier(claims, spec, SHORTAGE, with_report=False)


def abc_dossier(claims: DataFrame, spec: FilterSpec | None = None) -> Dossier:
    """Pareto classes of couriers over the selection, with a printable report."""
    abc = abc_classes(apply_filters(claims, spec))
    report = report_extract(abc, [F.col("position")], cols=("courier", "items", "cum_share", "class"))
    return Dossier(abc, {"report": report})


def recurrence_dossier(claims: DataFrame, spec: FilterSpec | None = None,
                       key: str = "courier", k: int = 15) -> Dossier:
    """Top repeat offenders, their month heat map and the dossier table."""
    sel = apply_filters(claims, spec)
    summary = recurrence_summary(sel, key, k)
    report = report_extract(summary, [F.desc("periods"), F.desc("total"), F.asc("name")],
                            cols=("name", "damaged", "missing", "total"))
    return Dossier(summary, {
        "top_recurrent": top_recurrent(sel, key, k),
        "month_matrix": month_matrix(top_offender_claims(sel, key, k), key),
        "report": report,
    })


def route_dossier(claims: DataFrame, routes: DataFrame | None,
                  spec: FilterSpec | None = None) -> Dossier:
    """Route offender table plus the top cities and districts."""
    sel = apply_filters(claims, spec)
    parts = {"top_cities": top_cities(sel, routes, 10),
             "top_districts": top_districts(sel, routes, 10)}
    return Dossier(route_offenders(sel, routes), parts)


def followup_dossier(followups: DataFrame) -> Dossier:
    """Preview of both follow-up sheets and a report of the damage sheet
    preview (the shortage sheet's when the damage sheet has none)."""
    preview = followup_preview(followups)
    pref = F.when(F.col("sheet") == "danos", F.lit(0)).otherwise(F.lit(1))
    # The preview holds at most ten rows, so this window is tiny.
    chosen = (preview.withColumn("_pref", pref)
              .withColumn("_best", F.min("_pref").over(Window.partitionBy()))
              .where(F.col("_pref") == F.col("_best"))
              .drop("_pref", "_best"))
    report = report_extract(chosen, [F.col("row_no")],
                            cols=("motorista", "pedido", "status", "responsavel"))
    return Dossier(preview, {"report": report})


def fraud_dossier(claims: DataFrame, spec: FilterSpec | None = None,
                  rules: RuleSet = RuleSet()) -> Dossier:
    """Alerts of all rules over the selection and their summary."""
    alerts = fraud_alerts(apply_filters(claims, spec), rules)
    return Dossier(alerts, {"alert_summary": alert_summary(alerts)})


def trend_dossier(claims: DataFrame, spec: FilterSpec | None = None) -> Dossier:
    """Monthly and weekly items per branch and the month-by-kind comparison."""
    sel = apply_filters(claims, spec)
    return Dossier(trend_monthly(sel), {
        "trend_weekly": trend_weekly(sel),
        "month_kind_comparison": month_kind_comparison(sel),
    })


def run_dossier(dossier: Dossier, out_dir: str) -> DataFrame:
    """Write every side table and the main table under out_dir; return the
    main table as written."""
    for name, df in dossier.parts.items():
        df.write.parquet(f"{out_dir}/{name}")
    return write_table(dossier.main, f"{out_dir}/main")


def _kind_row_sql(kind: str) -> str:
    from claimscope.sources.feeds import with_claims
    return with_claims(f"""
SELECT kind, sum(quantity) AS items, count(*) AS claim_lines, sum(quantity) / count(*) AS items_per_line
FROM claims WHERE kind = '{kind}' GROUP BY kind""")


# DuckDB statements of the main tables of the damage and shortage tabs (no selection).
DAMAGE_DOSSIER_SQL = _kind_row_sql(DAMAGE)
SHORTAGE_DOSSIER_SQL = _kind_row_sql(SHORTAGE)
