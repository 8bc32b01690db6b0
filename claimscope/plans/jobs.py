"""Runnable jobs: each reads the landing tables of a data folder and returns
its result as a DataFrame.

Every function takes (spark, data_dir).  `data_dir` holds one Parquet table
per landing feed (damage_claims.parquet, shortage_claims.parquet,
delivery_notes.parquet, followups.parquet, access_log.parquet).  Jobs that
must leave tables behind write them under `claimscope.plans.output.job_dir`.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.constants import CLAIM_COLUMNS, DAMAGE
from claimscope.functions import (
    clean_text, month_label, month_ordinal, parse_claim_date, parse_decimal_comma,
    parse_quantity, route_key,
)
from claimscope.operators import (
    access, approx, audit, cases, filters, followups, forecasts, geography, graph, orders, pareto, quality, rankings,
    recurrence, reports, scorecards, service, spellings, summary, trends,
)
from claimscope.plans import dossiers
from claimscope.plans.output import job_dir, latest_complete, output_root, run_id, write_table
from claimscope.plans.store import claims_table, routes_table
from claimscope.sources.feeds import (
    DAMAGE_FEED, SHORTAGE_FEED, load_damage_claims as _load_damage, with_claims,
    load_shortage_claims as _load_shortage, map_aliases as _map_aliases, raw_feeds, unify_claims,
)
from claimscope.sources.delimited import normalize_headers
from claimscope.sources.exports import EXPORTS, ROWS_PER_FILE, land_export, landed_files, row_in_file
from claimscope.sources.tables import RAW_SCHEMAS, read_table
from claimscope.streaming import merges
from claimscope.streaming import tables as merges_tables


def _claims(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    """The claims, without months that a selection's days leave out."""
    return claims_table(spark, data_dir, days=(spec.start_date, spec.end_date) if spec else (None, None))


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes_table(spark, data_dir)


# ---------------------------------------------------------------- cleaning ---

def _raw_field(spark: SparkSession, data_dir: str, damage_col: str, shortage_col: str) -> DataFrame:
    d = read_table(spark, data_dir, "damage_claims").select(
        F.lit(DAMAGE_FEED.kind).alias("kind"), "line_id", F.col(damage_col).alias("raw"))
    s = read_table(spark, data_dir, "shortage_claims").select(
        F.lit(SHORTAGE_FEED.kind).alias("kind"), "line_id", F.col(shortage_col).alias("raw"))
    return d.unionByName(s)


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned courier text of every raw line: kind, line_id, raw, cleaned."""
    return raw_feeds(spark, data_dir).select("kind", "line_id", F.col("raw_courier").alias("raw"),
                                             clean_text("raw_courier").alias("cleaned"))


def parse_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed claimed quantity of every raw line."""
    raw = _raw_field(spark, data_dir, "qtd_reclamada", "cantidad_itens")
    return raw.withColumn("quantity", parse_quantity("raw"))


def parse_claim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed claim time of every raw line."""
    raw = _raw_field(spark, data_dir, "data_ocorrencia", "data_ocorrencia")
    return raw.withColumn("occurred_at", parse_claim_date("raw"))


def route_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised route code of every raw line."""
    raw = _raw_field(spark, data_dir, "id_rota", "rota")
    return raw.withColumn("route", route_key("raw"))


def month_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-less month label of every claim line."""
    return _claims(spark, data_dir).select(
        "kind", "line_id", "occurred_at", month_label("occurred_at").alias("period"))


def parse_decimal_comma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-note coordinates parsed from decimal-comma text."""
    notes = read_table(spark, data_dir, "delivery_notes")
    return notes.select("nota", "export_name",
                        parse_decimal_comma("latitude").alias("latitude"),
                        parse_decimal_comma("longitude").alias("longitude"))


def month_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar position of each distinct month label found in claims."""
    periods = _claims(spark, data_dir).select("period").distinct()
    return periods.select("period", month_ordinal("period").alias("ordinal"))


def map_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer and courier values after resolving the alias columns."""
    d = _map_aliases(normalize_headers(read_table(spark, data_dir, "damage_claims")), DAMAGE_FEED)
    s = _map_aliases(normalize_headers(read_table(spark, data_dir, "shortage_claims")), SHORTAGE_FEED)
    return d.unionByName(s)


# ----------------------------------------------------------------- loading ---

def load_damage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw damage line conformed to the canonical claim columns."""
    return _load_damage(normalize_headers(read_table(spark, data_dir, "damage_claims")))


def load_shortage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw shortage line conformed to the canonical claim columns."""
    return _load_shortage(normalize_headers(read_table(spark, data_dir, "shortage_claims")))


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified claims of both feeds, as the stored `claims` table (written
    once per version of the raw feeds; a missing feed is logged and skipped)."""
    return claims_table(spark, data_dir)


def build_route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per route from both note exports, as the stored `routes` table
    (written once per version of the delivery notes)."""
    return routes_table(spark, data_dir)


def load_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up rows that name a courier."""
    return followups.load_followups(read_table(spark, data_dir, "followups"))


def import_exports(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Every claim line of a folder of CSV exports, with its file, row and place.

    `data_dir` holds one sub-folder of export files per landing table.  They are
    landed in `landing_dir` (a new folder by default), which every other job can
    start from; the claims, routes and known follow-ups are stored as well.  A
    missing export is logged and the rest is loaded.
    """
    out = landing_dir or job_dir(spark, "import_exports")
    for export in EXPORTS:
        land_export(spark, data_dir, export, out)
    write_table(load_followups(spark, out), f"{out}/known_followups")
    files = [landed_files(read_table(spark, out, table)).withColumn("kind", F.lit(feed.kind))
             for table, feed in (("damage_claims", DAMAGE_FEED), ("shortage_claims", SHORTAGE_FEED))]
    lines = geography.locate(_claims(spark, out), _routes(spark, out)).withColumn(
        "file_no", F.floor(F.col("line_id") / ROWS_PER_FILE))
    return lines.join(F.broadcast(files[0].unionByName(files[1])), ["kind", "file_no"]).select(
        "kind", "source_file", row_in_file().alias("row_no"),
        *[c for c in CLAIM_COLUMNS if c not in ("kind", "line_id")], "city", "district")


# ---------------------------------------------------------------- filters ---

def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim detail rows in the overview layout."""
    return reports.drill_down(_claims(spark, data_dir))


def first_line_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first claim line of each order."""
    return audit.first_line_per_order(_claims(spark, data_dir))


# Example selection used by the single-filter jobs when run without parameters:
# hide lines above 100 items, keep the second half of 2025, one branch spelling,
# two channel spellings.
EXAMPLE_CAP = 100.0
EXAMPLE_START, EXAMPLE_END = dt.date(2025, 7, 1), dt.date(2025, 12, 31)
EXAMPLE_BRANCH = "CD Aramis"
EXAMPLE_CHANNELS = ("Revenda", "VENDA DIRETA")


def filter_quantity_cap(spark: SparkSession, data_dir: str, cap: float | None = EXAMPLE_CAP) -> DataFrame:
    """Claim lines at or below a quantity cap."""
    return filters.filter_quantity_cap(_claims(spark, data_dir), cap)


def filter_date_range(spark: SparkSession, data_dir: str, start_date: dt.date | None = EXAMPLE_START,
                      end_date: dt.date | None = EXAMPLE_END) -> DataFrame:
    """Claim lines within an inclusive range of whole days (all lines if an end is None)."""
    return filters.filter_date_range(claims_table(spark, data_dir, days=(start_date, end_date)), start_date, end_date)


def filter_equals(spark: SparkSession, data_dir: str, courier: str | None = None,
                  branch: str | None = EXAMPLE_BRANCH, company: str | None = None) -> DataFrame:
    """Claim lines of a chosen courier, branch and company (unset ones filter nothing)."""
    return filters.filter_equals(_claims(spark, data_dir), courier, branch, company)


def filter_channels(spark: SparkSession, data_dir: str,
                    channels: tuple[str, ...] = EXAMPLE_CHANNELS) -> DataFrame:
    """Claim lines whose channel is in a list (an empty list keeps all)."""
    return filters.filter_channels(_claims(spark, data_dir), list(channels))


# DuckDB statements of the single-filter jobs with their example selection.
FILTER_QUANTITY_CAP_SQL = with_claims(f"SELECT * FROM claims WHERE quantity <= {EXAMPLE_CAP}")
FILTER_DATE_RANGE_SQL = with_claims(
    f"SELECT * FROM claims WHERE occurred_at >= DATE '{EXAMPLE_START}' "
    f"AND occurred_at < DATE '{EXAMPLE_END}' + INTERVAL 1 DAY")
FILTER_EQUALS_SQL = with_claims(f"SELECT * FROM claims WHERE branch = '{EXAMPLE_BRANCH}'")
FILTER_CHANNELS_SQL = with_claims(
    "SELECT * FROM claims WHERE channel IN (" + ", ".join(f"'{c}'" for c in EXAMPLE_CHANNELS) + ")")


def apply_filters(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    """Claim lines passing the sidebar selection (all lines with no selection)."""
    return filters.apply_filters(_claims(spark, data_dir, spec), spec)


def drop_unknown(spark: SparkSession, data_dir: str, key: str = "courier", strict: bool = True) -> DataFrame:
    """Claim lines whose courier (or customer) is known."""
    return filters.drop_unknown(_claims(spark, data_dir), key, strict)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-note rows with a route and both coordinates."""
    return filters.drop_incomplete(read_table(spark, data_dir, "delivery_notes"))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of all claims."""
    return summary.facet_values(_claims(spark, data_dir))


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default filter bounds of all claims."""
    return summary.filter_bounds(_claims(spark, data_dir))


# ------------------------------------------------------------------- rules ---

def flag_high_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines with a critical quantity."""
    return audit.flag_high_volume(_claims(spark, data_dir))


def flag_repeated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating a customer's exact claimed quantity of ten or more."""
    return audit.flag_repeated_claims(_claims(spark, data_dir))


def flag_courier_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of couriers touching more than twenty distinct customers."""
    return audit.flag_courier_fanout(_claims(spark, data_dir))


def flag_origin_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose description points to an origin error."""
    return audit.flag_origin_error(_claims(spark, data_dir))


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line per (order, reason) of all rule hits."""
    return audit.fraud_alerts(_claims(spark, data_dir))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fraud alerts and their items."""
    return audit.alert_summary(audit.fraud_alerts(_claims(spark, data_dir), columns=("quantity",)))


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of couriers and customers linked by fraud alerts."""
    return graph.alert_components(audit.fraud_alerts(_claims(spark, data_dir), columns=("courier", "customer")))


# --------------------------------------------------------------- geography ---

def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged, missing and total items per route."""
    return geography.route_totals(_claims(spark, data_dir))


def route_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located routes with a positive total, largest first."""
    return geography.route_offenders(_claims(spark, data_dir), _routes(spark, data_dir))


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive claim lines with city and district."""
    return geography.geo_enrich(_claims(spark, data_dir), _routes(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the most claimed items."""
    return geography.top_cities(_claims(spark, data_dir), _routes(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten districts with the most claimed items."""
    return geography.top_districts(_claims(spark, data_dir), _routes(spark, data_dir))


def route_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines per known route with place and coordinates."""
    return geography.route_map_points(_claims(spark, data_dir), _routes(spark, data_dir))


def route_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose delivery notes disagree on the city."""
    return geography.route_city_conflicts(read_table(spark, data_dir, "delivery_notes"))


# ----------------------------------------------------------------- summary ---

def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of all claims."""
    return summary.overview_kpis(_claims(spark, data_dir))


def kind_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, lines and items per line per kind."""
    return summary.kind_kpis(_claims(spark, data_dir))


def volume_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and item share per kind."""
    return summary.volume_by_kind(_claims(spark, data_dir))


def volume_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per branch, largest first."""
    return summary.volume_by_branch(_claims(spark, data_dir))


def modal_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each courier's most frequent branch."""
    return summary.modal_branch(_claims(spark, data_dir))


def top_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten couriers with the most claimed items."""
    return rankings.top_couriers(_claims(spark, data_dir))


def courier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten couriers with their modal branch."""
    return rankings.courier_leaderboard(_claims(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most claimed items."""
    return rankings.top_categories(_claims(spark, data_dir))


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto curve of couriers."""
    return pareto.cumulative_share(_claims(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of couriers."""
    return pareto.abc_classes(_claims(spark, data_dir))


def recurrence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months and items per known courier."""
    return recurrence.recurrence_stats(_claims(spark, data_dir))


def top_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen worst repeat-offender couriers."""
    return recurrence.top_recurrent(_claims(spark, data_dir))


def top_offender_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claim lines of the fifteen worst repeat-offender couriers."""
    return recurrence.top_offender_claims(_claims(spark, data_dir))


def kind_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged, missing and total items per courier."""
    return recurrence.kind_pivot(_claims(spark, data_dir))


def recurrence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dossier table of the fifteen worst repeat-offender couriers."""
    return recurrence.recurrence_summary(_claims(spark, data_dir))


def month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per courier and year-less month."""
    return recurrence.month_matrix(_claims(spark, data_dir))


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per month and branch."""
    return trends.trend_monthly(_claims(spark, data_dir))


def trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per week and branch."""
    return trends.trend_weekly(_claims(spark, data_dir))


def month_kind_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per year-less month and kind."""
    return trends.month_kind_comparison(_claims(spark, data_dir))


def branch_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and lines by branch, month and kind with subtotals."""
    return trends.branch_trend_rollup(_claims(spark, data_dir))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claims measure per courier."""
    return scorecards.courier_scorecard(_claims(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claims measure per customer."""
    return scorecards.customer_scorecard(_claims(spark, data_dir))


def followup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five non-blank rows of each follow-up sheet."""
    return followups.followup_preview(read_table(spark, data_dir, "followups"))


def followup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up cases and reimbursed amounts per sheet and status."""
    return followups.followup_outcomes(read_table(spark, data_dir, "followups"))


def cross_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with both damage and shortage claims."""
    return orders.cross_feed_orders(_claims(spark, data_dir))


def courier_branch_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers whose claims name two or more branches."""
    return orders.courier_branch_spread(_claims(spark, data_dir))


def followup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of claimed orders with a follow-up, per kind."""
    return followups.followup_coverage(_claims(spark, data_dir),
                                       read_table(spark, data_dir, "followups"))


def validate_claim_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem counts per feed; failing lines are written as a quarantine table."""
    path = f"{job_dir(spark, 'validate_claim_feeds')}/quarantine"
    quality.quarantine(raw_feeds(spark, data_dir)).write.parquet(path)
    return quality.issue_counts(spark.read.parquet(path))


def late_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, undated lines and late-exported lines per export file."""
    return quality.late_claim_audit(raw_feeds(spark, data_dir))


def report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-branch printable extract of the first twenty claim lines."""
    return reports.claims_report_extract(_claims(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                   out_dir: str | None = None) -> DataFrame:
    """Write the six report datasets under `out_dir` and list the rows written.

    Each run writes a new folder and, last, its list of datasets.  From then on
    `current_reports` names that run, so a re-run replaces earlier output in one
    step and readers never see half of it.
    """
    claims = _claims(spark, data_dir)
    fu = read_table(spark, data_dir, "followups")
    tables = {
        "overview": reports.drill_down(claims),
        "damage": reports.drill_down(claims.where(F.col("kind") == DAMAGE)),
        "abc": pareto.abc_classes(claims),
        "courier_recurrence": recurrence.recurrence_summary(claims, "courier", 15),
        "customer_recurrence": recurrence.recurrence_summary(claims, "customer", 15),
        "followups": followups.followup_preview(fu),
    }
    run = f"{(out_dir or _reports_dir(spark)).rstrip('/')}/{run_id()}"
    return write_table(reports.export_reports(spark, tables, run, fmt), f"{run}/written")


def _reports_dir(spark: SparkSession) -> str:
    return f"{output_root(spark)}/export_reports"


def current_reports(spark: SparkSession, out_dir: str | None = None) -> str | None:
    """The folder with the newest complete set of report datasets, or None before the first."""
    return latest_complete(spark, out_dir or _reports_dir(spark), "written/_SUCCESS")


def damage_detail(spark: SparkSession, data_dir: str, spec: filters.FilterSpec | None = None) -> DataFrame:
    """Every selected damage line with its damage reason among the leading columns."""
    lines = _load_damage(normalize_headers(read_table(spark, data_dir, "damage_claims")), ("descricao_ocorrencia",))
    return reports.kind_drill_down(filters.apply_filters(lines, spec))


# ------------------------------------------------------- orders and service ---

def order_claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claimed order's claim lines and follow-ups in time order."""
    return cases.order_claim_history(_claims(spark, data_dir), read_table(spark, data_dir, "followups"))


def followup_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from claim to follow-up per courier and follow-up status."""
    return cases.followup_resolution_time(_claims(spark, data_dir), read_table(spark, data_dir, "followups"))


def reimbursement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order has no claim, is paid more than once or carries fraud alerts."""
    claims = _claims(spark, data_dir)
    return cases.reimbursement_audit(claims, audit.fraud_alerts(claims, columns=("order_id", "reason")), read_table(spark, data_dir, "followups"))


def recover_unknown_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims table with unknown names filled from records of the same order, written and read back."""
    filled = cases.recover_unknown_claims(_claims(spark, data_dir), read_table(spark, data_dir, "delivery_notes"),
                                          read_table(spark, data_dir, "followups"))
    return write_table(filled, f"{job_dir(spark, 'recover_unknown_claims')}/claims")


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written forms of names and their main form; also writes the claims with main forms in place."""
    out = job_dir(spark, "unify_spellings")
    claims = _claims(spark, data_dir)
    forms = write_table(spellings.unify_spellings(claims), f"{out}/spellings")
    write_table(spellings.with_main_spellings(claims, forms), f"{out}/claims")
    return forms


def claim_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from claim to export per branch and month."""
    damage, shortage = (read_table(spark, data_dir, name).select(
        F.col("filial").alias("raw_branch"), F.col("data_ocorrencia").alias("raw_date"), "exported_at")
        for name in ("damage_claims", "shortage_claims"))
    return service.claim_aging(damage.unionByName(shortage))


def route_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per hundred delivery notes on each route."""
    return service.route_claim_rate(_claims(spark, data_dir), read_table(spark, data_dir, "delivery_notes"))


def branch_action_plan(spark: SparkSession, data_dir: str, k: int = 5,
                       spec: filters.FilterSpec | None = None) -> DataFrame:
    """The k worst branches of the selected claims, each with what to tackle first."""
    return service.branch_action_plan(filters.apply_filters(_claims(spark, data_dir, spec), spec), k)


def access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per login."""
    return access.access_counts(read_table(spark, data_dir, "access_log"))


def approx_courier_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per courier."""
    return approx.approx_courier_fanout(_claims(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least one percent of claim lines."""
    return approx.approx_heavy_customers(_claims(spark, data_dir))


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of quantity per branch."""
    return approx.approx_quantity_percentiles(_claims(spark, data_dir))


# ------------------------------------------------------------------- tabs ---

def _run(spark: SparkSession, job: str, dossier: dossiers.Dossier) -> DataFrame:
    """Write the dossier into a fresh run folder of `job`; return its main table."""
    return dossiers.run_dossier(dossier, job_dir(spark, job))


def overview_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Overview tab: KPIs plus rankings, kind split, detail and report."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "overview_dossier", dossiers.overview_dossier(claims, spec))


def damage_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Damage tab."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "damage_dossier", dossiers.damage_dossier(claims, spec, damage_detail(spark, data_dir, spec)))


def shortage_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Shortage tab."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "shortage_dossier", dossiers.shortage_dossier(claims, spec))


def abc_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """ABC tab."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "abc_dossier", dossiers.abc_dossier(claims, spec))


def courier_recurrence_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Courier recurrence tab."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "courier_recurrence_dossier",
                dossiers.recurrence_dossier(claims, spec, "courier"))


def customer_recurrence_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Customer recurrence tab."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "customer_recurrence_dossier",
                dossiers.recurrence_dossier(claims, spec, "customer"))


def route_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Routes tab: writes the route dimension, then the tables over it."""
    out = job_dir(spark, "route_dossier")
    return dossiers.run_dossier(
        dossiers.route_dossier(_claims(spark, data_dir), _routes(spark, data_dir), spec), out)


def followup_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up tab."""
    return _run(spark, "followup_dossier",
                dossiers.followup_dossier(read_table(spark, data_dir, "followups")))


def fraud_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Fraud tab: writes the alert list and its summary."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "fraud_dossier", dossiers.fraud_dossier(claims, spec))


def trend_dossier(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Trends tab."""
    claims = _claims(spark, data_dir, spec)
    return _run(spark, "trend_dossier", dossiers.trend_dossier(claims, spec))


# ---------------------------------------------------------------- merges ---

def _month_batches(df: DataFrame, ts: str) -> list[str]:
    """Distinct 'yyyy-MM' months of a timestamp column, oldest first (bounded by the calendar)."""
    return [r[0] for r in df.select(F.date_format(ts, "yyyy-MM").alias("m")).distinct()
            .orderBy("m").collect()]


def _in_month(df: DataFrame, ts: str, month: str) -> DataFrame:
    """Rows whose `ts` lies in a month, by a range that Parquet readers can test on statistics."""
    first = dt.date.fromisoformat(f"{month}-01")
    after = (first + dt.timedelta(days=31)).replace(day=1)
    bound = lambda day: F.lit(str(day)).cast(df.schema[ts].dataType)
    return df.where((F.col(ts) >= bound(first)) & (F.col(ts) < bound(after)))


def upsert_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds, one export month at a time, into a new claims table
    keyed by (kind, line_id); the first month is merged twice to show that a
    re-merged batch adds nothing."""
    table = f"{job_dir(spark, 'upsert_claim_lines')}/claims"
    feeds = [(_load_damage, normalize_headers(read_table(spark, data_dir, "damage_claims"))),
             (_load_shortage, normalize_headers(read_table(spark, data_dir, "shortage_claims")))]
    months = sorted(set().union(*[_month_batches(raw, "exported_at") for _, raw in feeds]))
    for month in months + months[:1]:
        d, s = (conform(_in_month(raw, "exported_at", month))
                for conform, raw in feeds)
        merges.upsert_claim_lines(spark, table, unify_claims(d, s))
    return merges_tables.read_insert_only(spark, table, _claims_schema(spark))


def _claims_schema(spark: SparkSession):
    return _load_damage(spark.createDataFrame([], RAW_SCHEMAS["damage_claims"])).schema


def access_counter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the access log, one month of arrival (received_at) at a time, into
    a per-login session counter; the first month is merged twice."""
    state = job_dir(spark, "access_counter_upsert")
    log = read_table(spark, data_dir, "access_log")
    months = _month_batches(log, "received_at")
    for month in months + months[:1]:
        merges.merge_access_batch(spark, state, _in_month(log, "received_at", month))
    return merges.access_counter(spark, state)


def followup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases for the follow-up team, those with the most items first."""
    return cases.followup_worklist(_claims(spark, data_dir), read_table(spark, data_dir, "followups"))


def late_claim_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each month so far and once its late claims have been exported."""
    damage, shortage = (read_table(spark, data_dir, name).select(
        F.lit(kind).alias("kind"), parse_claim_date("data_ocorrencia").alias("occurred_at"), "exported_at",
        parse_quantity(quantity).alias("quantity"))
        for name, kind, quantity in (("damage_claims", DAMAGE_FEED.kind, "qtd_reclamada"),
                                     ("shortage_claims", SHORTAGE_FEED.kind, "cantidad_itens")))
    return forecasts.late_claim_forecast(damage.unionByName(shortage))
