"""Hand-worked results on the ten-line fixture."""
import datetime as dt

import pytest

from claimscope.operators import audit, filters, geography, rankings, recurrence, summary, trends
from claimscope.operators.audit import RuleSet
from tests.fixture_claims import claims_df, notes_df


@pytest.fixture(scope="module")
def claims(spark):
    return claims_df(spark).cache()


@pytest.fixture(scope="module")
def routes(spark):
    return geography.build_route_dimension(notes_df(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_date_range_keeps_whole_last_day(claims):
    got = filters.filter_date_range(claims, dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    assert rows(got, "line_id") == [(6,), (7,)]


def test_date_range_needs_both_ends(claims):
    assert filters.filter_date_range(claims, dt.date(2026, 3, 1), None).count() == 10


def test_overview_kpis(claims):
    r = summary.overview_kpis(claims).first()
    assert (r.claim_lines, r.damage_lines, r.shortage_lines) == (10, 5, 5)
    assert (r.damage_share, r.shortage_share, r.items, r.items_per_line) == (0.5, 0.5, 200.0, 20.0)


def test_overview_kpis_empty(claims):
    r = summary.overview_kpis(claims.where("false")).first()
    assert (r.claim_lines, r.damage_share, r.items, r.items_per_line) == (0, 0.0, 0.0, 0.0)


def test_kind_kpis(claims):
    assert rows(summary.kind_kpis(claims), "kind", "items", "items_per_line") == [
        ("Dano", 155.0, 31.0), ("Falta", 45.0, 9.0)]


def test_volume_by_branch(claims):
    assert [tuple(r) for r in summary.volume_by_branch(claims).collect()] == [
        ("North", 144.0), ("South", 56.0)]


def test_courier_leaderboard_tie_goes_to_lowest_branch(claims):
    got = [tuple(r) for r in rankings.courier_leaderboard(claims).collect()]
    assert got == [(1, "D1", 140.0, "North"), (2, "D2", 40.0, "North"),
                   (3, "Não Identificado", 15.0, "North"), (4, "D3", 5.0, "South")]


def test_recurrence_summary(claims):
    got = [tuple(r) for r in recurrence.recurrence_summary(claims).collect()]
    assert got == [("D2", 10.0, 30.0, 40.0, 3), ("D3", 5.0, 0.0, 5.0, 2), ("D1", 140.0, 0.0, 140.0, 1)]


def test_month_matrix(claims):
    got = rows(recurrence.month_matrix(claims), "name", "jan", "fev", "mar", "total")
    assert got == [("D1", 140.0, 0.0, 0.0, 140.0), ("D2", 9.0, 10.0, 21.0, 40.0), ("D3", 0.0, 0.0, 0.0, 0.0)]


def test_trend_weekly_crosses_the_year(claims):
    got = dict(rows(trends.trend_weekly(claims.where("line_id in (1, 2)")), "week", "items"))
    assert got == {"2025-12-29/2026-01-04": 60.0, "2026-01-05/2026-01-11": 50.0}


def test_route_dimension(routes):
    assert rows(routes, "route", "city", "district", "latitude", "longitude") == [
        ("10", "Alfa", "Centro", -23.5, -46.5), ("20", "Beta", "N/A", -22.0, -47.0)]


def test_route_offenders(claims, routes):
    got = rows(geography.route_offenders(claims, routes), "route", "damaged", "missing")
    assert got == [("10", 110, 0), ("20", 40, 10), ("30", 5, 0), ("40", 0, 20), ("Não Identificado", 0, 15)]


def test_route_totals_truncate_before_adding(spark):
    df = spark.createDataFrame([("Dano", "R", 2.9), ("Falta", "R", 2.9)], "kind string, route string, quantity double")
    assert [tuple(r) for r in geography.route_totals(df).collect()] == [("R", 2, 2, 4)]


def test_route_offenders_without_notes(claims, spark):
    empty = geography.build_route_dimension(notes_df(spark).where("false"))
    got = geography.route_offenders(claims, empty).collect()
    assert {(r.city, r.district) for r in got} == {("Sem dados", "Sem dados")}
    lines = geography.geo_enrich(claims, empty).collect()
    assert {(r.city, r.district) for r in lines} == {("Não Identificada", "Não Identificado")}


def test_top_cities_and_districts(claims, routes):
    assert rows(geography.top_cities(claims, routes), "city", "items") == [
        ("Alfa", 110.0), ("Beta", 50.0), ("Não Identificada", 40.0)]
    assert rows(geography.top_districts(claims, routes), "district", "items") == [
        ("Centro", 110.0), ("N/A", 50.0)]


def test_geo_enrich_never_multiplies_lines(claims, routes):
    assert geography.geo_enrich(claims, routes).count() == claims.where("quantity > 0").count()


def test_rules(claims):
    assert rows(audit.flag_high_volume(claims), "line_id") == [(1,), (2,)]
    assert rows(audit.flag_repeated_claims(claims), "line_id") == [(4,), (6,)]
    assert audit.flag_courier_fanout(claims).count() == 0
    assert rows(audit.flag_origin_error(claims), "line_id") == [(6,), (9,)]


def test_fraud_alerts_keep_first_line(claims):
    alerts = audit.fraud_alerts(claims)
    r = audit.alert_summary(alerts).first()
    assert (r.alerts, r.items) == (5, 105.0)
    assert 2 not in {x.line_id for x in alerts.collect()}
    r = audit.alert_summary(audit.fraud_alerts(claims, RuleSet(origin_error=False))).first()
    assert (r.alerts, r.items) == (3, 80.0)


def test_rule_thresholds(spark):
    base = [("Dano", i, f"C{i}", f"P{i}", 0.0, "X", "B", "N/A", None) for i in range(3)]
    df = spark.createDataFrame(
        [("Dano", 1, "C1", "P1", 49.0, "X", "B", "N/A", None), ("Dano", 2, "C2", "P2", 50.0, "X", "B", "N/A", None)]
        + [("Dano", 10 + i, "C9", f"Q{i}", 9.0, "Y", "B", "N/A", None) for i in range(2)]
        + [("Dano", 20 + i, "C8", f"R{i}", 10.0, "Y", "B", "N/A", None) for i in range(2)] + base,
        "kind string, line_id long, customer string, order_id string, quantity double, "
        "courier string, branch string, channel string, description string")
    assert rows(audit.flag_high_volume(df), "line_id") == [(2,)]
    assert rows(audit.flag_repeated_claims(df), "line_id") == [(20,), (21,)]


def test_fanout_threshold(spark):
    lines = [("Dano", i, f"C{i}", f"P{i}", 1.0, "A", "B", "N/A", None) for i in range(20)]
    lines += [("Dano", 100 + i, f"C{i}", f"Q{i}", 1.0, "Z", "B", "N/A", None) for i in range(21)]
    df = spark.createDataFrame(lines, "kind string, line_id long, customer string, order_id string, "
                                      "quantity double, courier string, branch string, channel string, description string")
    assert {r.courier for r in audit.flag_courier_fanout(df).collect()} == {"Z"}
