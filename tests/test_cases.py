"""Order histories, follow-up waits, payments, spellings and quantiles against rows worked out by hand."""
import datetime as dt

import pytest

from claimscope.constants import CLAIM_COLUMNS, UNKNOWN
from claimscope.operators import cases, forecasts, quantiles, service, spellings
from claimscope.plans.store import CLAIMS_SCHEMA
from claimscope.sources.tables import RAW_SCHEMAS


def _claims(spark, *rows):
    base = {c: UNKNOWN for c in CLAIM_COLUMNS} | {"quantity": 1.0, "occurred_at": None, "description": None}
    return spark.createDataFrame([tuple((base | r)[c] for c in CLAIM_COLUMNS) for r in rows], CLAIMS_SCHEMA)


def _table(spark, name, *rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


@pytest.fixture(scope="module")
def claims(spark):
    first = {"kind": "Dano", "line_id": 1, "order_id": "0012", "customer": "Ana", "courier": "Rui", "route": "7",
             "branch": "Sul", "occurred_at": _day(5)}
    return _claims(
        spark, first, first,
        {"kind": "Falta", "line_id": 1, "order_id": "12.0", "route": "7", "branch": "sul", "occurred_at": _day(3)},
        {"kind": "Falta", "line_id": 2, "order_id": "9", "customer": "ANA", "branch": "Sul", "quantity": 4.0},
        {"kind": "Falta", "line_id": 3})


@pytest.fixture(scope="module")
def followups(spark):
    return _table(
        spark, "followups",
        {"row_no": 1, "sheet": "danos", "motorista": "Rui", "pedido": "12", "aberto_em": _day(9),
         "status": " ressarcido", "valor_ressarcimento": "1.234,56"},
        {"row_no": 2, "sheet": "danos", "motorista": "Rui", "pedido": "012", "aberto_em": _day(4),
         "status": "Ressarcido ", "valor_ressarcimento": "-5"},
        {"row_no": 3, "sheet": "faltas", "motorista": "Eva", "pedido": "77", "status": "RESSARCIDO"},
        {"row_no": 4, "sheet": "faltas", "status": "Ressarcido"},
        {"row_no": 5, "sheet": "faltas"})


def test_order_history_numbers_records_in_time_order(claims, followups):
    rows = cases.order_claim_history(claims, followups).where("order_no = '12'").orderBy("step").collect()
    assert [(r.step, r.source, r.record_id) for r in rows] == [
        (1, "Falta", 1), (2, "followup", 2), (3, "Dano", 1), (4, "followup", 1)]


def test_only_followups_after_a_claim_are_timed(claims, followups):
    rows = {(r.courier, r.status): tuple(r)[2:] for r in cases.followup_resolution_time(claims, followups).collect()}
    assert rows == {("Rui", "RESSARCIDO"): (2, 1, 4.0, 4.0), ("Eva", "RESSARCIDO"): (1, 0, None, None),
                    (UNKNOWN, "RESSARCIDO"): (1, 0, None, None)}


def test_payments_are_held_against_claims_alerts_and_each_other(spark, claims, followups):
    alerts = spark.createDataFrame([("0012", "a"), ("12", "a"), ("12.0", "b"), (UNKNOWN, "c")], "order_id string, reason string")
    rows = {r.row_no: tuple(r)[3:] for r in cases.reimbursement_audit(claims, alerts, followups).collect()}
    assert rows == {1: ("12", 1234.56, False, True, 2), 2: ("12", None, False, True, 2),
                    3: ("77", None, True, False, 0), 4: (None, None, True, False, 0)}


def test_unknown_names_are_filled_only_when_the_order_agrees(spark, claims, followups):
    notes = _table(spark, "delivery_notes", {"nota": 1, "pedido": "9", "rota": "5.0"}, {"nota": 2, "pedido": "9", "rota": "5"})
    filled = cases.recover_unknown_claims(claims, notes, followups)
    assert filled.count() == 5
    rows = {(r.kind, r.line_id): (r.customer, r.courier, r.route) for r in filled.collect()}
    assert rows == {("Dano", 1): ("Ana", "Rui", "7"), ("Falta", 1): ("Ana", "Rui", "7"),
                    ("Falta", 2): ("ANA", UNKNOWN, "5"), ("Falta", 3): (UNKNOWN, UNKNOWN, UNKNOWN)}


def test_spellings_follow_the_form_on_most_lines(claims):
    forms = spellings.unify_spellings(claims)
    rows = {(r.field, r.value): tuple(r)[2:] for r in forms.collect()}
    assert rows["customer", "ANA"] == ("Ana", 1, 3) and rows["branch", "sul"] == ("Sul", 1, 4)
    assert spellings.plain_name("JOSÉ   Luís") == "jose luis"
    assert {r.branch for r in spellings.with_main_spellings(claims, forms).collect()} == {"Sul", UNKNOWN}


def test_quantiles_are_actual_values_whatever_the_bins(spark):
    values = [-7, -7, -3, 0, 2, 5, 5, 9, 40, 41]
    df = spark.createDataFrame([("g", v) for v in values] + [("one", 3), ("none", None)], "k string, v long")
    for width in (1, 5, 1000):
        rows = quantiles.exact_quantiles(df, ["k"], "v", {"half": 50, "most": 95}, width).collect()
        assert sorted(map(tuple, rows)) == [("g", 2, 41), ("one", 3, 3)]


def test_claim_rate_keeps_routes_of_either_side(spark, claims):
    notes = _table(spark, "delivery_notes", {"nota": 1, "rota": "7"}, {"nota": 1, "rota": "7.0"}, {"nota": 2, "rota": " 8 "})
    rows = sorted(map(tuple, service.route_claim_rate(claims, notes).collect()))
    assert rows == [("7", 1, 3, 3.0, 300.0), ("8", 1, 0, 0.0, 0.0)]


def test_action_plan_names_only_known_values(claims):
    rows = service.branch_action_plan(claims, k=1).collect()
    assert [tuple(r) for r in rows] == [(1, "Sul", 6.0, 0.75, "Rui", 2.0, None, None, "7", 2.0)]


def test_worklist_leaves_out_closed_cases(spark, claims, followups):
    opened = _table(spark, "followups", {"row_no": 9, "sheet": "faltas", "pedido": "9", "aberto_em": _day(8), "status": "Aberto"},
                    {"row_no": 10, "sheet": "faltas", "pedido": "9", "aberto_em": _day(6)})
    # The damage case of order 12 was paid; its shortage case was never opened.
    assert [tuple(r) for r in cases.followup_worklist(claims, followups.unionByName(opened)).orderBy("position").collect()] == [
        (1, "Falta", "9", 1, 4.0, None, 2, _day(8)),
        (2, "Falta", "12", 1, 1.0, _day(3), 0, None)]


def test_forecast_raises_recent_months_by_earlier_growth(spark):
    def line(claimed, exported, quantity):
        month = lambda n: n and dt.datetime(2025 + (n - 1) // 12, (n - 1) % 12 + 1, 5)
        return "Dano", month(claimed), month(exported), float(quantity)

    # Month 11 grows from 10 to 15 to 18 items, month 12 from 10 to 25, and month 13 has 8 so far.
    rows = [line(11, 11, 10), line(11, 12, 5), line(11, 13, 3), line(12, 11, 4), line(12, 12, 6), line(12, 13, 15),
            line(13, 13, 8), line(14, 13, 99), line(None, 13, 7)]
    lines = spark.createDataFrame(rows, "kind string, occurred_at timestamp_ntz, exported_at timestamp_ntz, quantity double")
    found = {r.month: (r.reported, r.factor, r.expected) for r in forecasts.late_claim_forecast(lines).collect()}
    assert found == {"2025-11": (18, 1, 18), "2025-12": (25, pytest.approx(1.2), pytest.approx(30)),
                     "2026-01": (8, pytest.approx(2.4), pytest.approx(19.2))}
    assert forecasts.late_claim_forecast(lines.limit(0)).count() == 0


def test_order_history_puts_only_large_orders_into_one_global_order(claims, followups, monkeypatch):
    def history():
        return sorted(map(repr, cases.order_claim_history(claims.unionByName(claims), followups).collect()))

    with monkeypatch.context() as without:
        without.setattr(cases, "running_total", None)
        small = history()
    monkeypatch.setattr(cases, "LARGE_ORDER", 3)
    assert len(small) > 4 and history() == small
