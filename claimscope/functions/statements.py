"""DuckDB statements of the per-line cleaning queries, keyed by query name."""
from __future__ import annotations

from collections.abc import Callable


def _raw_sql(damage_col: str, shortage_col: str, value: Callable[[str], str], out: str) -> str:
    """kind, line_id, the raw field and its cleaned value for both feeds."""
    return (f"SELECT 'Dano' AS kind, line_id, {damage_col} AS raw, {value(damage_col)} AS {out} "
            f"FROM damage_claims UNION ALL "
            f"SELECT 'Falta', line_id, {shortage_col}, {value(shortage_col)} FROM shortage_claims")


def _per_line_sql() -> dict[str, str]:
    from claimscope.sources import sqltext as q
    from claimscope.sources.feeds import with_claims
    courier = q.first_valid("motorista", "motorista_ultima_viagem")
    return {
        "clean_text": (
            f"SELECT 'Dano' AS kind, line_id, {courier} AS raw, {q.clean(courier)} AS cleaned "
            f"FROM damage_claims UNION ALL SELECT 'Falta', line_id, motorista_ultima_viagem, "
            f"{q.clean('motorista_ultima_viagem')} FROM shortage_claims"),
        "parse_quantity": _raw_sql("qtd_reclamada", "cantidad_itens", q.quantity, "quantity"),
        "parse_claim_date": _raw_sql("data_ocorrencia", "data_ocorrencia", q.claim_date, "occurred_at"),
        "route_key": _raw_sql("id_rota", "rota", q.route, "route"),
        "parse_decimal_comma": (
            f"SELECT nota, export_name, {q.decimal_comma('latitude')} AS latitude, "
            f"{q.decimal_comma('longitude')} AS longitude FROM delivery_notes"),
        "month_label": with_claims(
            f"SELECT kind, line_id, occurred_at, {q.month_label('occurred_at')} AS period FROM claims"),
        "month_ordinal": with_claims(
            f"SELECT period, {q.month_ordinal('period')} AS ordinal FROM (SELECT DISTINCT period FROM claims)"),
    }


# DuckDB statements of the per-line cleaning results, keyed by query name.
PER_LINE_SQL = _per_line_sql()
