"""Fraud and audit rules over the claims.

Each rule sees the claims minus lines of unknown customers (loose rule: 'N/A'
stays) and returns the flagged lines with a `reason`.  Rules that need a
group statistic (repeated quantities, courier fan-out) aggregate to one row
per key first and bring the verdict back with a join on that key, so no
window ever holds a hot group, and the verdict table is broadcast only when
adaptive execution measures it small.
"""
from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.constants import (
    ALERT_COLUMNS, CLAIM_COLUMNS, FANOUT_MAX_CUSTOMERS, HIGH_VOLUME_MIN, ORIGIN_ERROR_PATTERNS,
    REASON_FANOUT, REASON_HIGH_VOLUME, REASON_ORIGIN_ERROR, REASON_REPEATED, REPEATED_MIN,
)
from claimscope.functions import is_unknown_key
from claimscope.operators.skew import join_spread
from claimscope.operators.windows import first_per_key, first_positions, rows_at
from claimscope.sources.feeds import feed_position, with_claims


@dataclass(frozen=True)
class RuleSet:
    """Thresholds and switches of the fraud dossier."""
    high_volume_min: float = HIGH_VOLUME_MIN
    repeated_min: float = REPEATED_MIN
    fanout_max_customers: int = FANOUT_MAX_CUSTOMERS
    origin_error: bool = True
    origin_patterns: tuple[str, ...] = ORIGIN_ERROR_PATTERNS


def rule_input(claims: DataFrame) -> DataFrame:
    """Claims the rules look at: unknown customers removed ('N/A' kept)."""
    return claims.where(~is_unknown_key("customer", strict=False))


def _hits(lines: DataFrame, reason: str | Column) -> DataFrame:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return lines.select(r.alias("reason"), *[c for c in ALERT_COLUMNS if c != "reason"])


def origin_error_match(patterns: tuple[str, ...] = ORIGIN_ERROR_PATTERNS) -> Column:
    """Description contains any pattern, ignoring case with Unicode rules."""
    text = F.lower(F.col("description"))
    out = F.lit(False)
    for p in patterns:
        out = out | F.coalesce(text.contains(p.lower()), F.lit(False))
    return out


def repeated_pairs(lines: DataFrame, min_quantity: float = REPEATED_MIN) -> DataFrame:
    """(customer, quantity) pairs held by more than one line at or above the minimum."""
    return (lines.where(F.col("quantity") >= min_quantity)
            .groupBy("customer", "quantity").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("customer", "quantity"))


def fanout_couriers(lines: DataFrame, max_customers: int = FANOUT_MAX_CUSTOMERS) -> DataFrame:
    """Couriers whose lines touch more than `max_customers` distinct customers.

    Exact: (courier, customer) pairs are de-duplicated map-side first, so the
    unknown courier costs one row per distinct customer, not one per line.
    """
    return (lines.select("courier", "customer").distinct()
            .groupBy("courier").agg(F.count(F.lit(1)).alias("_customers"))
            .where(F.col("_customers") > max_customers).select("courier"))


def flag_high_volume(claims: DataFrame, min_quantity: float = HIGH_VOLUME_MIN) -> DataFrame:
    """Lines with quantity >= min_quantity.

    Few lines have one, so customers are looked at last.
    """
    return _hits(rule_input(claims.where(F.col("quantity") >= min_quantity)), REASON_HIGH_VOLUME)


def flag_repeated_claims(claims: DataFrame, min_quantity: float = REPEATED_MIN) -> DataFrame:
    """All lines of (customer, quantity >= min) pairs that occur more than once."""
    lines = rule_input(claims).where(F.col("quantity") >= min_quantity)
    flagged = lines.join(repeated_pairs(lines, min_quantity), ["customer", "quantity"], "left_semi")
    return _hits(flagged, REASON_REPEATED)


def flag_courier_fanout(claims: DataFrame,
                        max_customers: int = FANOUT_MAX_CUSTOMERS) -> DataFrame:
    """All lines of couriers with more than max_customers distinct customers."""
    lines = rule_input(claims)
    flagged = join_spread(lines, fanout_couriers(lines, max_customers), ["courier"], ["line_id"], "left_semi", copy_all=True)
    return _hits(flagged, REASON_FANOUT)


def flag_origin_error(claims: DataFrame,
                      patterns: tuple[str, ...] = ORIGIN_ERROR_PATTERNS) -> DataFrame:
    """Lines whose description points to an error at origin."""
    return _hits(rule_input(claims).where(origin_error_match(patterns)), REASON_ORIGIN_ERROR)


def rule_hits(claims: DataFrame, rules: RuleSet = RuleSet()) -> DataFrame:
    """Every hit of all rules as (order_id, reason, position) in one pass over the claims.

    The text rule is settled while scanning, so descriptions go no further.  The
    two group verdicts are attached with left joins on their own keys (one row
    per key, so lines never multiply); each line then explodes into one row per
    reason it triggers.  Only lines at or above the repeat threshold take part in
    the (customer, quantity) join.
    """
    origin = origin_error_match(rules.origin_patterns) if rules.origin_error else F.lit(False)
    lines = rule_input(claims).select("order_id", "customer", "courier", "quantity", feed_position().alias("position"),
                                      origin.alias("_origin"))
    pairs = repeated_pairs(lines, rules.repeated_min).withColumn("_repeat", F.lit(True))
    fanout = fanout_couriers(lines, rules.fanout_max_customers).withColumn("_fanout", F.lit(True))
    high = join_spread(lines.where(F.col("quantity") >= rules.repeated_min), pairs, ["customer", "quantity"],
                       ["position"], "left")
    low = lines.where(~(F.col("quantity") >= rules.repeated_min)).withColumn(
        "_repeat", F.lit(None).cast("boolean"))
    flagged = join_spread(high.unionByName(low), fanout, ["courier"], ["position"], "left", copy_all=True)
    reasons = F.array_compact(F.array(
        F.when(F.col("quantity") >= rules.high_volume_min, F.lit(REASON_HIGH_VOLUME)),
        F.when(F.col("_repeat"), F.lit(REASON_REPEATED)),
        F.when(F.col("_fanout"), F.lit(REASON_FANOUT)),
        F.when(F.col("_origin"), F.lit(REASON_ORIGIN_ERROR))))
    return flagged.select("order_id", F.explode(reasons).alias("reason"), "position")


def fraud_alerts(claims: DataFrame, rules: RuleSet = RuleSet(), columns: Sequence[str] = ALERT_COLUMNS) -> DataFrame:
    """All rule hits, keeping the first line (feed order) per (order, reason).

    All unknown orders collapse to one row per reason.  Alerts are found among
    orders, reasons and line positions; only then are the wanted `columns` fetched,
    for the lines of alerts alone.
    """
    found = first_positions(rule_hits(claims, rules), ["order_id", "reason"], "position").select("reason", "position")
    wanted = [c for c in columns if c != "reason"]
    return rows_at(claims.select(feed_position().alias("position"), *wanted), found, "position").select(*columns)


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Number of alerts and the items they involve (0 with no alert)."""
    return alerts.agg(F.count(F.lit(1)).alias("alerts"),
                      F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("items"))


def first_line_per_order(claims: DataFrame) -> DataFrame:
    """One line per order_id: the first in feed order (damage first, then line_id)."""
    return first_per_key(claims, ["order_id"], feed_position()).select(*CLAIM_COLUMNS)


_INPUT = "SELECT * FROM claims WHERE NOT (upper(customer) IN ('NÃO IDENTIFICADO', 'NAN', ''))"
_SEL = "kind, line_id, customer, order_id, quantity, courier, branch, channel, description"
_ORIGIN = " OR ".join(f"contains(lower(description), '{p}')" for p in ORIGIN_ERROR_PATTERNS)

_RULES_CTE = f"""
, inp AS ({_INPUT}),
r1 AS (SELECT '{REASON_HIGH_VOLUME}' AS reason, {_SEL} FROM inp WHERE quantity >= 50),
r2 AS (SELECT '{REASON_REPEATED}' AS reason, {_SEL} FROM inp i WHERE quantity >= 10 AND
       (SELECT count(*) FROM inp j WHERE j.quantity >= 10 AND j.customer = i.customer AND j.quantity = i.quantity) > 1),
r3 AS (SELECT '{REASON_FANOUT}' AS reason, {_SEL} FROM inp WHERE courier IN
       (SELECT courier FROM inp GROUP BY courier HAVING count(DISTINCT customer) > 20)),
r4 AS (SELECT '{REASON_ORIGIN_ERROR}' AS reason, {_SEL} FROM inp WHERE coalesce({_ORIGIN}, false)),
hits AS (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4),
alerts AS (SELECT reason, {_SEL} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, reason
                               ORDER BY CASE WHEN kind = 'Dano' THEN 0 ELSE 1 END, line_id) AS rn
  FROM hits) WHERE rn = 1)"""

# DuckDB statements of the rules, the alert list and its summary.
FLAG_HIGH_VOLUME_SQL = with_claims(_RULES_CTE + "\nSELECT * FROM r1")
FLAG_REPEATED_CLAIMS_SQL = with_claims(_RULES_CTE + "\nSELECT * FROM r2")
FLAG_COURIER_FANOUT_SQL = with_claims(_RULES_CTE + "\nSELECT * FROM r3")
FLAG_ORIGIN_ERROR_SQL = with_claims(_RULES_CTE + "\nSELECT * FROM r4")
FRAUD_ALERTS_SQL = with_claims(_RULES_CTE + "\nSELECT * FROM alerts")
ALERT_SUMMARY_SQL = with_claims(_RULES_CTE + "\nSELECT count(*) AS alerts, coalesce(sum(quantity), 0) AS items FROM alerts")
FIRST_LINE_PER_ORDER_SQL = with_claims("""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY CASE WHEN kind = 'Dano' THEN 0 ELSE 1 END, line_id) AS rn
  FROM claims) WHERE rn = 1""")
