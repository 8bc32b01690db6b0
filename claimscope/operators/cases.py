"""Following an order through claims, delivery notes and follow-up sheets.

The exports write order numbers differently ('00123', '123.0'), so records are
matched on `order_number`.  Orders are reduced to one row each before they meet
lines, and the lines of an order are dealt over several tasks.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.constants import DAMAGE, SHORTAGE
from claimscope.functions import (
    clean_text, is_unknown_key, order_number, parse_brazilian_number, route_key, strip_ws,
)
from claimscope.operators.checkpoints import checkpointed
from claimscope.operators.filters import drop_blank_rows
from claimscope.operators.quantiles import MICROS_PER_DAY, counted_values, exact_quantiles, micros_between
from claimscope.operators.skew import HOT_KEYS, join_spread
from claimscope.operators.windows import running_total
from claimscope.sources import sqltext as q
from claimscope.sources.feeds import with_claims

# Claim kind that each follow-up sheet deals with.
SHEET_KINDS = {"danos": DAMAGE, "faltas": SHORTAGE}

# Follow-up status of a case that was paid, lower-cased.
PAID_STATUS = "ressarcido"

# Follow-up statuses of closed cases, lower-cased: paid, denied, cancelled.
CLOSED_STATUSES = (PAID_STATUS, "negado", "cancelado")


# An order with more records than this may be numbered by several tasks.
LARGE_ORDER = 1000


def _sheet_kind() -> Column:
    kind = F.lit(None).cast("string")
    for sheet, name in SHEET_KINDS.items():
        kind = F.when(F.col("sheet") == sheet, F.lit(name)).otherwise(kind)
    return kind


def _followup_order() -> Column:
    return order_number(clean_text("pedido"))


def order_claim_history(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Every claim line of an order and its follow-up rows, numbered in time order.

    A line delivered several times counts once.  Undated records come last; ties
    go by source, then record.  The records of an order meet in one task, which numbers
    them; those of the largest orders are spread over tasks instead.
    """
    text = F.lit(None).cast("string")
    lines = (claims.select(order_number("order_id").alias("order_no"), F.col("kind").alias("source"),
                           F.col("line_id").alias("record_id"), F.col("occurred_at").alias("happened_at"),
                           "customer", "courier", "branch", "quantity", "description",
                           text.alias("status"), text.alias("valor_ressarcimento"))
             .where(F.col("order_no").isNotNull()))
    rows = followups.select(
        _followup_order().alias("order_no"), F.lit("followup").alias("source"),
        F.col("row_no").cast("bigint").alias("record_id"),
        F.col("aberto_em").cast("timestamp_ntz").alias("happened_at"), text.alias("customer"),
        clean_text("motorista").alias("courier"), text.alias("branch"),
        F.lit(None).cast("double").alias("quantity"), F.col("observacao").alias("description"),
        "status", "valor_ressarcimento").where(F.col("order_no").isNotNull())
    claimed = lines.select("order_no").distinct()
    records = lines.unionByName(join_spread(rows, claimed, ["order_no"], ["record_id"]).select(*lines.columns))
    large = (records.groupBy("order_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_ORDER)
             .orderBy(F.desc("_n"), "order_no").limit(HOT_KEYS).select("order_no").transform(checkpointed))
    by_time = [F.asc_nulls_last("happened_at"), F.asc("source"), F.asc("record_id")]
    # Copies of a line have its order, so they meet in the same task and whole records move once.
    numbered = (records.join(F.broadcast(large), "order_no", "left_anti").repartition("order_no").distinct()
                .withColumn("step", F.row_number().over(Window.partitionBy("order_no").orderBy(*by_time)).cast("bigint")))
    columns = ["order_no", "step", *[c for c in lines.columns if c != "order_no"]]
    if large.isEmpty():
        return numbered.select(*columns)
    spread = records.join(F.broadcast(large), "order_no", "left_semi").distinct().withColumn("_one", F.lit(1.0))
    placed = running_total(spread, [F.asc("order_no"), *by_time], "_one", "_total", "_position")
    first = placed.groupBy("order_no").agg(F.min("_position").alias("_first"))
    stepped = placed.join(F.broadcast(first), "order_no").withColumn("step", (F.col("_position") - F.col("_first") + 1).cast("bigint"))
    return numbered.select(*columns).unionByName(stepped.select(*columns))


def followup_resolution_time(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Per courier and status: follow-up rows, those that can be timed, and their median and longest wait in days.

    The wait runs from the order's first claim of the sheet's kind to the opening of
    the follow-up.  Follow-ups opened before any claim, or without a date, are not timed.
    """
    rows = drop_blank_rows(followups, keep=("row_no", "sheet")).select(
        "row_no", clean_text("motorista").alias("courier"), F.upper(clean_text("status")).alias("status"),
        _sheet_kind().alias("kind"), _followup_order().alias("order_no"),
        F.col("aberto_em").cast("timestamp_ntz").alias("opened_at"))
    claimed = (claims.select("kind", order_number("order_id").alias("order_no"), "occurred_at")
               .where(F.col("order_no").isNotNull() & F.col("occurred_at").isNotNull())
               .groupBy("kind", "order_no").agg(F.min("occurred_at").alias("claimed_at")))
    dated = rows.where(F.col("order_no").isNotNull() & F.col("opened_at").isNotNull())
    keys = ["courier", "status"]
    waits = counted_values(join_spread(dated, claimed, ["kind", "order_no"], ["row_no"])
                           .where(F.col("claimed_at") <= F.col("opened_at"))
                           .select(*keys, micros_between("claimed_at", "opened_at").alias("wait")), keys, "wait")
    timed = waits.groupBy(*keys).agg(F.sum("n").alias("timed"), F.max("wait").alias("longest"))
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("followups"))
            .join(timed, keys, "left").join(exact_quantiles(waits, keys, "wait", {"median": 50}, counted=True), keys, "left")
            .select(*keys, "followups", F.coalesce("timed", F.lit(0)).cast("bigint").alias("timed"),
                    (F.col("median") / MICROS_PER_DAY).alias("median_days"),
                    (F.col("longest") / MICROS_PER_DAY).alias("longest_days")))


def followup_worklist(claims: DataFrame, followups: DataFrame, closed: tuple[str, ...] = CLOSED_STATUSES) -> DataFrame:
    """Claimed orders whose case is still open, in the order in which to work on them.

    A case is an order and a claim kind.  It is open unless one of its follow-up rows has
    a status in `closed` (lower-cased), or if nobody has opened it yet.  Cases with the most
    items come first, then the oldest.  A line delivered several times counts once.
    """
    keys = ["kind", "order_no"]
    cases = (claims.select("kind", order_number("order_id").alias("order_no"), "line_id", "quantity", "occurred_at")
             .where(F.col("order_no").isNotNull()).distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("claim_lines"), F.sum("quantity").alias("items"),
                                 F.min("occurred_at").alias("oldest_at")))
    opened = (followups.select(_sheet_kind().alias("kind"), _followup_order().alias("order_no"),
                               F.col("aberto_em").cast("timestamp_ntz").alias("opened_at"),
                               F.lower(strip_ws("status")).isin(*closed).alias("closed"))
              .where(F.col("order_no").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("followups"), F.max("opened_at").alias("last_opened_at"),
                                  F.max("closed").alias("closed")))
    still_open = cases.join(opened, keys, "left").where(~F.coalesce("closed", F.lit(False)))
    order = [F.desc("items"), F.asc_nulls_last("oldest_at"), F.asc("kind"), F.asc("order_no")]
    placed = running_total(still_open.withColumn("_one", F.lit(1.0)), order, "_one", "_total", "_position")
    return placed.select(F.col("_position").cast("bigint").alias("position"), *keys, "claim_lines", "items", "oldest_at",
                         F.coalesce("followups", F.lit(0)).cast("bigint").alias("followups"), "last_opened_at")


def reimbursement_audit(claims: DataFrame, alerts: DataFrame, followups: DataFrame) -> DataFrame:
    """Each payment of the follow-up sheets with what speaks against it.

    `unclaimed`: no claim line of the sheet's kind has the order.  `repeated`: the
    sheet pays the order again.  `reasons`: distinct fraud reasons of the order.  A
    payment that names no order is unclaimed, not repeated, and has no reasons.
    """
    payments = followups.where(F.lower(strip_ws("status")) == PAID_STATUS).select(
        "row_no", "sheet", _sheet_kind().alias("kind"), clean_text("motorista").alias("courier"),
        _followup_order().alias("order_no"),
        F.when(strip_ws("valor_ressarcimento").rlike("^[0-9]"),
               parse_brazilian_number("valor_ressarcimento")).alias("amount"))
    claimed = (claims.select("kind", order_number("order_id").alias("order_no"))
               .where(F.col("order_no").isNotNull()).distinct().withColumn("_claimed", F.lit(True)))
    paid = (payments.where(F.col("order_no").isNotNull())
            .groupBy("sheet", "order_no").agg(F.count(F.lit(1)).alias("_payments")))
    reasons = (alerts.select(order_number("order_id").alias("order_no"), "reason")
               .where(F.col("order_no").isNotNull()).distinct()
               .groupBy("order_no").agg(F.count(F.lit(1)).alias("_reasons")))
    found = join_spread(payments, claimed, ["kind", "order_no"], ["row_no"], "left")
    found = join_spread(found, paid, ["sheet", "order_no"], ["row_no"], "left", counted=payments)
    found = join_spread(found, reasons, ["order_no"], ["row_no"], "left", counted=payments)
    return found.select("row_no", "sheet", "courier", "order_no", "amount",
                        F.col("_claimed").isNull().alias("unclaimed"),
                        (F.coalesce("_payments", F.lit(0)) > 1).alias("repeated"),
                        F.coalesce("_reasons", F.lit(0)).cast("bigint").alias("reasons"))


def recover_unknown_claims(claims: DataFrame, notes: DataFrame, followups: DataFrame) -> DataFrame:
    """Fill unknown customers, couriers and routes from other records of the same order.

    A value is filled only when the order's records agree on exactly one known
    value, which is when their lowest and highest known values are equal.  Follow-ups
    also testify to couriers, delivery notes to routes.  Lines that lack nothing, or
    whose order is unknown, never take part in the join.
    """
    fields = ("customer", "courier", "route")

    def known(value: Column | None) -> Column:
        return F.lit(None).cast("string") if value is None else F.when(~is_unknown_key(value), value)

    def evidence(rows: DataFrame, order: Column, **values: Column) -> DataFrame:
        return (rows.select(order.alias("_order"), *[known(values.get(f)).alias(f) for f in fields])
                .where(F.col("_order").isNotNull()))

    records = (evidence(claims, order_number("order_id"), **{f: F.col(f) for f in fields})
               .unionByName(evidence(followups, _followup_order(), courier=clean_text("motorista")))
               .unionByName(evidence(notes, order_number(clean_text("pedido")), route=route_key("rota"))))
    agreed = (records.groupBy("_order")
              .agg(*[F.min(f).alias(f"_min_{f}") for f in fields], *[F.max(f).alias(f"_max_{f}") for f in fields])
              .select("_order", *[F.when(F.col(f"_min_{f}") == F.col(f"_max_{f}"), F.col(f"_min_{f}"))
                                  .alias(f"_agreed_{f}") for f in fields]))
    lines = claims.withColumn("_order", order_number("order_id"))
    lacking = F.col("_order").isNotNull() & (
        is_unknown_key("customer") | is_unknown_key("courier") | is_unknown_key("route"))
    filled = join_spread(lines.where(lacking), agreed, ["_order"], ["line_id"], "left").withColumns({
        f: F.when(is_unknown_key(f), F.coalesce(f"_agreed_{f}", f)).otherwise(F.col(f)) for f in fields})
    return filled.select(*claims.columns).unionByName(lines.where(~lacking).select(*claims.columns))


# DuckDB statements of the order queries.
_FOLLOWUP_ORDER = q.order_number(q.clean("pedido"))
_SHEET_KIND = f"CASE sheet WHEN 'danos' THEN '{DAMAGE}' WHEN 'faltas' THEN '{SHORTAGE}' END"

ORDER_CLAIM_HISTORY_SQL = with_claims(f"""
, lines AS (SELECT DISTINCT {q.order_number('order_id')} AS order_no, kind AS source, line_id AS record_id,
                   occurred_at AS happened_at, customer, courier, branch, quantity, description,
                   NULL::VARCHAR AS status, NULL::VARCHAR AS valor_ressarcimento FROM claims),
records AS (
  SELECT * FROM lines WHERE order_no IS NOT NULL
  UNION ALL
  SELECT * FROM (SELECT {_FOLLOWUP_ORDER} AS order_no, 'followup', row_no, aberto_em, NULL, {q.clean('motorista')},
                        NULL, NULL, observacao, status, valor_ressarcimento FROM followups)
  WHERE order_no IN (SELECT order_no FROM lines WHERE order_no IS NOT NULL))
SELECT order_no, row_number() OVER (PARTITION BY order_no ORDER BY happened_at NULLS LAST, source, record_id) AS step,
       * EXCLUDE (order_no) FROM records""")

FOLLOWUP_RESOLUTION_TIME_SQL = with_claims(f"""
, first_claims AS (SELECT kind, {q.order_number('order_id')} AS order_no, min(occurred_at) AS claimed_at
                   FROM claims GROUP BY 1, 2),
f AS (SELECT {q.clean('motorista')} AS courier, upper({q.clean('status')}) AS status, {_SHEET_KIND} AS kind,
             {_FOLLOWUP_ORDER} AS order_no, aberto_em FROM followups
      WHERE NOT (motorista IS NULL AND pedido IS NULL AND aberto_em IS NULL AND status IS NULL
                 AND responsavel IS NULL AND valor_ressarcimento IS NULL AND observacao IS NULL)),
w AS (SELECT courier, status, CASE WHEN claimed_at <= aberto_em
                                   THEN (epoch_us(aberto_em) - epoch_us(claimed_at)) / 86400e6 END AS days
      FROM f LEFT JOIN first_claims c ON f.kind = c.kind AND f.order_no = c.order_no)
SELECT courier, status, count(*) AS followups, count(days) AS timed, quantile_disc(days, 0.5) AS median_days,
       max(days) AS longest_days FROM w GROUP BY courier, status""")

FOLLOWUP_WORKLIST_SQL = with_claims(f"""
, lines AS (SELECT DISTINCT kind, {q.order_number('order_id')} AS order_no, line_id, quantity, occurred_at FROM claims),
f AS (SELECT {_SHEET_KIND} AS kind, {_FOLLOWUP_ORDER} AS order_no, count(*) AS followups, max(aberto_em) AS last_opened_at,
             bool_or(lower({q.strip('status')}) IN {CLOSED_STATUSES}) AS closed FROM followups GROUP BY 1, 2),
c AS (SELECT kind, order_no, count(*) AS claim_lines, sum(quantity) AS items, min(occurred_at) AS oldest_at
      FROM lines WHERE order_no IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY items DESC, oldest_at NULLS LAST, kind, order_no) AS position, kind, order_no,
       claim_lines, items, oldest_at, coalesce(followups, 0) AS followups, last_opened_at
FROM c LEFT JOIN f USING (kind, order_no) WHERE NOT coalesce(closed, false)""")

RECOVER_UNKNOWN_CLAIMS_SQL = with_claims(f"""
, records AS (
  SELECT {q.order_number('order_id')} AS o, 'customer' AS field, customer AS v FROM claims
  UNION ALL SELECT {q.order_number('order_id')}, 'courier', courier FROM claims
  UNION ALL SELECT {q.order_number('order_id')}, 'route', route FROM claims
  UNION ALL SELECT {_FOLLOWUP_ORDER}, 'courier', {q.clean('motorista')} FROM followups
  UNION ALL SELECT {_FOLLOWUP_ORDER}, 'route', {q.route('rota')} FROM delivery_notes),
one AS (SELECT o, field, min(v) AS v FROM records WHERE o IS NOT NULL AND NOT {q.unknown_key('v')}
        GROUP BY o, field HAVING count(DISTINCT v) = 1)
SELECT c.* REPLACE (
  CASE WHEN {q.unknown_key('c.customer')} THEN coalesce(a.v, c.customer) ELSE c.customer END AS customer,
  CASE WHEN {q.unknown_key('c.courier')} THEN coalesce(b.v, c.courier) ELSE c.courier END AS courier,
  CASE WHEN {q.unknown_key('c.route')} THEN coalesce(r.v, c.route) ELSE c.route END AS route)
FROM claims c
LEFT JOIN one a ON a.field = 'customer' AND a.o = {q.order_number('c.order_id')}
LEFT JOIN one b ON b.field = 'courier' AND b.o = {q.order_number('c.order_id')}
LEFT JOIN one r ON r.field = 'route' AND r.o = {q.order_number('c.order_id')}""")
