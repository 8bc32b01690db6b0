"""Conforming the two raw claim feeds into one canonical `claims` table.

Both feeds are plain projections of their raw rows: no shuffle happens while
loading, so the load streams at scan speed and Catalyst prunes every column a
later job does not use (the long free-text `description` is only read by the
jobs that need it).
"""
from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.constants import (
    CLAIM_COLUMNS, DAMAGE, DEFAULT_SHORTAGE_COMPANY, NO_CHANNEL, SHORTAGE, UNKNOWN,
)
from claimscope.functions import (
    clean_text, first_valid, is_na, month_label, parse_quantity, real_value, route_key, strip_ws,
)
from claimscope.functions.dates import claim_date_fields, claim_date_from_fields
from claimscope.sources.tables import read_table


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps onto the canonical claim columns.

    Alias lists are in priority order: the first source column holding a real
    value wins.  Constants stamp a fixed value on every line of the feed.
    """
    kind: str
    date: str
    customer: tuple[str, ...]
    courier: tuple[str, ...]
    order_id: str
    route: str
    quantity: str
    company: str | None = None
    channel: str | None = None
    constants: dict[str, str] = field(default_factory=dict)


DAMAGE_FEED = FeedSpec(
    kind=DAMAGE, date="data_ocorrencia", customer=("cliente", "name1"),
    courier=("motorista", "motorista_ultima_viagem"), order_id="pedido",
    route="id_rota", quantity="qtd_reclamada", company="empresa",
    constants={"channel": NO_CHANNEL})

SHORTAGE_FEED = FeedSpec(
    kind=SHORTAGE, date="data_ocorrencia", customer=("name1", "cliente"),
    courier=("motorista_ultima_viagem",), order_id="nm_pedido",
    route="rota", quantity="cantidad_itens", channel="marca_canal",
    constants={"company": DEFAULT_SHORTAGE_COMPANY})


def _present(raw: DataFrame, name: str | None) -> Column:
    """A raw column, or a null string when the export lacks it."""
    if name is not None and name in raw.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def map_aliases(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Resolve the raw spellings of customer and courier to one raw value each.

    Returns kind, line_id, customer_raw, courier_raw; values stay untrimmed, and
    are null where no spelling holds a real value.
    """
    def resolved(names: tuple[str, ...]) -> Column:
        return real_value(first_valid(*[_present(raw, c) for c in names]))

    return raw.select(
        F.lit(spec.kind).alias("kind"),
        _present(raw, "line_id").cast("bigint").alias("line_id"),
        resolved(spec.customer).alias("customer_raw"),
        resolved(spec.courier).alias("courier_raw"),
    )


def conform_feed(raw: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Map one raw feed onto the canonical claim columns.

    `extra` names raw text columns to keep after them, as written (null for
    missing-cell tokens).

    Three narrow projections, which Spark runs in one pipelined stage: the
    first strips every text field once, the second cleans and parses the
    stripped values, the third derives the period.  Keeping them apart stops
    Catalyst from inlining (and so repeating) the strip and the date split.
    """
    constants = dict(spec.constants)
    text_cols = {"filial", "categoria", spec.order_id, spec.route, spec.quantity, spec.date,
                 *spec.customer, *spec.courier}
    text_cols |= {c for c in (spec.company, spec.channel) if c}
    text_cols = sorted(c for c in text_cols if c in raw.columns)
    stripped = raw.select(
        _present(raw, "line_id").cast("bigint").alias("line_id"),
        _present(raw, "description").alias("description"),
        *[F.col(c) for c in text_cols],
        *[real_value(_present(raw, c)).alias(f"_x_{c}") for c in extra],
        *[strip_ws(c).alias(f"_t_{c}") for c in text_cols])

    def pair(name: str | None) -> tuple[Column, Column | None]:
        if name is not None and name in text_cols:
            return F.col(name), F.col(f"_t_{name}")
        return F.lit(None).cast("string"), None

    def alias_pair(names: tuple[str, ...]) -> tuple[Column, Column | None]:
        pairs = [pair(n) for n in names]
        raw_value = first_valid(*[p[0] for p in pairs])
        if any(p[1] is None for p in pairs):
            return raw_value, None
        value = pairs[-1][1]
        for r, t in reversed(pairs[:-1]):
            value = F.when(~is_na(r), t).otherwise(value)
        return raw_value, value

    def text(name: str | None, canonical: str) -> Column:
        if canonical in constants:
            return F.lit(constants[canonical])
        return clean_text(*pair(name))

    date_raw, date_t = pair(spec.date)
    parsed = stripped.select(
        F.lit(spec.kind).alias("kind"), "line_id",
        clean_text(*alias_pair(spec.customer)).alias("customer"),
        clean_text(*pair(spec.order_id)).alias("order_id"),
        clean_text(*alias_pair(spec.courier)).alias("courier"),
        clean_text(*pair("filial")).alias("branch"),
        clean_text(*pair("categoria")).alias("category"),
        route_key(*pair(spec.route)).alias("route"),
        parse_quantity(*pair(spec.quantity)).alias("quantity"),
        text(spec.company, "company").alias("company"),
        text(spec.channel, "channel").alias("channel"),
        (claim_date_fields(date_t) if date_t is not None else F.lit(None)).alias("_date"),
        "description", *[F.col(f"_x_{c}").alias(c) for c in extra])
    dated = parsed.withColumn(
        "occurred_at",
        claim_date_from_fields(F.col("_date")) if date_t is not None
        else F.lit(None).cast("timestamp_ntz"))
    return dated.select(*[month_label("occurred_at").alias("period") if c == "period" else F.col(c)
                          for c in (*CLAIM_COLUMNS, *extra)])


def load_damage_claims(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Conform raw damage-claim lines (kind 'Dano', channel 'N/A')."""
    return conform_feed(raw, DAMAGE_FEED, extra)


def load_shortage_claims(raw: DataFrame,
                         company: str = DEFAULT_SHORTAGE_COMPANY) -> DataFrame:
    """Conform raw shortage-claim lines (kind 'Falta', one fixed company)."""
    spec = FeedSpec(**{**SHORTAGE_FEED.__dict__, "constants": {"company": company}})
    return conform_feed(raw, spec)


def tag_source(df: DataFrame, constants: dict[str, str]) -> DataFrame:
    """Stamp constant columns on every line of a feed (e.g. kind, channel)."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


# Defaults of canonical columns a source lacks or leaves null.
_TEXT_DEFAULT = UNKNOWN


def conform_schema(df: DataFrame) -> DataFrame:
    """Canonical claim columns in order: absent ones added, nulls filled.

    Text columns default to unknown, quantity to 0; the claim time and the
    description stay null; line_id is kept as given.
    """
    def column(name: str) -> Column:
        present = name in df.columns
        if name == "quantity":
            return F.coalesce(F.col(name).cast("double"), F.lit(0.0)) if present else F.lit(0.0)
        if name == "occurred_at":
            return F.col(name).cast("timestamp_ntz") if present else F.lit(None).cast("timestamp_ntz")
        if name == "line_id":
            return F.col(name).cast("bigint") if present else F.lit(None).cast("bigint")
        if name == "description":
            return F.col(name).cast("string") if present else F.lit(None).cast("string")
        return F.coalesce(F.col(name).cast("string"), F.lit(_TEXT_DEFAULT)) if present \
            else F.lit(_TEXT_DEFAULT)
    return df.select(*[column(c).alias(c) for c in CLAIM_COLUMNS])


def union_notes(*exports: DataFrame) -> DataFrame:
    """UNION ALL of delivery-note exports aligned by column name; repeats stay."""
    out = exports[0]
    for e in exports[1:]:
        out = out.unionByName(e, allowMissingColumns=True)
    return out


def unify_claims(damage: DataFrame, shortage: DataFrame) -> DataFrame:
    """UNION ALL of both conformed feeds, damage first; repeats are kept."""
    cols = list(CLAIM_COLUMNS)
    return damage.select(*cols).unionByName(shortage.select(*cols))


def feed_rank(kind: Column | str = "kind") -> Column:
    """0 for damage lines and 1 for shortage lines: the first half of feed order."""
    k = F.col(kind) if isinstance(kind, str) else kind
    return F.when(k == DAMAGE, F.lit(0)).otherwise(F.lit(1))


def feed_position() -> Column:
    """Feed order as one number: damage lines by line_id, then shortage lines by line_id."""
    return F.col("line_id") + F.when(feed_rank() == 0, F.lit(0)).otherwise(F.lit(1 << 62))


def feed_order() -> list[Column]:
    """Sort keys of feed order: damage before shortage, then line_id."""
    return [feed_rank(), F.col("line_id")]


def load_claims(spark: SparkSession, data_dir: str,
                shortage_company: str = DEFAULT_SHORTAGE_COMPANY) -> DataFrame:
    """The unified `claims` table built from the two raw feeds of a data folder."""
    damage = load_damage_claims(read_table(spark, data_dir, "damage_claims"))
    shortage = load_shortage_claims(read_table(spark, data_dir, "shortage_claims"),
                                    shortage_company)
    return unify_claims(damage, shortage)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan round-robin over `claimscope.scan.partitions` tasks, if the session has that setting.

    Cleaning is CPU-bound, and an input of few row groups is read by few tasks.
    Without the setting a scan keeps the splits that Spark gives it.
    """
    parts = df.sparkSession.conf.get("claimscope.scan.partitions", None)
    return df.repartition(int(parts)) if parts else df


def raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw feeds aligned for field-level audits: kind, line_id and raw fields."""
    def pick(raw: DataFrame, spec: FeedSpec) -> DataFrame:
        return raw.select(
            F.lit(spec.kind).alias("kind"),
            _present(raw, "line_id").cast("bigint").alias("line_id"),
            _present(raw, "source_file").alias("source_file"),
            _present(raw, "exported_at").cast("timestamp_ntz").alias("exported_at"),
            _present(raw, spec.date).alias("raw_date"),
            _present(raw, spec.quantity).alias("raw_quantity"),
            _present(raw, spec.route).alias("raw_route"),
            first_valid(*[_present(raw, c) for c in spec.customer]).alias("raw_customer"),
            first_valid(*[_present(raw, c) for c in spec.courier]).alias("raw_courier"),
        )
    return pick(spread(read_table(spark, data_dir, "damage_claims")), DAMAGE_FEED).unionByName(
        pick(spread(read_table(spark, data_dir, "shortage_claims")), SHORTAGE_FEED))


def _claims_sql() -> str:
    from claimscope.sources import sqltext as q

    def feed(table: str, kind: str, customer: tuple[str, str], courier: str,
             order_id: str, route: str, quantity: str, company: str, channel: str) -> str:
        ts = q.claim_date("data_ocorrencia")
        return (
            f"SELECT '{kind}' AS kind, CAST(line_id AS BIGINT) AS line_id, "
            f"{q.clean(q.first_valid(*customer))} AS customer, {q.clean(order_id)} AS order_id, "
            f"{q.clean(courier)} AS courier, {q.clean('filial')} AS branch, "
            f"{q.clean('categoria')} AS category, {q.route(route)} AS route, "
            f"{q.quantity(quantity)} AS quantity, {q.month_label(ts)} AS period, "
            f"{company} AS company, {channel} AS channel, {ts} AS occurred_at, "
            f"description FROM {table}")

    damage = feed("damage_claims", DAMAGE, ("cliente", "name1"),
                  q.first_valid("motorista", "motorista_ultima_viagem"), "pedido",
                  "id_rota", "qtd_reclamada", q.clean("empresa"), q.quote(NO_CHANNEL))
    shortage = feed("shortage_claims", SHORTAGE, ("name1", "cliente"),
                    "motorista_ultima_viagem", "nm_pedido", "rota", "cantidad_itens",
                    q.quote(DEFAULT_SHORTAGE_COMPANY), q.clean("marca_canal"))
    return f"{damage}\nUNION ALL\n{shortage}"


# DuckDB statement of the unified claims table over the two raw feeds.
CLAIMS_SQL = _claims_sql()


def with_claims(sql: str) -> str:
    """Prefix a DuckDB query with the `claims` table as a common table expression."""
    return f"WITH claims AS ({CLAIMS_SQL})\n{sql}"


__all__ = [
    "CLAIMS_SQL", "DAMAGE_FEED", "SHORTAGE_FEED", "with_claims", "FeedSpec", "UNKNOWN", "conform_feed",
    "feed_order", "feed_rank", "load_claims", "load_damage_claims",
    "load_shortage_claims", "map_aliases", "raw_feeds", "unify_claims",
]


def _feed_sql(kind: str) -> str:
    part = CLAIMS_SQL.split("\nUNION ALL\n")[0 if kind == DAMAGE else 1]
    return part


# DuckDB statements of each conformed feed on its own.
LOAD_DAMAGE_CLAIMS_SQL = _feed_sql(DAMAGE)
LOAD_SHORTAGE_CLAIMS_SQL = _feed_sql(SHORTAGE)


def _aliases_sql() -> str:
    from claimscope.sources import sqltext as q

    def real(*names: str) -> str:
        value = q.first_valid(*names)
        return f"CASE WHEN NOT {q.is_na(value)} THEN {value} END"

    return (f"SELECT 'Dano' AS kind, line_id, {real('cliente', 'name1')} AS customer_raw, "
            f"{real('motorista', 'motorista_ultima_viagem')} AS courier_raw FROM damage_claims "
            f"UNION ALL SELECT 'Falta', line_id, {real('name1', 'cliente')}, "
            f"{real('motorista_ultima_viagem')} FROM shortage_claims")


# DuckDB statement of the alias resolution of both feeds.
MAP_ALIASES_SQL = _aliases_sql()

# DuckDB statement of the claims table with one row per (kind, line_id).
DISTINCT_CLAIM_LINES_SQL = with_claims("SELECT DISTINCT * FROM claims")
