"""Cleaning: raw log lines and business exports to typed, validated tables.

Each table has one routine that adds typed columns, evaluates its validity
rules as one boolean column, and keeps one row per business key.  The rules
are exposed separately (``*_validity``) so the reject report and the quality
checks apply exactly the same tests.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope import config, schemas
from ticketscope.functions.casts import (
    blank_to_null,
    empty_to_null,
    in_range,
    non_blank,
    strip_whitespace,
    to_day,
    to_double,
    to_instant,
    to_int,
    utc_day_text,
)
from ticketscope.operators.dedup import dedup_by_key


#: Column that carries a row as given beside its typed columns.
RAW_ROW = "_raw"


def all_hold(rules: dict[str, Column]) -> Column:
    """True where every rule of a table holds."""
    return reduce(and_, rules.values())


# --------------------------------------------------------------------------
# Click log
# --------------------------------------------------------------------------
def curate_clickstream(raw: DataFrame, tenant: str) -> DataFrame:
    """One tenant's log lines, typed.

    Keeps lines whose ``student_id`` equals ``tenant`` exactly and whose
    timestamp is an ISO-8601 instant; repeated lines stay.  Adds
    ``timestamp_ts``; ``dt`` is the given day text, else the UTC day of the
    instant; ``event_id`` and ``status_code`` become int; NULL ``source`` and
    ``event_type`` become 'unknown' and a NULL page '/unknown'; a campaign
    that is empty after trimming spaces becomes NULL.  No range checks and no
    deduplication: the log is a record of what happened.
    """
    ts = to_instant(F.col("timestamp"))
    kept = raw.where(F.col("student_id") == F.lit(tenant)).withColumn("timestamp_ts", ts).where(
        F.col("timestamp_ts").isNotNull()
    )
    typed = kept.withColumns(
        {
            "dt": F.coalesce(F.col("dt"), utc_day_text(F.col("timestamp_ts"))),
            "event_id": F.col("event_id").try_cast("int"),
            "status_code": F.col("status_code").try_cast("int"),
            "amount": F.col("amount").cast("double"),
            "latency_ms": F.col("latency_ms").cast("double"),
            "source": F.coalesce(F.col("source"), F.lit("unknown")),
            "event_type": F.coalesce(F.col("event_type"), F.lit("unknown")),
            "page": F.coalesce(F.col("page"), F.lit("/unknown")),
            "utm_campaign": blank_to_null(F.col("utm_campaign")),
        }
    )
    return typed.select(*schemas.CURATED_CLICKSTREAM.fieldNames())


def clickstream_validity(raw: DataFrame, tenant: str) -> Column:
    return (F.col("student_id") == F.lit(tenant)) & to_instant(F.col("timestamp")).isNotNull()


# --------------------------------------------------------------------------
# Show catalog
# --------------------------------------------------------------------------
def _missing_as_null(df: DataFrame) -> DataFrame:
    """'' is a missing value in the CSV exports."""
    return df.select(*[F.col(c) if c == RAW_ROW else empty_to_null(F.col(c)).alias(c) for c in df.columns])


def _raw_row(df: DataFrame) -> list[str]:
    """The column holding the row as given, where a caller asks for it."""
    return [c for c in df.columns if c == RAW_ROW]


def catalog_typed_columns() -> dict[str, Column]:
    """Typed catalog columns as expressions over the raw text columns."""
    def text(c: str) -> Column:
        return empty_to_null(F.col(c))

    return {
        "event_id": to_int(text("event_id")),
        "name": text("name"),
        "city": text("city"),
        "category": text("category"),
        "event_date": to_day(text("event_date")),
        "base_price": to_double(text("base_price")),
        "capacity": to_int(text("capacity")),
        "is_active": to_int(text("is_active")),
        "description": text("description"),
        "created_at": text("created_at"),
    }


def _typed_catalog(raw: DataFrame) -> DataFrame:
    return raw.select(*[c.alias(name) for name, c in catalog_typed_columns().items()], *_raw_row(raw))


def catalog_rules(cols: dict[str, Column]) -> dict[str, Column]:
    """The rule of each catalog field, given the typed columns."""
    return {
        "event_id": cols["event_id"].isNotNull(),
        "name": non_blank(cols["name"]),
        "city": non_blank(cols["city"]),
        "category": non_blank(cols["category"]),
        "event_date": cols["event_date"].isNotNull(),
        "base_price": in_range(cols["base_price"], *config.PRICE_RANGE),
        "capacity": in_range(cols["capacity"], *config.CAPACITY_RANGE),
    }


def catalog_validity(typed: DataFrame) -> Column:
    """Validity of a typed catalog row."""
    return all_hold(catalog_rules({c: F.col(c) for c in schemas.CATALOG_FIELDS}))


def raw_catalog_validity() -> Column:
    """Validity of a raw catalog row, evaluated on its text columns."""
    return F.coalesce(all_hold(catalog_rules(catalog_typed_columns())), F.lit(False))


def curate_catalog(raw: DataFrame) -> DataFrame:
    """Valid shows, typed, one row per ``event_id``; inactive shows stay."""
    typed = _typed_catalog(raw)
    valid = typed.where(catalog_validity(typed))
    return dedup_by_key(valid, ["event_id"]).select(*schemas.CURATED_CATALOG.fieldNames())


# --------------------------------------------------------------------------
# Campaigns
# --------------------------------------------------------------------------
def _typed_campaigns(raw: DataFrame) -> DataFrame:
    df = _missing_as_null(raw)
    return df.select(
        "campaign_id",
        "utm_campaign",
        "channel",
        to_double(F.col("monthly_cost")).alias("monthly_cost"),
        to_day(F.col("start_dt")).alias("start_dt"),
        to_day(F.col("end_dt")).alias("end_dt"),
        "created_at",
        *_raw_row(raw),
    )


def campaign_rules() -> dict[str, Column]:
    """The rule of each field of a typed campaign."""
    return {
        "utm_campaign": non_blank(F.col("utm_campaign")),
        "channel": non_blank(F.col("channel")),
        "monthly_cost": in_range(F.col("monthly_cost"), *config.MONTHLY_COST_RANGE),
    }


def campaign_validity(typed: DataFrame) -> Column:
    return all_hold(campaign_rules())


def curate_campaigns(raw: DataFrame) -> DataFrame:
    """Valid campaigns, one row per exact ``utm_campaign``; bad days become NULL."""
    typed = _typed_campaigns(raw)
    valid = typed.where(campaign_validity(typed))
    return dedup_by_key(valid, ["utm_campaign"]).select(*schemas.CURATED_CAMPAIGNS.fieldNames())


# --------------------------------------------------------------------------
# Transactions
# --------------------------------------------------------------------------
def _typed_transactions(raw: DataFrame) -> DataFrame:
    df = _missing_as_null(raw)
    ts = to_instant(F.col("timestamp"))
    return df.select(
        "transaction_id",
        ts.alias("timestamp_ts"),
        F.coalesce(F.col("dt"), utc_day_text(ts)).alias("dt"),
        "session_id",
        to_int(F.col("event_id")).alias("event_id"),
        to_int(F.col("quantity")).alias("quantity"),
        to_double(F.col("amount")).alias("amount"),
        "payment_method",
        "utm_campaign",
        "created_at",
        *_raw_row(raw),
    )


def transaction_rules() -> dict[str, Column]:
    """The rule of each raw field of a typed sale."""
    return {
        "transaction_id": non_blank(F.col("transaction_id")),
        "timestamp": F.col("timestamp_ts").isNotNull(),
        "event_id": F.col("event_id").isNotNull(),
        "quantity": in_range(F.col("quantity"), *config.QUANTITY_RANGE),
        "amount": in_range(F.col("amount"), *config.AMOUNT_RANGE),
    }


def transaction_validity(typed: DataFrame) -> Column:
    return all_hold(transaction_rules())


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Valid sales, typed, with every copy of a repeated ``transaction_id``."""
    typed = _typed_transactions(raw)
    return typed.where(transaction_validity(typed))


def curate_transactions(raw: DataFrame) -> DataFrame:
    """Valid sales, one row per exact ``transaction_id``.

    Unknown show ids and unusual payment methods stay; the quality checks
    report them.
    """
    return dedup_by_key(valid_transactions(raw), ["transaction_id"]).select(*schemas.CURATED_TRANSACTIONS.fieldNames())


# --------------------------------------------------------------------------
# Rejected rows
# --------------------------------------------------------------------------
def _rejected(raw: DataFrame, typed: DataFrame, rules: dict[str, Column]) -> DataFrame:
    faulty = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in sorted(rules.items())]
    checked = typed.select(RAW_ROW, F.array_compact(F.array(*faulty)).alias("fields"))
    return checked.where(F.size("fields") > 0).select(*[F.col(RAW_ROW)[c].alias(c) for c in raw.columns], "fields")


def rejected(name: str, raw: DataFrame) -> DataFrame:
    """The raw rows of a table (``clickstream``, ``events``, ``campaigns`` or
    ``transactions``) that fail its validity rules, as given, with the names
    of the faulty ``fields`` in alphabetical order.

    Rows dropped as duplicates are not rejected.
    """
    typed, rules = {
        "clickstream": (lambda df: df, {"timestamp": to_instant(F.col("timestamp")).isNotNull()}),
        "events": (_typed_catalog, catalog_rules({c: F.col(c) for c in schemas.CATALOG_FIELDS})),
        "campaigns": (_typed_campaigns, campaign_rules()),
        "transactions": (_typed_transactions, transaction_rules()),
    }[name]
    return _rejected(raw, typed(raw.withColumn(RAW_ROW, F.struct(*raw.columns))), rules)


def rejected_rows(
    raw_log: DataFrame, raw_catalog: DataFrame, raw_campaigns: DataFrame, raw_transactions: DataFrame, tenant: str
) -> dict[str, DataFrame]:
    """The rejected rows of each table.  Log lines of other tenants are
    nobody's fault."""
    return {
        "clickstream": rejected("clickstream", raw_log.where(F.col("student_id") == F.lit(tenant))),
        "events": rejected("events", raw_catalog),
        "campaigns": rejected("campaigns", raw_campaigns),
        "transactions": rejected("transactions", raw_transactions),
    }


# --------------------------------------------------------------------------
# Catalog rows fit for the web shop
# --------------------------------------------------------------------------
_PY_FLOAT = r"(?i)^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"


def python_float(c: Column) -> Column:
    """Text read as a number the way the shop's publisher reads it: surrounding
    white space, sign, exponent, NaN and infinity allowed; NULL otherwise."""
    t = strip_whitespace(c)
    return F.when(t.rlike(_PY_FLOAT), t.try_cast("double"))


def publishable_validity() -> Column:
    def filled(name: str) -> Column:
        return F.coalesce(strip_whitespace(F.col(name)) != "", F.lit(False))

    return (
        F.coalesce(F.col("is_active") == "1", F.lit(False))
        & filled("name")
        & filled("city")
        & filled("category")
        & filled("event_date")
        & python_float(F.col("base_price")).isNotNull()
    )


def publishable_catalog(raw: DataFrame) -> DataFrame:
    """Raw catalog rows fit to publish: active, with name, city, category and
    date filled in, and a price that reads as a number.  No range or date
    check.  Repeats kept; all columns as given."""
    return raw.where(publishable_validity()).select(*schemas.CATALOG_FIELDS)
