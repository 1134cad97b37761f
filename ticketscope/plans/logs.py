"""Saved log queries and dashboard widgets over the raw log.

These read log lines as shipped (every tenant, no cleaning): ``dt`` is the
given day text and a NULL day forms its own group.

Each exact query is a pair of mergeable steps:

* a *partial* aggregate (``*_partial``) that any subset of lines can be
  reduced to: one row per group and session (or per group and latency
  value), with additive counts;
* a *final* step (``*_from_partials``) that merges any union of partials and
  produces the query's rows.

A batch query is ``final(partial(all lines))``; the live refresh stores the
partial of each micro-batch and merges the partials of the days it touched,
so batch and live share one definition and the same arithmetic.  Both
steps have map-side partial aggregation, and distinct session counts come
from the per-session level instead of one expansion per count.  Sums and
means accumulate in decimal, so results do not depend on how rows were
split into partitions or micro-batches.

The ``approximate`` variants use HyperLogLog sketches and a quantile
summary instead: one aggregation and bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope import config
from ticketscope.config import BotThresholds
from ticketscope.functions.money import MONEY_TYPE, as_money, beyond_money
from ticketscope.operators.aggregates import approx_rank, count_where, flag
from ticketscope.operators.rules import matching

# Approximate distinct counts use HLL sketches with 2^14 buckets: exact while
# a group is small (sparse mode), about 0.8% relative standard error when
# dense, so the error stays well inside 5% of the exact count.
HLL_LG_K = 14
# Type of summed purchase amounts inside partials (stable across merges).
REVENUE_TYPE = "decimal(38,8)"


def approx_distinct(c) -> F.Column:
    """Aggregate: approximate number of distinct non-NULL values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def _client(log: DataFrame) -> DataFrame:
    return log.where(F.col("source") == "client")


# --------------------------------------------------------------------------
# Funnel
# --------------------------------------------------------------------------
def funnel_partial(log: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    """One row per (day, session) of client lines with a 0/1 flag per stage."""
    return (
        _client(log)
        .groupBy("dt", "session_id")
        .agg(*[flag(F.col("event_type") == F.lit(stage)).cast("int").alias(out) for stage, out in stages])
    )


def funnel_fold(partials: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    """Merges funnel partials into one partial (same columns)."""
    return partials.groupBy("dt", "session_id").agg(*[F.max(out).cast("int").alias(out) for _, out in stages])


def funnel_from_partials(partials: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    per_session = funnel_fold(partials, stages)
    has_session = F.col("session_id").isNotNull()
    return per_session.groupBy("dt").agg(
        F.count("session_id").alias("sessions_total"),
        *[count_where(has_session & (F.col(out) == 1)).alias(out) for _, out in stages],
    )


def _funnel(log: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    return funnel_from_partials(funnel_partial(log, stages), stages)


def log_funnel(log: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    """Per day: distinct client sessions in total and at each stage (NULL
    sessions not counted).  Sorted by day, NULL first."""
    return _funnel(log, stages).orderBy(F.col("dt").asc_nulls_first())


def log_funnel_approx(log: DataFrame, stages=config.FUNNEL_STAGES) -> DataFrame:
    """``log_funnel`` with HyperLogLog session counts: one aggregation, no
    per-session shuffle."""
    daily = (
        _client(log)
        .groupBy("dt")
        .agg(
            approx_distinct(F.col("session_id")).alias("sessions_total"),
            *[
                approx_distinct(F.when(F.col("event_type") == F.lit(stage), F.col("session_id"))).alias(out)
                for stage, out in stages
            ],
        )
    )
    return daily.orderBy(F.col("dt").asc_nulls_first())


# --------------------------------------------------------------------------
# Top shows
# --------------------------------------------------------------------------
def top_events_partial(log: DataFrame) -> DataFrame:
    """Per (day, show) of client lines with a show id: views, purchase clicks
    and the decimal sum of purchase amounts (NULL when every line was a
    purchase without amount), with amounts beyond that type apart."""
    purchase = F.col("event_type") == "purchase"
    return (
        _client(log)
        .where(F.col("event_id").isNotNull())
        .groupBy("dt", "event_id")
        .agg(
            count_where(F.col("event_type") == "view_event_detail").cast("bigint").alias("detail_views"),
            count_where(purchase).cast("bigint").alias("purchases"),
            F.sum(F.when(purchase, as_money(F.col("amount"))).otherwise(F.lit(0).cast(MONEY_TYPE)))
            .cast(REVENUE_TYPE)
            .alias("_revenue"),
            F.sum(F.when(purchase, beyond_money(F.col("amount")))).alias("_beyond"),
        )
    )


def top_events_fold(partials: DataFrame) -> DataFrame:
    """Merges top-show partials into one partial (same columns)."""
    return partials.groupBy("dt", "event_id").agg(
        F.sum("detail_views").cast("bigint").alias("detail_views"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("_revenue").cast(REVENUE_TYPE).alias("_revenue"),
        F.sum("_beyond").alias("_beyond"),
    )


def top_events_from_partials(partials: DataFrame) -> DataFrame:
    exact, beyond = F.col("_revenue").cast("double"), F.col("_beyond")
    total = F.coalesce(exact + beyond, exact, beyond)
    return top_events_fold(partials).withColumn("revenue_total", total).drop("_revenue", "_beyond")


def _top_events(log: DataFrame) -> DataFrame:
    return top_events_from_partials(top_events_partial(log))


def log_top_events(log: DataFrame) -> DataFrame:
    """Per day and show (client rows with a show id): detail views, purchase
    clicks and their summed amount.  Sorted by revenue, then views, descending."""
    return _top_events(log).orderBy(F.col("revenue_total").desc(), F.col("detail_views").desc())


# --------------------------------------------------------------------------
# Errors and latency
# --------------------------------------------------------------------------
def latency_partial(log: DataFrame) -> DataFrame:
    """Per (day, server path, latency value): lines and error lines.  A
    latency histogram: its size follows the distinct latency values, not the
    number of requests."""
    return (
        log.where(F.col("source") == "server")
        .groupBy("dt", "request_path", "latency_ms")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("_n"),
            count_where(F.col("status_code") >= 400).cast("bigint").alias("_errors"),
        )
    )


LATENCY_KEYS = ("dt", "request_path")


def latency_fold(partials: DataFrame, keys: tuple[str, ...] = LATENCY_KEYS) -> DataFrame:
    """Merges latency histograms into one histogram (same columns)."""
    return partials.groupBy(*keys, "latency_ms").agg(
        F.sum("_n").cast("bigint").alias("_n"), F.sum("_errors").cast("bigint").alias("_errors")
    )


def latency_from_partials(partials: DataFrame, p: float = 0.95, keys: tuple[str, ...] = LATENCY_KEYS) -> DataFrame:
    """Requests, errors, exact mean and exact nearest-rank percentile per
    group (by default day and path) from merged latency histograms.

    The percentile is the smallest value whose cumulative count reaches
    ceil(p x non-NULL values); it needs one ordered pass over the distinct
    values of each group.
    """
    hist = latency_fold(partials, keys)
    valued = F.col("latency_ms").isNotNull()
    counted = F.when(valued, F.col("_n")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy(F.col("latency_ms").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    percent = int(round(p * 100))
    ranked = hist.withColumns(
        {
            "_cum": F.sum(counted).over(ordered),
            "_valued": F.sum(counted).over(whole),
        }
    ).withColumn("_target", F.expr(f"({percent} * _valued + 99) div 100"))
    at_rank = valued & (F.col("_cum") >= F.col("_target")) & ((F.col("_cum") - F.col("_n")) < F.col("_target"))
    # decimal(30,8) / decimal(18,0) keeps 16 fraction digits in the quotient.
    # NaN is no measurement: it is left out of the sum and of the count.
    measured = F.when(as_money(F.col("latency_ms")).isNotNull(), F.col("_n"))
    total = F.sum(as_money(F.col("latency_ms")) * F.col("_n").cast("decimal(18,0)")).cast("decimal(30,8)")
    return ranked.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("requests"),
        F.sum("_errors").cast("bigint").alias("errors"),
        F.try_divide(total, F.sum(measured).cast("decimal(18,0)")).cast("double").alias("avg_latency_ms"),
        F.max(F.when(at_rank, F.col("latency_ms"))).alias("p95_latency_ms"),
    )


def _errors_latency(log: DataFrame) -> DataFrame:
    return latency_from_partials(latency_partial(log))


def _latency_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("dt").desc(), F.col("errors").desc(), F.col("p95_latency_ms").desc())


def log_errors_latency(log: DataFrame) -> DataFrame:
    """Per day and server path: requests, errors, mean latency and exact
    nearest-rank 95th percentile.  Sorted by day, errors, p95, descending."""
    return _latency_order(_errors_latency(log))


def log_errors_latency_approx(log: DataFrame) -> DataFrame:
    """``log_errors_latency`` with an approximate 95th percentile, one
    aggregation per group."""
    approx = (
        log.where(F.col("source") == "server")
        .groupBy("dt", "request_path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            count_where(F.col("status_code") >= 400).alias("errors"),
            F.avg(as_money(F.col("latency_ms"))).cast("double").alias("avg_latency_ms"),
            approx_rank("latency_ms", 0.95).alias("p95_latency_ms"),
        )
    )
    return _latency_order(approx)


# --------------------------------------------------------------------------
# Suspected bots
# --------------------------------------------------------------------------
def bots_partial(log: DataFrame) -> DataFrame:
    """Per (day, address, page, session), client and server lines alike:
    lines, error lines and purchase clicks."""
    return log.groupBy("dt", "ip", "page", "session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        count_where(F.col("status_code") >= 400).cast("bigint").alias("errors"),
        count_where(F.col("event_type") == "purchase").cast("bigint").alias("purchases"),
    )


def bots_fold(partials: DataFrame) -> DataFrame:
    """Merges bot partials into one partial (same columns)."""
    return partials.groupBy("dt", "ip", "page", "session_id").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    )


def _bot_groups_from_partials(partials: DataFrame) -> DataFrame:
    per_session = bots_fold(partials)
    return per_session.groupBy("dt", "ip", "page").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.count("session_id").alias("sessions"),
        F.sum("purchases").cast("bigint").alias("purchases"),
    )


_BOT_KEYS = ("dt", "ip", "page")


def _bot_groups(log: DataFrame) -> DataFrame:
    """Lines, error lines and purchase clicks per (day, address, page)."""
    return log.groupBy(*_BOT_KEYS).agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(F.col("status_code") >= 400).cast("bigint").alias("errors"),
        count_where(F.col("event_type") == "purchase").cast("bigint").alias("purchases"),
    )


def _bot_filter(groups: DataFrame, t: BotThresholds) -> DataFrame:
    return matching(
        groups,
        [
            F.col("requests") >= t.requests,
            F.col("errors") >= t.errors,
            (F.col("requests") >= t.requests_without_purchase) & (F.col("purchases") == 0),
        ],
    )


def bots_from_partials(partials: DataFrame, thresholds: BotThresholds = BotThresholds()) -> DataFrame:
    return _bot_filter(_bot_groups_from_partials(partials), thresholds)


def _bot_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("requests").desc(), F.col("errors").desc())


def log_suspected_bots(log: DataFrame, thresholds: BotThresholds = BotThresholds()) -> DataFrame:
    """(day, address, page) groups with heavy traffic, many errors, or many
    requests without a purchase.  Client and server rows alike.

    Sessions are counted only for the groups that qualify.
    """
    kept = _bot_filter(_bot_groups(log), thresholds)
    keys = [F.col(f"g.{c}").eqNullSafe(F.col(f"l.{c}")) for c in _BOT_KEYS]
    lines = log.select(*_BOT_KEYS, "session_id").alias("l").join(kept.select(*_BOT_KEYS).alias("g"), keys, "left_semi")
    sessions = lines.groupBy(*_BOT_KEYS).agg(F.count_distinct("session_id").alias("sessions")).alias("l")
    return _bot_order(
        kept.alias("g").join(sessions, keys).select(
            *[f"g.{c}" for c in _BOT_KEYS], "requests", "errors", "sessions", "purchases"
        )
    )


def log_suspected_bots_approx(log: DataFrame, thresholds: BotThresholds = BotThresholds()) -> DataFrame:
    """``log_suspected_bots`` with a HyperLogLog session count: one
    aggregation per group, no per-session shuffle."""
    groups = log.groupBy("dt", "ip", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(F.col("status_code") >= 400).alias("errors"),
        approx_distinct(F.col("session_id")).alias("sessions"),
        count_where(F.col("event_type") == "purchase").alias("purchases"),
    )
    return _bot_order(_bot_filter(groups, thresholds))


# --------------------------------------------------------------------------
# Dashboard widgets
# --------------------------------------------------------------------------
def dashboard_funnel(log: DataFrame) -> DataFrame:
    """Daily total and purchasing client sessions; unsorted."""
    return _funnel(log).select("dt", "sessions_total", "sessions_purchase")


def dashboard_top_events(log: DataFrame) -> DataFrame:
    """Shows by purchase-click revenue per day, sorted by revenue only."""
    return _top_events(log).orderBy(F.col("revenue_total").desc())


def dashboard_errors_latency(log: DataFrame) -> DataFrame:
    """Server errors and latency per day and path; unsorted."""
    return _errors_latency(log)


def dashboard_bots(log: DataFrame, thresholds: BotThresholds = BotThresholds()) -> DataFrame:
    """Suspected bot groups without the session count; unsorted."""
    return _bot_filter(_bot_groups(log), thresholds)


# Mergeable definitions of the exact saved queries, for jobs that maintain
# them incrementally: (partial, fold, final).  ``fold`` merges partials into
# one partial with the same columns; ``final`` produces the query's rows.
MERGEABLE = {
    "log_funnel": (funnel_partial, funnel_fold, funnel_from_partials),
    "log_top_events": (top_events_partial, top_events_fold, top_events_from_partials),
    "log_errors_latency": (latency_partial, latency_fold, latency_from_partials),
    "log_suspected_bots": (bots_partial, bots_fold, bots_from_partials),
}



def bot_sessions(log: DataFrame, thresholds: BotThresholds = BotThresholds()) -> DataFrame:
    """Per (day, session) with at least one line in a suspected-bot group:
    lines in such groups, all lines of the session that day and its purchase
    clicks, to estimate how much traffic and how many sales bots account for.

    Both sides are aggregated before they meet: the per-session bot partials
    are joined (NULL-safe on day, address and page) with the small table of
    flagged groups, then with per-session totals.  Lines without a session
    are not attributed.
    """
    partials = bots_partial(log)
    # Sessions need not be told apart to find the groups.
    flagged = _bot_filter(_bot_groups(log), thresholds).select(
        F.col("dt").alias("_dt"), F.col("ip").alias("_ip"), F.col("page").alias("_page")
    )
    on_group = (
        F.col("dt").eqNullSafe(F.col("_dt"))
        & F.col("ip").eqNullSafe(F.col("_ip"))
        & F.col("page").eqNullSafe(F.col("_page"))
    )
    in_flagged = (
        partials.where(F.col("session_id").isNotNull())
        .join(flagged, on_group, "inner")
        .groupBy("dt", "session_id")
        .agg(F.sum("requests").cast("bigint").alias("flagged_lines"))
    )
    totals = (
        log.where(F.col("session_id").isNotNull())
        .groupBy("dt", "session_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_where(F.col("event_type") == "purchase").alias("purchases"),
        )
        .select(F.col("dt").alias("_tdt"), F.col("session_id").alias("_tsession"), "lines", "purchases")
    )
    joined = in_flagged.join(
        totals, F.col("dt").eqNullSafe(F.col("_tdt")) & (F.col("session_id") == F.col("_tsession")), "inner"
    )
    return joined.select("dt", "session_id", "flagged_lines", "lines", "purchases")
