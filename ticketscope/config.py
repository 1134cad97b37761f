"""Business parameters: funnel stages, validity ranges, anomaly thresholds.

Defaults are the shop's documented values; every product takes them as
arguments so they can be tuned without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Funnel stages after the landing page view, in shop order, with their output column.
FUNNEL_STAGES = (
    ("view_event_list", "sessions_event_list"),
    ("view_event_detail", "sessions_event_detail"),
    ("begin_checkout", "sessions_begin_checkout"),
    ("purchase", "sessions_purchase"),
)

# Payment methods the shop accepts.
PAYMENT_METHODS = ("card", "bizum", "transfer", "cash")

# Inclusive validity ranges of the curated business tables.
PRICE_RANGE = (5, 500)
CAPACITY_RANGE = (50, 100_000)
MONTHLY_COST_RANGE = (0, 100_000)
QUANTITY_RANGE = (1, 10)
AMOUNT_RANGE = (1, 5_000)

# Fields every log line should carry.
REQUIRED_LOG_FIELDS = ("student_id", "timestamp", "dt", "session_id", "event_type", "source")

RETENTION_DAYS = 14


@dataclass(frozen=True)
class AnomalyThresholds:
    """Rules of the batch anomaly table (first match wins)."""

    high_requests: int = 120
    high_errors: int = 8
    requests_without_transactions: int = 80


@dataclass(frozen=True)
class BotThresholds:
    """Rules of the saved suspected-bot log query (any match keeps a group)."""

    requests: int = 80
    errors: int = 8
    requests_without_purchase: int = 50
