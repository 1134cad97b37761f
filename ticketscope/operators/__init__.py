"""Reusable DataFrame operators."""

from ticketscope.operators.aggregates import approx_rank, count_where, flag
from ticketscope.operators.dedup import dedup_by_key
from ticketscope.operators.rank import dense_rank
from ticketscope.operators.rules import any_rule, classify, matching
from ticketscope.operators.running import carry_first, carry_last, previous_value

__all__ = [
    "any_rule",
    "approx_rank",
    "carry_first",
    "carry_last",
    "classify",
    "count_where",
    "dedup_by_key",
    "dense_rank",
    "flag",
    "matching",
    "previous_value",
]
