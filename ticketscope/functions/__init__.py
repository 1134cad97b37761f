"""Column expressions: lenient casts, time parsing, money arithmetic, URL and
tracking-payload parsing."""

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
    to_long,
    utc_date,
    utc_day_text,
    utc_iso_text,
)
from ticketscope.functions.money import exact_sum, ratio
from ticketscope.functions.web import client_ip, local_day, percent_decode, query_param

__all__ = [
    "blank_to_null",
    "client_ip",
    "empty_to_null",
    "exact_sum",
    "in_range",
    "local_day",
    "non_blank",
    "percent_decode",
    "query_param",
    "ratio",
    "strip_whitespace",
    "to_day",
    "to_double",
    "to_instant",
    "to_int",
    "to_long",
    "utc_date",
    "utc_day_text",
    "utc_iso_text",
]
