"""Column expressions for HTTP request records: client address, URL query
parameters and the local day of a tracking timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketscope.functions.casts import strip_whitespace, to_instant, utc_date

# Runs of valid percent escapes, other text without '%', or a lone '%'.
_ESCAPE_TOKENS = r"((%[0-9A-Fa-f]{2})+|[^%]+|%)"
_ESCAPE_RUN = r"^(%[0-9A-Fa-f]{2})+$"
# ISO-8601 date, optionally with a time and an offset, as read by a Python
# ISO parser after 'Z' is read as +00:00.
_LOCAL_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def client_ip(xff: Column, peer: Column) -> Column:
    """Client address of a request.

    The first entry of a non-empty X-Forwarded-For header with surrounding
    white space removed, else the peer address, else 'unknown'.
    """
    first = strip_whitespace(F.substring_index(xff, ",", 1))
    return F.when(xff.isNotNull() & (xff != ""), first).otherwise(F.coalesce(peer, F.lit("unknown")))


def percent_decode(c: Column) -> Column:
    """Form decoding of a query value: '+' is a space and percent escapes are
    decoded as UTF-8; an invalid escape such as '%ZZ' stays as written."""
    spaced = F.regexp_replace(c, r"\+", " ")
    tokens = F.regexp_extract_all(spaced, F.lit(_ESCAPE_TOKENS), 1)
    decoded = F.transform(
        tokens,
        lambda t: F.when(t.rlike(_ESCAPE_RUN), F.coalesce(F.try_url_decode(t), t)).otherwise(t),
    )
    return F.when(c.isNotNull(), F.array_join(decoded, ""))


def query_param(query: Column, name: str) -> Column:
    """Decoded value of the first '&'-separated parameter written as ``name``.

    A parameter without '=' has the value ''; NULL when the name is absent.
    """
    pairs = F.split(query, "&")
    named = F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = F.get(named, 0)
    raw_value = F.when(F.instr(first, "=") > 0, F.regexp_extract(first, r"^[^=]*=(.*)$", 1)).otherwise(F.lit(""))
    return F.when(first.isNotNull(), percent_decode(raw_value))


def local_day(timestamp_text: Column, received_at: Column) -> Column:
    """Day of an ISO-8601 timestamp as written, in its own offset.

    Falls back to the UTC day of the arrival time when the text does not
    parse as a date-time.
    """
    t = timestamp_text
    day = F.substring(t, 1, 10).try_cast("date")
    has_time = F.length(t) > 10
    # The time part must name a real time; reuse the instant parser on a
    # normalised copy (comma fraction to dot, offset without colon, no seconds).
    normalised = F.regexp_replace(F.regexp_replace(t, ",", "."), r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    normalised = F.regexp_replace(normalised, r"([+-][0-9]{2})$", "$1:00")
    time_ok = ~has_time | to_instant(normalised).isNotNull()
    parsed = F.when(t.isNotNull() & t.rlike(_LOCAL_INSTANT) & day.isNotNull() & time_ok, day)
    return F.coalesce(parsed, utc_date(received_at))
