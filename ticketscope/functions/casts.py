"""Lenient text-to-value conversions.

Raw exports carry numbers, days and instants as text, with junk mixed in.  A
value that does not follow the expected shape becomes NULL instead of failing
the job, which keeps the cleaning rules usable with ANSI mode switched on.
Every function returns a Column and stays inside whole-stage codegen: a
pattern check guards a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer numeral with an optional fraction that is cut off ("1.5" is 1).
INT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Decimal numeral with optional exponent; NaN and infinities are numbers too.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_FLOAT_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"
# ISO-8601 date and time: 'T' or space, optional seconds and fraction,
# optional zone ('Z' or +hh:mm / -hh:mm).
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# Year-month-day with one- or two-digit month and day, optionally followed by
# 'T' or a space and anything else.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$"
DAY_PREFIX = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL, as a CSV reader does for empty fields."""
    c = _col(c)
    return F.when(c != "", c)


def non_blank(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")


def blank_to_null(c: Column | str) -> Column:
    """A value that is empty after trimming spaces becomes NULL; others stay untrimmed."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def strip_whitespace(c: Column | str) -> Column:
    """Removes surrounding white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_int(c: Column | str) -> Column:
    """Text to int: surrounding spaces allowed, a fraction is cut off, junk is NULL."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INT_PATTERN), whole.try_cast("int"))


def to_long(c: Column | str) -> Column:
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INT_PATTERN), whole.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """Text to double: decimals, exponents and NaN/infinity; junk is NULL."""
    t = F.trim(_col(c))
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_FLOAT_PATTERN)
    return F.when(ok, t.try_cast("double"))


def in_range(c: Column, lo: float, hi: float) -> Column:
    """Inclusive range; NULL and NaN fail (Spark orders NaN above every
    number, so it never passes the upper bound)."""
    return F.coalesce((c >= lo) & (c <= hi), F.lit(False))


def to_instant(c: Column | str) -> Column:
    """ISO-8601 instant text to a timestamp.

    A missing zone means UTC, independent of the session time zone.
    Impossible dates or times and any other text give NULL.
    """
    c = _col(c)
    # Once the shape is checked, plain position tests suffice: the zone is a
    # trailing 'Z' or a sign six characters from the end, and seconds are
    # present when character 17 is ':'.  Spark's cast needs seconds when a
    # zone follows, so hh:mm becomes hh:mm:00.
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    with_seconds = F.when(F.substring(c, 17, 1) == ":", c).otherwise(
        F.concat(F.substring(c, 1, 16), F.lit(":00"), c.substr(F.lit(17), F.length(c)))
    )
    zoned = F.when(has_zone, with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(c.rlike(INSTANT_PATTERN), zoned.try_cast("timestamp"))


def to_day(c: Column | str) -> Column:
    """Day text ('2026-3-5', '2026-03-05T10:00', ...) to a date; junk is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DAY_PATTERN), F.regexp_extract(t, DAY_PREFIX, 1).try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_text(ts: Column | str) -> Column:
    """UTC day of an instant as 'YYYY-MM-DD' text."""
    return utc_date(ts).cast("string")


def utc_iso_text(ts: Column | str) -> Column:
    """Instant as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00', fraction omitted when zero."""
    micros = F.unix_micros(_col(ts))
    day_micros = F.lit(MICROS_PER_DAY)
    of_day = micros - F.floor(micros / day_micros) * day_micros
    secs = F.floor(of_day / F.lit(1_000_000))
    frac = (of_day - secs * F.lit(1_000_000)).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("bigint").cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two(F.floor(secs / 3600)),
        two(F.floor((secs % 3600) / 60)),
        two(secs % 60),
    )
    fraction = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        micros.isNotNull(),
        F.concat(utc_day_text(ts), F.lit("T"), clock, fraction, F.lit("+00:00")),
    )
