"""Generated values checked against Python's own parsers.

Each example is a batch of generated texts evaluated in one Spark job and
compared value by value with the standard library: form decoding with
``urllib.parse.unquote_plus`` and the local day of an ISO-8601 timestamp
with ``datetime.fromisoformat``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticketscope.functions import casts, payload, web

# Pieces of a query value: plain text, '+', valid UTF-8 escapes and
# malformed escapes.
_plain = st.text(alphabet="abcxyzÑñ€0123456789-_.~ ", min_size=1, max_size=4)
_escaped = st.text(alphabet="aé€ñ/&=+%", min_size=1, max_size=2).map(lambda s: urllib.parse.quote(s, safe=""))
_bad = st.sampled_from(["%ZZ", "%", "%4", "%G1", "%%"])
_value = st.lists(st.one_of(_plain, _escaped, _bad, st.just("+")), min_size=0, max_size=6).map("".join)

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])


@SLOW
@given(st.lists(_value, min_size=1, max_size=80))
def test_percent_decoding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(web.percent_decode(F.col("v"))).collect()]
    assert got == [urllib.parse.unquote_plus(v) for v in values]


def _iso_text(d: dt.datetime, sep: str, seconds: bool, digits: int, zone: str) -> str:
    text = d.strftime(f"%Y-%m-%d{sep}%H:%M")
    if seconds:
        text += d.strftime(":%S")
        if digits:
            text += "." + f"{d.microsecond:06d}"[:digits].ljust(digits, "0")
    return text + zone


_zones = st.sampled_from(["", "Z", "+00:00", "+01:00", "-05:00", "+05:30", "-11:45", "+14:00"])
_instants = st.builds(
    _iso_text,
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.sampled_from(["T", " "]),
    st.booleans(),
    st.sampled_from([0, 3, 6]),
    _zones,
)
_junk = st.sampled_from(["yesterday", "2026-02-30T10:00:00Z", "2026-03-05T25:00:00Z", "03/05/2026 10:00", "", "2026-03-05T10:61Z"])


def _python_local_day(text: str, arrival: dt.datetime) -> dt.date:
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).date()
    except ValueError:
        return arrival.date()


@SLOW
@given(st.lists(st.one_of(_instants, _junk), min_size=1, max_size=80))
def test_local_day_matches_python(spark, texts):
    arrival = dt.datetime(2026, 3, 9, 12, 0)
    df = spark.createDataFrame([(t, arrival) for t in texts], "t string, r timestamp")
    got = [r[0] for r in df.select(web.local_day(F.col("t"), F.col("r"))).collect()]
    assert got == [_python_local_day(t, arrival) for t in texts]


def _python_utc_text(text: str):
    try:
        d = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    d = d.astimezone(dt.timezone.utc)
    fraction = f".{d.microsecond:06d}" if d.microsecond else ""
    return d.strftime("%Y-%m-%dT%H:%M:%S") + fraction + "+00:00"


@SLOW
@given(st.lists(st.one_of(_instants, _junk), min_size=1, max_size=80))
def test_instants_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(casts.utc_iso_text(casts.to_instant(F.col("t")))).collect()]
    assert got == [_python_utc_text(t) for t in texts]


# Made-up tracking payloads for the test: known and extra keys with values
# of every JSON type, plus bodies that are not JSON objects.
_known = st.sampled_from(["event_id", "amount", "page", "session_id", "student_id", "utm_campaign"])
_extra = st.sampled_from(["cart", "lang", "screen"])
_json_value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**12), max_value=10**12),
    st.sampled_from([12.0, 12.5, 1e5, -0.5, 3.0, 1e20, 0.1]),
    st.sampled_from(["410", "-7", "12.50", "12,50", "abc", "", " 5", "1e3", "4.0"]),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)
_body_obj = st.dictionaries(st.one_of(_known, _extra), _json_value, max_size=5).map(
    lambda d: json.dumps(d, separators=(",", ":"))
)
_body = st.one_of(_body_obj, st.sampled_from(["[1,2]", '"text"', '{"page":"/', "null", "{}"]))

_INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")
_DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_accepts(body: str) -> bool:
    try:
        o = json.loads(body)
    except ValueError:
        return False
    if not isinstance(o, dict):
        return False
    v = o.get("event_id")
    if v is not None:
        whole = isinstance(v, int) and not isinstance(v, bool)
        whole = whole or (isinstance(v, float) and v.is_integer())
        whole = whole or (isinstance(v, str) and _INTEGER_TEXT.fullmatch(v) is not None)
        if not whole:
            return False
    a = o.get("amount")
    if a is not None:
        number = isinstance(a, (int, float)) and not isinstance(a, bool)
        if not (number or (isinstance(a, str) and _DECIMAL_TEXT.fullmatch(a) is not None)):
            return False
    for name in payload.TEXT_FIELDS:
        if o.get(name) is not None and not isinstance(o[name], str):
            return False
    return True


@SLOW
@given(st.lists(_body, min_size=1, max_size=80))
def test_payload_acceptance_matches_the_rules(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(payload.is_valid(payload.parse(F.col("body")))).collect()]
    assert got == [_python_accepts(b) for b in bodies]


_number_text = st.one_of(
    st.builds(
        lambda sp1, sign, whole, frac, exp, sp2: f"{sp1}{sign}{whole}{frac}{exp}{sp2}",
        st.sampled_from(["", " ", "  "]),
        st.sampled_from(["", "+", "-"]),
        st.sampled_from(["", "0", "7", "42", "410001", "2147483647", "2147483648", "99999999999"]),
        st.sampled_from(["", ".", ".5", ".25", ".0"]),
        st.sampled_from(["", "e3", "E-2", "e"]),
        st.sampled_from(["", " ", "\t"]),
    ),
    st.sampled_from(["NaN", "nan", "Infinity", "-inf", "12,50", "two", "0x10", "1.5d", "", "approx 500", "-"]),
)


def _python_int(text: str):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t) is None:
        return None
    value = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return value if -(2**31) <= value < 2**31 else None


def _python_double(text: str):
    t = text.strip(" ")
    numeral = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
    special = re.fullmatch(r"(?i)[+-]?(nan|inf|infinity)", t)
    return float(t) if numeral or special else None


@SLOW
@given(st.lists(_number_text, min_size=1, max_size=80))
def test_lenient_numbers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(casts.to_int(F.col("t")).alias("i"), casts.to_double(F.col("t")).alias("d")).collect()
    for text, row in zip(texts, rows):
        assert row.i == _python_int(text), text
        want = _python_double(text)
        if want is None or want != want:
            assert (row.d is None) == (want is None) and (want is None or row.d != row.d), text
        else:
            assert row.d == want, text
