"""Tracking payloads posted to the collector as JSON text.

A payload is parsed once into a VARIANT, which keeps the JSON type of every
value, so the acceptance rules (an id may be a whole number or a numeral in
text, text fields must be text) are checked without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen fields of a tracking payload, in payload order.
KNOWN_FIELDS = (
    "student_id",
    "timestamp",
    "dt",
    "session_id",
    "event_type",
    "source",
    "page",
    "action",
    "element_id",
    "event_id",
    "utm_campaign",
    "referrer",
    "amount",
)
TEXT_FIELDS = tuple(f for f in KNOWN_FIELDS if f not in ("event_id", "amount"))

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(body: Column) -> Column:
    """JSON text to a VARIANT; NULL for NULL, cut-off or otherwise invalid JSON.

    The parser ignores whatever follows the first value, so the text is read
    twice inside a frame that it must leave whole: as the second of three
    array elements, and as the first of two fields.  A text that closes one
    frame early breaks the other.
    """

    def alone(listed: Column) -> Column:
        three = F.variant_get(listed, "$[2]", "variant").isNotNull() & F.variant_get(listed, "$[3]", "variant").isNull()
        return F.when(three, F.variant_get(listed, "$[1]", "variant"))

    listed = F.try_parse_json(F.concat(F.lit("[0,"), body, F.lit(",0]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":0}')))
    whole = F.variant_get(keyed, "$.end", "variant").isNotNull()
    return F.get(F.transform(F.array(F.when(whole, listed)), alone), 0)


def json_type(v: Column, field: str | None = None) -> Column:
    """Type name of the payload (or of one field): OBJECT<...>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for JSON null; NULL when absent."""
    target = v if field is None else F.variant_get(v, f"$.{field}", "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def _whole_number_ok(v: Column, field: str, t: Column) -> Column:
    as_text = F.variant_get(v, f"$.{field}", "string")
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    as_double = F.try_variant_get(v, f"$.{field}", "double")
    whole_float = t.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)) & ~F.isnan(as_double)
    numeral = (t == "STRING") & as_text.rlike(_INTEGER_TEXT)
    return integral | whole_float | numeral


def is_valid(v: Column) -> Column:
    """Acceptance rule of the collector for one parsed payload."""
    checks = [is_object(v)]
    et = json_type(v, "event_id")
    checks.append(_absent_or_null(et) | _whole_number_ok(v, "event_id", et))
    at = json_type(v, "amount")
    amount_text = F.variant_get(v, "$.amount", "string")
    checks.append(_absent_or_null(at) | _is_number(at) | ((at == "STRING") & amount_text.rlike(_DECIMAL_TEXT)))
    for name in TEXT_FIELDS:
        t = json_type(v, name)
        checks.append(_absent_or_null(t) | (t == "STRING"))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & F.coalesce(c, F.lit(False))
    return F.coalesce(ok, F.lit(False))


def accepted(body: Column) -> Column:
    """The acceptance rule applied to JSON text, parsing it once.

    Meant for filters: the parsed payload is bound to a lambda variable, so
    it is evaluated once per row even where the optimizer copies the
    condition below a projection (filter conditions get no
    common-subexpression elimination, and the rule reads the payload about
    fifteen times).
    """
    return F.get(F.transform(F.array(parse(body)), is_valid), 0)


def text_field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "string")


def long_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "bigint")


def double_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "double")


def extras(body: Column) -> Column:
    """Map of every payload key outside the thirteen known fields to its value
    as text: strings without quotes, other values as compact JSON."""
    as_map = F.when(is_object(parse(body)), F.from_json(body, "map<string,string>"))
    known = F.array(*[F.lit(k) for k in KNOWN_FIELDS])
    unknown = F.map_filter(as_map, lambda k, _v: ~F.array_contains(known, k))
    # A present key only reads as NULL when its JSON value is null.
    return F.transform_values(unknown, lambda _k, v: F.coalesce(v, F.lit("null")))
