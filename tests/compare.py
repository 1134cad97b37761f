"""Row-set comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb

RAW_TABLES = (
    "click_log",
    "ticket_transactions",
    "show_catalog",
    "ad_campaigns",
    "collector_requests",
    "catalog_feed",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_text(x) -> str:
    # Floats sort by a coarse rounding so values that differ in the last
    # bits still line up; the comparison itself uses a tolerance.
    return f"{x:.3f}" if isinstance(x, float) else str(x)


def _key(row):
    return tuple((x is None, str(type(x)), _sort_text(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> bool:
    """Multisets of normalised rows are equal, floats within a tolerance."""
    return len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected))


def assert_same_rows(spark_df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> int:
    """Asserts the DataFrame and the SQL return the same multiset of rows."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = normalized(got), normalized(exp)
    if not same_rows(g, e):
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    return len(g)
