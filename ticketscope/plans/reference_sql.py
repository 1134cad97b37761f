"""Reference SQL for the products, for checking them against another engine.

Each product may have a DuckDB query in ``sql/<name>.sql`` that states what
it returns over the raw tables (registered as views under their table
names).  A query may read another query's result by naming it after FROM or
JOIN; the composed text defines those as common table expressions, so every
composed query is one self-contained SELECT.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names of all SQL files (products and shared fragments)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _references(text: str, names: set[str]) -> list[str]:
    found = re.findall(r"\b(?:FROM|JOIN)\s+([A-Za-z_][A-Za-z0-9_]*)", text, flags=re.IGNORECASE)
    return [n for n in dict.fromkeys(found) if n in names]


def reference_sql(name: str) -> str:
    """Self-contained SQL text of product ``name``."""
    names = set(available())
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        for dep in _references(_text(n), names - {n}):
            if dep in stack:
                raise ValueError(f"circular SQL reference: {' -> '.join(stack + (dep,))}")
            if dep not in order:
                visit(dep, stack + (dep,))
                order.append(dep)

    visit(name, (name,))
    body = _text(name)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
