"""Documents with odd rows that every corpus operator must take."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, score string, token string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL and repeated ids, NULL, blank and very long texts, repeated rows,
    and extra columns named like columns of the results."""
    long_text = " ".join(f"word{k % 977} and" for k in range(60_000))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog and runs far away from here today"),
        (1, "The quick brown fox jumps over the lazy dog and runs far away from here today"),
        (2, None),
        (3, ""),
        (4, " \n\t "),
        (None, "A text without an id"),
        (None, "Another text without an id"),
        (5, long_text),
        (6, "naïve ÉTÉ 中文 🙂 don't\x00stop"),
    ]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
