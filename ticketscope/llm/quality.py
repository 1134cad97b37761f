"""Quality rules: does a document read like trusted text?

Texts are taken as overlapping runs of four bytes, hashed into buckets.  Two
multinomials over the buckets are counted, one from documents marked as good
and one from the whole corpus; a document's score is the mean over its runs
of log(trusted probability / corpus probability).  Whatever scores below a
fixed threshold is rejected, as are very short and highly repetitive
documents.  Nothing is drawn at random, so a document always gets the same
verdict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketscope.llm.text import utf8

BUCKETS = 1 << 16
#: Documents the trusted side is counted from, about, at most.
TRUSTED_ROWS = 50_000
#: Least mean log-likelihood ratio of a kept document.
THRESHOLD = -0.5
#: Fewer words than this, or a larger share of repeated words, fail.
LEAST_WORDS = 10
MOST_REPEATED = 0.20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"


def buckets(text: bytes) -> np.ndarray:
    """Bucket of each run of four bytes; shorter texts are filled with spaces."""
    b = np.frombuffer(text.ljust(4), np.uint8).astype(np.uint32)
    runs = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return (runs * np.uint32(2654435761)) >> np.uint32(16)


def weights(docs: DataFrame, good_ids: DataFrame, doc_id: str = "doc_id", trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Log-likelihood ratio of each bucket.

    ``good_ids`` has the ``doc_id`` of trusted documents; beyond
    ``trusted_rows`` of them a part picked by hash is used.  The corpus side
    counts every document.  Without trusted documents all ratios are 0.
    """
    good = good_ids.select(F.col("doc_id").alias("good_id")).where("good_id IS NOT NULL").distinct()
    share = trusted_rows / max(1, good.count())
    good = good.where(F.pmod(F.xxhash64("good_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(doc_id).alias("doc_id"), utf8(F.col("text")).alias("text"))
    marked = texts.join(F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for text, good in zip(rows["text"], rows["good"]):
                found = np.bincount(buckets(text), minlength=BUCKETS)
                corpus += found
                if good:
                    trusted += found
        used = np.flatnonzero(corpus)
        yield pd.DataFrame({"bucket": used, "corpus": corpus[used], "trusted": trusted[used]})

    counts = marked.mapInPandas(count, "bucket long, corpus long, trusted long").groupBy("bucket")
    both = np.ones((2, BUCKETS))
    for r in counts.agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).collect():
        both[:, r["bucket"]] += r["corpus"], r["trusted"]
    if both[1].sum() == BUCKETS:
        return np.zeros(BUCKETS)
    corpus, trusted = np.log(both / both.sum(axis=1, keepdims=True))
    return trusted - corpus


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more."""
    runs = list(zip(*[words[k:] for k in range(window)]))
    if len(set(runs)) == len(runs):
        return 0
    counts, total, until = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            total += at + window - max(at, until)
            until = at + window
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, kept boolean"
)


def judge(ratios: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> Column:
    """Struct of measures and verdict for a text column: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``ratio`` (length-normalised) and ``kept``.

    NULL and empty texts have no words and fail.
    """
    ratios = ratios.astype(np.float32)

    def measure(text: bytes) -> tuple:
        words = text.split()
        repeated = repeated_words(words)
        failed = len(words) < LEAST_WORDS or repeated > MOST_REPEATED * len(words)
        ratio = float(ratios[buckets(text)].mean(dtype=np.float64))
        chars = len(b"".join(words).decode())
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        kept = not failed and ratio >= threshold
        return len(words), chars, symbols, repeated_lines(text), repeated, failed, ratio, kept

    names = [field.split()[0] for field in RESULT.split(", ")]

    @pandas_udf(RESULT)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    return measures(utf8(F.col(text)))
