"""Allow and block rules for URLs.

A rule names a host, with all its subdomains, and the start of a path.  Rules
become regular expressions, but few of them run: each rule is filed under the
token of its text that is rarest among the URLs, and a URL is only matched
against rules filed under one of its own tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict of URLs that no rule fits.
DEFAULT = "allow"
#: Words in host names of advertising, gambling, adult and spam sites.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra")


def host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty if there is no ``://``."""
    found = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.split(text, r"[^0-9a-zA-Z\x{80}-\x{10FFFF}]+"))


def rule_table(spark, rules: Iterable[tuple[str, str, str]], blocked_words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """Rules from (verdict, host, path): ``rule``, ``verdict``, ``pattern``
    for host and path joined, and ``tokens`` a fitting URL must have.

    ``blocked_words`` are words of a host name that block a URL unless a rule
    fits it; such entries have no ``rule``.
    """
    rows = [
        (None, "block", rf"\A(?:[^/]*[^/0-9a-z])?{re.escape(word)}(?:[^0-9a-z]|\z)", [word]) for word in blocked_words
    ]
    for verdict, name, start in rules:
        pattern = rf"(?s)\A(?:[^/]*\.)?{''.join(re.escape(c) if c.isascii() else c for c in name + start)}"
        # The path may end inside a token of the URL, so only tokens with a
        # delimiter on both sides count.
        whole = re.sub(r"[^\W_]+\Z", "", start)
        rows.append((name + start, verdict, pattern, [t for t in re.split(r"[^0-9a-zA-Z\x80-\U0010ffff]+", name + whole) if t]))
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, tokens array<string>")


def file_by_rarest(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Adds ``token``: the rule's token that fewest rows of ``urls``
    (columns ``host``, ``path``) have; ties go to the first in the alphabet."""
    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    seen = urls.select(F.explode(_tokens(F.concat("host", "path"))).alias("token")).join(wanted, "token")
    counts = seen.groupBy("token").count()
    filed = rules.withColumn("token", F.explode("tokens")).join(counts, "token", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))
    return filed.groupBy("rule", "verdict", "pattern").agg(rarest["token"].alias("token"))


def judge(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", default: str = DEFAULT) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (the
    longest that fits, else NULL) and ``verdict``.

    Of equally long rules the last in the alphabet wins, and ``block`` over
    ``allow``.  Pages without a URL get the default verdict.  Repeated rows
    are judged as often as they occur.
    """
    urls = pages.select(F.col(page_id).alias("page_id"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    filed = file_by_rarest(rules, urls).withColumnRenamed("token", "filed")
    located = F.concat("host", "path")
    tokens = urls.withColumn("row", F.monotonically_increasing_id()).withColumn("token", F.explode(_tokens(located)))
    fits = (F.col("token") == F.col("filed")) & F.regexp_like(located, F.col("pattern"))
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "verdict")))
    judged = tokens.join(filed, fits, "left").groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    return judged.select(
        "page_id", "host", "path", F.col("best.rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
