"""Filter audits against running every order, and shards along the curve."""

from __future__ import annotations

from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketscope.llm import filter_audit, sharding
from ticketscope.sources.tables import fresh_dir


def test_audit_equals_running_every_order(spark, monkeypatch):
    rng = np.random.default_rng(2)
    texts = ["", None, "x", "aa bb", "A", "A b c d", "cc"]
    docs = [(k, texts[rng.integers(7)], [None, "s", "t"][rng.integers(3)], "x") for k in range(60)] + [(61, "alone", "u", "x")]
    labels = [(k, k % 2, k % 3 % 2) for k in range(0, 60, 2)] + [(0, 0, 1)]
    filters = {"S": lambda t: len(t) < 2, "C": lambda t: t[:1] == "A"}
    first = {}
    for k, text, *_ in docs:
        first.setdefault(text or "", k)
    good, toxic = ({k for k, *flags in labels if flags[i] == 1} for i in (0, 1))
    fails = {"S": {k for k, t, *_ in docs if filters["S"](t or "")}, "C": {k for k, t, *_ in docs if filters["C"](t or "")}}
    fails["R"] = {k for k, t, *_ in docs if first[t or ""] != k}
    expected, total = {}, {}
    for part in ("", "s", "t", "u"):
        for order in permutations("SCR"):
            left = {k for k, _, source, _ in docs if (source or "") == part}
            everyone, gone = set(left), set()
            for step, name in enumerate(order, 1):
                out = left & fails[name]
                others = set().union(*(fails[f] for f in "SCR" if f != name))
                counts = [len(left - out), len(out), len(gone & fails[name]), len((everyone & fails[name]) - others)]
                expected[part, "".join(order), step] = [*counts, len(out & good), len(out & toxic)]
                total[part, name] = total.get((part, name), 0) + len(out)
                left, gone = left - out, gone | out
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, mask string")
    columns = {"S": F.length("text") < 2, "C": F.col("text").startswith("A")}
    for counters in (filter_audit.MOST_COUNTERS, 8):  # a crowded sketch clears nothing
        monkeypatch.setattr(filter_audit, "MOST_COUNTERS", counters)
        got = filter_audit.audit(frame, columns, "R", spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "source")
        found = {tuple(r)[:3]: list(r)[3:] for r in got.collect()}
        assert {k: v[:-1] for k, v in found.items()} == expected
        assert all(v[-1] == total[part, order[step - 1]] for (part, order, step), v in found.items())


def test_repeats_with_odd_ids(spark):
    """Rows equal in id and text, and rows without an id."""
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c"), (0, "c"), (5, "only")]
    got = filter_audit.failures(spark.createDataFrame(rows, "doc_id long, text string"), {}, F.col("text").alias("kept_text"))
    found = sorted((str(r["doc_id"]), r["kept_text"], r["mask"]) for r in got.collect())
    assert found == sorted(
        [("1", "a", 0), ("1", "a", 0), ("2", "a", 1), ("None", "a", 1), ("None", "b", 0), ("None", "b", 0), ("1", "c", 1), ("0", "c", 0), ("5", "only", 0)]
    )


def test_words_equal_ascii_splitting(spark):
    texts = [" a\tb\x0b c\x0c\r\nd ", "", "\x1f\u00a0x", "one"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(filter_audit.words(F.col("t"))).collect()
    assert [[w.encode() for w in r[0]] for r in got] == [t.encode().split() for t in texts]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 3), (3, 2), (4, 1)])
def test_curve_visits_every_cell_by_single_steps(spark, dimensions, bits):
    names = [f"x{k}" for k in range(dimensions)]
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=dimensions)), names)
    visited = cells.withColumn("at", sharding.curve_index([F.col(c) for c in names], bits)).orderBy("at").collect()
    assert [r["at"] for r in visited] == list(range(1 << dimensions * bits))
    points = np.array([tuple(r)[:-1] for r in visited])
    assert (np.abs(np.diff(points, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_skippable(spark):
    rng = np.random.default_rng(3)
    rows = [(k, f"site{min(int(rng.exponential(6)), 30):02}", int(rng.integers(10_000)), "old") for k in range(4001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, length long, slot string")
    placed = sharding.assign(docs, ["source", "length"], 16, ["doc_id"]).toPandas()
    assert sorted(placed["doc_id"]) == list(range(4001))
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    assert all(sorted(rows["slot"]) == list(range(len(rows))) for _, rows in placed.groupby("shard"))
    # In any order that ignores a dimension, nearly every shard holds its whole range.
    assert placed[placed["length"] < 1000]["shard"].nunique() <= 8
    assert placed[placed["source"] == "site09"]["shard"].nunique() <= 6
    folder = fresh_dir(spark, "shards-test")
    sharding.write(docs, folder, ["source", "length"], 16, ["doc_id"])
    assert spark.read.parquet(folder).groupBy("shard").count().count() == 16


def test_odd_rows(spark, odd_docs, no_docs):
    placed = sharding.assign(odd_docs, ["text", "doc_id"], 4, ["doc_id"])
    assert sorted(r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()) == [2, 2, 2, 3]
    assert sharding.assign(no_docs, ["text"], 4).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(no_docs, {}, "R", labels, "text").count() == 0
    assert filter_audit.audit(odd_docs, {}, "R", labels, "score").first()["kept"] == 8
