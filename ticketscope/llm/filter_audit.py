"""What each filter of a chain removes, in every order of the chain.

Documents are reduced to a mask of the filters they fail, and masks are
counted per part of the corpus.  The counts of masks are additive and say
all there is to say about any order, so no order is ever run.

Whether a text repeats one with a smaller id is the only costly filter.  A
counting Bloom filter clears texts that are certainly unique; only the others
are shuffled, whole, to find the least id of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketscope.llm.text import same_row, with_row_key
from ticketscope.sources.tables import fresh_dir

#: Counters for each document, and probes of a text.
COUNTERS_PER_DOC, PROBES = 16, 3
#: Most counters of the sketch.  Above some 30 million documents it fills up
#: and clears fewer texts; those cost a shuffle, and results stay the same.
MOST_COUNTERS = 1 << 27
#: Counters merged by one task.
SLICE = 1 << 20


def words(text: Column) -> Column:
    """Words between ASCII white space, in order."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")


def positions(hashes: np.ndarray, counters: int) -> Iterator[np.ndarray]:
    """The counters of each 64-bit hash; ``counters`` is a power of two."""
    hashes = hashes.view(np.uint64)
    first, step = hashes & np.uint64(2**32 - 1), hashes >> np.uint64(32) | np.uint64(1)
    for k in range(PROBES):
        yield ((first + np.uint64(k) * step) & np.uint64(counters - 1)).astype(np.int64)


def repeat_sketch(hashes: DataFrame, counters: int) -> np.ndarray:
    """Bits of the counters that reach two, over the one column of 64-bit
    hashes in ``hashes``.  Tasks count on their own; their counters, which
    stop at two, are added up slice by slice."""
    width = min(SLICE, counters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(counters, np.uint8)
        for batch in batches:
            for at in positions(batch.iloc[:, 0].to_numpy(np.int64), counters):
                at, n = np.unique(at, return_counts=True)
                seen[at] = np.minimum(seen[at] + np.minimum(n, 2), 2)
        for k, part in enumerate(seen.reshape(-1, width)):
            if part.any():
                yield pd.DataFrame({"slice": [k], "once": [np.packbits(part > 0).tobytes()], "twice": [np.packbits(part > 1).tobytes()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros((2, width // 8), np.uint8)
        for a, b in zip(rows["once"], rows["twice"]):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            twice |= b | (once & a)
            once |= a
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "twice": [twice.tobytes()]})

    counted = hashes.mapInPandas(count, "slice long, once binary, twice binary")
    bits = np.zeros(counters // 8, np.uint8)
    for r in counted.groupBy("slice").applyInPandas(merge, "slice long, twice binary").toLocalIterator():
        bits[r["slice"] * width // 8 :][: width // 8] = np.frombuffer(r["twice"], np.uint8)
    return bits


def maybe_repeated(docs: DataFrame, bits: np.ndarray):
    """Column function on text hashes: false for texts that occur once."""
    shipped = docs.sparkSession.sparkContext.broadcast(bits)

    @pandas_udf("boolean")
    def probe(hashes: pd.Series) -> pd.Series:
        bits, found = shipped.value, np.ones(len(hashes), bool)
        for at in positions(hashes.to_numpy(np.int64), len(bits) * 8):
            found &= bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1
        return pd.Series(found)

    return probe


def failures(docs: DataFrame, filters: dict[str, Column], *more: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``more`` and ``mask``, whose bit k is
    set if the document fails filter k.  The last bit, after those of
    ``filters`` (true where a document fails; NULL passes), stands for a text
    that a smaller id has too.

    NULL texts count as empty.  Rows equal in id and text do not repeat each
    other.  Rows without an id come after all others; among themselves they
    do not repeat each other.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "filter-audit")
    docs = docs.withColumn(text, F.coalesce(text, F.lit("")))
    bits = [F.coalesce(fails, F.lit(False)).cast("int") * (1 << k) for k, fails in enumerate(filters.values())]
    with_row_key(docs, doc_id, text, sum(bits, F.lit(0)).alias("mask"), *more).write.parquet(f"{folder}/masks")
    masks = spark.read.parquet(f"{folder}/masks")
    counters = 1 << max(10, (masks.count() * COUNTERS_PER_DOC - 1).bit_length())
    maybe = maybe_repeated(docs, repeat_sketch(masks.select("content"), min(counters, MOST_COUNTERS)))
    repeats = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(maybe(F.xxhash64("text")))
    first = repeats.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    first = first.select("doc_id", F.xxhash64("text").alias("content"), F.lit(True).alias("is_first"))
    repeated = maybe(masks["content"]) & F.col("is_first").isNull()
    return masks.join(first, same_row(masks, first), "left").select(
        masks["doc_id"],
        *[masks[c] for c in masks.columns[3:]],
        (F.col("mask") + repeated.cast("int") * (1 << len(filters))).alias("mask"),
    )


def effects(names: str) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Every (order, step) of the filters, and per measure, step and mask how
    a document with that mask counts: kept, removed, redundant, unique
    failures, and removals by the step's filter summed over all orders."""
    masks = np.arange(1 << len(names))
    failed = np.array([m.bit_count() for m in masks.tolist()])
    bit = {name: 1 << k for k, name in enumerate(names)}
    orders = ["".join(p) for p in permutations(names)]
    steps, rows = [], []
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            fails, gone = masks & bit[name] > 0, masks & before > 0
            # Of the filters a document fails, each comes first equally often.
            share = np.where(fails, len(orders) // np.maximum(failed, 1), 0)
            rows.append([~gone & ~fails, ~gone & fails, gone & fails, masks == bit[name], share])
            steps.append((order, step))
            before |= bit[name]
    return steps, np.array(rows, np.int64).transpose(1, 0, 2)


RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit(docs: DataFrame, filters: dict[str, Column], repeats: str, labels: DataFrame, part: str, doc_id: str = "doc_id") -> DataFrame:
    """Per part of the corpus, order of the filters and step: documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but were
    removed before), ``unique_fails`` (fail only it), removed ones labelled
    good (``quality`` 1) and toxic (``toxic`` 1), and ``shapley``, what the
    step's filter removes in all orders together.

    Filters have names of one letter; ``repeats`` names the one for repeated
    texts.  A NULL ``part`` counts as ''.  Of several labels of a document
    the highest counts.  Without documents there are no rows.
    """
    names = "".join(filters) + repeats
    masks = failures(docs, filters, F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), doc_id=doc_id)
    labels = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").alias("labelled"))
    labels = labels.agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = masks.join(labels, masks["doc_id"] == labels["labelled"], "left")
    counted = marked.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    # At most one entry for each mask.
    tallies = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("tally"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, (kept, removed, redundant, alone, share) = effects(names)
        orders, numbers = zip(*steps)
        for batch in batches:
            for part, tally in zip(batch["part"], batch["tally"]):
                n, good, toxic = np.zeros((3, 1 << len(names)), np.int64)
                for t in tally:
                    n[t["mask"]], good[t["mask"]], toxic[t["mask"]] = t["n"], t["good"], t["toxic"]
                found = [kept @ n, removed @ n, redundant @ n, alone @ n, removed @ good, removed @ toxic, share @ n]
                yield pd.DataFrame(dict(zip([c.split()[0] for c in RESULT.split(", ")], [part, orders, numbers, *found])))

    return tallies.mapInPandas(run, RESULT)
