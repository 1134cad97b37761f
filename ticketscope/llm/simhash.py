"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit b is set if more than half the hashes of the
document's word shingles have it set.  Documents are linked if their
fingerprints differ in at most ``radius`` bits, and groups are whatever
links connect.

Equal fingerprints are collapsed first, so copies cost nothing later.  Two
fingerprints within the radius agree on at least two of ``radius + 2`` bands
of bits; fingerprints that share two bands form a bucket and are compared
in it.  A bucket of more than ``BLOCK`` fingerprints is spread over tasks as
pairs of blocks.  Blocks are compared on bit planes: one word of 64 bits
holds the same bit of 64 fingerprints, and carry-save counters add up their
distances together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh64_intdigest

from ticketscope.llm.text import utf8

BITS = 64
SHINGLE = 3
RADIUS = 2
SEED = 42
#: Fingerprints in one side of a comparison.
BLOCK = 1024
#: Shingle hashes held at once for a very long text.
HASHES = 1 << 18


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1 :]
    total = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), HASHES):
        spans = zip(starts[k : k + HASHES].tolist(), ends[k : k + HASHES].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << int(b) for b in np.flatnonzero(2 * total > len(ends))))


def fingerprints(text: str, shingle: int = SHINGLE) -> Column:
    """Fingerprints of a text column as signed 64-bit integers."""

    @pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return compute(utf8(F.col(text)))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b: bit b of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``left``, in ``right``) of all values at most ``radius``
    bits apart.

    ``counter[k]`` has a bit set where more than k differing bits were seen.
    Once all of a row's right-hand values exceed the radius, it is dropped.
    """
    planes, everywhere = bit_planes(right), np.uint64(2**64 - 1)
    rows = np.arange(len(left))
    counter = np.zeros((radius + 1, len(left), planes.shape[1]), np.uint64)
    for b in range(BITS):
        flip = ((left[rows] >> np.uint64(b)) & np.uint64(1)) * everywhere
        carry = planes[b][None, :] ^ flip[:, None]
        for level in counter:
            carry, level[:] = level & carry, level | carry
        if b % 8 == 7:
            going = (counter[radius] != everywhere).any(axis=1)
            rows, counter = rows[going], counter[:, going]
            if not len(rows):
                break
    near = np.unpackbits((~counter[radius]).view(np.uint8), axis=1, bitorder="little")[:, : len(right)]
    i, j = np.nonzero(near)
    return rows[i], j


def _stars(values: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links each value to the first one that pairs connect it with."""
    first = np.arange(len(values))
    while True:
        least = first.copy()
        np.minimum.at(least, i, first[j])
        np.minimum.at(least, j, first[i])
        least = least[least]
        if (least == first).all():
            break
        first = least
    linked = np.flatnonzero(first != np.arange(len(values)))
    return values[linked], values[first[linked]]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint``
    within the radius of each other."""
    width = BITS / (radius + 2)
    bands = [range(round(k * width), round((k + 1) * width)) for k in range(radius + 2)]
    masks = [sum(1 << b for b in [*x, *y]) for x, y in combinations(bands, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    f = F.col("fingerprint")
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("bands"), f.bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(signed)]))
    banded = prints.select(f, keys.alias("bucket"))
    sizes = banded.groupBy("bucket").count().where("count > 1")
    # A bucket of n blocks becomes the cells (x, y), x <= y; a fingerprint of
    # block k goes to each cell that has k on either side.
    n = F.ceil(F.col("count") / BLOCK)
    block = F.pmod(F.xxhash64(f), n)
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), n - 1),
        lambda other: F.struct(F.least(F.col("block"), other).alias("x"), F.greatest(F.col("block"), other).alias("y")),
    )
    dealt = (
        banded.join(sizes, "bucket")
        .withColumn("block", block)
        .select(F.explode(cells).alias("cell"), "bucket", "block", f)
        .select(F.xxhash64("bucket", "cell").alias("cell"), (F.col("block") == F.col("cell.x")).alias("left"), f)
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def cell(rows: pd.DataFrame) -> pd.DataFrame:
            values, left = rows["fingerprint"].to_numpy().view(np.uint64), rows["left"].to_numpy()
            x = np.flatnonzero(left)
            y = np.flatnonzero(~left) if not left.all() else x
            i, j = close_pairs(values[x], values[y], radius)
            a, b = _stars(values, x[i], y[j])
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        rest = pd.DataFrame({"cell": [], "left": [], "fingerprint": []})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
            starts = np.flatnonzero(np.diff(rows["cell"].to_numpy(), prepend=rows["cell"].iloc[0] - 1))
            found = [cell(rows.iloc[s:e]) for s, e in zip(starts, starts[1:])]
            if found:
                yield pd.concat(found)
            rest = rows.iloc[starts[-1] :]
        if len(rest):
            yield cell(rest)

    # Few bytes but much work: a fixed number keeps Spark from merging tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_cells = dealt.repartition(tasks, "cell").sortWithinPartitions("cell")
    return sorted_cells.mapInPandas(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected with) for every
    node that is not its own root.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least one, then its smaller neighbours and itself.
    Each round is written to the shared checkpoint folder.
    """

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    down = down.checkpoint()
    before = None
    while (now := state(down)) != before:
        before = now
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return down.select(F.col("a").alias("node"), F.col("b").alias("root"))


def group(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``content`` (hash of the text),
    ``fingerprint`` and ``component``, a fingerprint that names its group.

    Texts without words share the fingerprint 0 and so form one group.
    """
    prints = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64("text").alias("content"),
        fingerprints("text", shingle).alias("fingerprint"),
    ).checkpoint()
    roots = components(links(prints.select("fingerprint").distinct(), radius))
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "doc_id", "content", "fingerprint", F.coalesce("root", "fingerprint").alias("component")
    )


def with_component_id(grouped: DataFrame) -> DataFrame:
    """Adds ``component_id``, the least ``doc_id`` of each group; NULL if
    none of its documents has an id."""
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, doc_id: str = "doc_id") -> DataFrame:
    """The documents without their near duplicates: of each group the one
    with the least id stays (without ids: the least text hash), all columns
    unchanged.  Repeated rows count as copies."""
    grouped = group(docs, shingle, radius, doc_id)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")
    kept = grouped.groupBy("component").agg(F.min(row).alias("row")).select("row.*")
    repeated = grouped.groupBy("doc_id", "content").count().where("count > 1")
    kept = kept.join(
        repeated.select(F.col("doc_id").alias("id2"), F.col("content").alias("content2"), F.lit(True).alias("twice")),
        F.col("doc_id").eqNullSafe(F.col("id2")) & (F.col("content") == F.col("content2")),
        "left",
    ).select(F.col("doc_id").alias("kept_id"), F.col("content").alias("kept_content"), "twice")
    same = F.col(f"d.{doc_id}").eqNullSafe(F.col("k.kept_id")) & (F.xxhash64("d.text") == F.col("k.kept_content"))
    once = docs.alias("d").join(kept.where("twice IS NULL").alias("k"), same, "left_semi")
    again = docs.alias("d").join(kept.where("twice").alias("k"), same, "left_semi").dropDuplicates([doc_id, "text"])
    return once.unionByName(again)
