"""Shards of documents for reading by several metadata dimensions at once.

Each dimension is quantised into cells that hold about equal numbers of
documents.  A Hilbert curve visits all cells so that neighbours on the curve
are neighbours in every dimension; the documents are sorted along it and the
order is cut into runs of equal length.  A shard so spans a small range of
every dimension, and a filter on any of them skips most shards by the
minimum and maximum that Parquet files carry.

Everything runs as built-in expressions: range partitioning spreads the sort,
and places in the whole order come from one total per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.sources.tables import fresh_dir

#: Each dimension has 2**BITS cells.
BITS = 5


def curve_steps(dimensions: int) -> list[int]:
    """How the curve passes through the halves of a cube.

    Entry ``orientation * 2**dimensions + corner`` holds, in the same form,
    the orientation inside that corner and the corner's place on the curve.
    An orientation is the corner where the curve enters and the axis along
    which it leaves.
    """
    size = 1 << dimensions

    def turned(value: int, by: int) -> int:
        by %= dimensions
        return (value << by | value >> (dimensions - by)) & (size - 1)

    def entry(place: int) -> int:
        before = max(0, (place - 1) // 2 * 2)
        return before ^ before >> 1

    def axis(place: int) -> int:
        ones = place if place % 2 else max(0, place - 1)
        return ((ones ^ (ones + 1)).bit_length() - 1) % dimensions

    place_of = {i ^ i >> 1: i for i in range(size)}
    steps = []
    for start in range(size):
        for along in range(dimensions):
            for corner in range(size):
                place = place_of[turned(corner ^ start, -(along + 1))]
                inside = start ^ turned(entry(place), along + 1)
                steps.append((inside * dimensions + (along + axis(place) + 1) % dimensions) * size + place)
    return steps


def curve_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a point with these coordinates, each an
    integer of ``bits`` bits."""
    size = 1 << len(cells)
    steps = F.array(*[F.lit(s) for s in curve_steps(len(cells))])

    def corner(bit: int) -> Column:
        return sum((F.shiftright(c, bit).bitwiseAND(1) * (1 << k) for k, c in enumerate(cells)), F.lit(0))

    def enter(at: Column, corner: Column) -> Column:
        step = F.get(steps, at["orientation"] * size + corner)
        return F.struct(
            (at["index"] * size + step % size).alias("index"), F.floor(step / size).cast("int").alias("orientation")
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("orientation"))
    return F.aggregate(F.array(*[corner(b) for b in reversed(range(bits))]), start, enter, lambda at: at["index"])


def with_total_before(rows: DataFrame, weight: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the ``weight`` of all rows before this one in the whole
    order.  The sorted rows are stored in the shared folder."""
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "sorted")
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    # The upper bits of such an id are the number of its partition.
    stored = spark.read.parquet(folder).withColumn("_part", F.shiftright("_place", 33))
    totals = stored.groupBy("_part").agg(F.sum(weight).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    local = stored.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return local.join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_local")).select(*rows.columns, name)


def cell(docs: DataFrame, dimension: str, bits: int = BITS) -> Column:
    """Cell of each document in one dimension, from 0.

    Cells hold about equal numbers of documents, but a value is never split,
    so a very frequent one fills a cell alone.  NULL lies in the first cell.
    """
    values = docs.where(F.col(dimension).isNotNull()).groupBy(F.col(dimension).alias("value")).agg(F.count("*").alias("n"))
    placed = with_total_before(values, "n", ["value"], "before")
    total = placed.agg(F.sum("n")).first()[0] or 1
    share = F.floor(F.col("before") * (1 << bits) / total)
    cuts = [r["cut"] for r in placed.groupBy(share.alias("cell")).agg(F.min("value").alias("cut")).where("cell > 0").collect()]
    return sum((F.coalesce((F.col(dimension) >= F.lit(c)).cast("int"), F.lit(0)) for c in sorted(cuts)), F.lit(0))


def assign(docs: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str] = (), bits: int = BITS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shards differ by one document at most.  Documents of one cell are sorted
    by the columns ``ties``; repeated rows stay, next to each other.  All
    columns are sorted along, so pass those that are needed.  Columns already
    called ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    order = [f"_tie{k}" for k in range(len(ties))]
    curve = curve_index([cell(docs, d, bits) for d in dimensions], bits)
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        curve.alias("_curve"),
        *[F.col(t).alias(name) for t, name in zip(ties, order)],
        F.lit(1).cast("long").alias("_one"),
    )
    placed = with_total_before(keyed, "_one", ["_curve", *order], "at")
    n = docs.count()
    shard = F.expr(f"at * {shards} div {max(1, n)}")
    slot = F.col("at") - F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write(docs: DataFrame, folder: str, dimensions: Sequence[str], shards: int, ties: Sequence[str] = ()) -> None:
    """Stores whole documents as one Parquet file per shard, in curve order."""
    placed = assign(docs, dimensions, shards, ties).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    placed.drop("slot").write.partitionBy("shard").parquet(folder)
