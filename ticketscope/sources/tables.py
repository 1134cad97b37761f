"""Stored tables: partitioned Parquet written with dynamic partition overwrite.

A rerun replaces exactly the partitions it produces and leaves the others in
place.  Reads use the declared schema, so partition columns come back with
their stored types (day text stays text) instead of being inferred.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope import schemas


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir``) is the storage every
    executor can reach; jobs that need a place for intermediate tables use
    it.  It must be configured on the session.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private
        # folder serves.  Clusters must configure spark.checkpoint.dir.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticketscope-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job output "
            "(SparkContext.setCheckpointDir or the spark.checkpoint.dir setting)"
        )
    return "/".join([base.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint directory."""
    return shared_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


#: Partitions that a task writes side by side.
OPEN_PARTITIONS = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Tasks keep a file open for each partition they write, instead of
    sorting their rows by partition first.

    Repeated rows shrink to almost nothing in a shuffle, so a task of ordinary
    size may hold many gigabytes of them, which a sort would keep in memory.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite", rebalance: bool = True) -> None:
    """Writes Parquet partitioned by ``partition_by``.

    In overwrite mode only the partitions present in ``df`` are replaced.
    The rebalance hint clusters rows by their partition values so each task
    writes few, well-sized files instead of one file per partition per task.
    """
    out = df
    if partition_by and rebalance:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(df.sparkSession):
        writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema, day_range: tuple[str, str] | None = None) -> DataFrame:
    """Reads a stored table with its declared schema.

    ``day_range`` (inclusive day texts) prunes ``dt`` partitions.
    """
    df = spark.read.schema(schema).parquet(path)
    if day_range is not None:
        lo, hi = day_range
        df = df.where((F.col("dt") >= lo) & (F.col("dt") <= hi))
    return df


def read_curated(spark: SparkSession, base: str, name: str, day_range=None) -> DataFrame:
    """One curated table (clickstream, events, campaigns or transactions).

    An empty partition value is stored as the default partition and reads
    back as NULL.  The curated clickstream never holds a NULL ``dt`` or
    ``source``, so those read back as the empty text they were written from.
    """
    schema, _ = schemas.CURATED_TABLES[name]
    df = read_table(spark, f"{base.rstrip('/')}/{name}", schema, day_range)
    if name == "clickstream":
        df = df.withColumns({"dt": F.coalesce("dt", F.lit("")), "source": F.coalesce("source", F.lit(""))})
    return df.select(*schema.fieldNames())


def read_newest(spark: SparkSession, base: str, name: str, key: str) -> DataFrame:
    """One curated table with one row per ``key``: the one written last.

    A record that moved to another partition is left behind in the old one
    until something replaces it, so the age of the data files decides.  Of
    rows written at the same time the smallest counts.
    """
    schema, _ = schemas.CURATED_TABLES[name]
    rest = [c for c in schema.fieldNames() if c != key]
    stored = read_table(spark, f"{base.rstrip('/')}/{name}", schema)
    written = F.unix_micros("_metadata.file_modification_time")
    newest = stored.select(*schema.fieldNames(), (-written).alias("_age")).groupBy(key).agg(F.min(F.struct("_age", *rest)).alias("_row"))
    return newest.select(key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*schema.fieldNames())


def write_curated(df: DataFrame, base: str, name: str) -> str:
    _, partition_by = schemas.CURATED_TABLES[name]
    path = f"{base.rstrip('/')}/{name}"
    write_table(df, path, partition_by)
    return path


def read_analytics(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One analytics table.  Their day is never NULL, so a day stored in the
    default partition reads back as the empty text it was written from."""
    schema, _ = schemas.ANALYTICS_TABLES[name]
    df = read_table(spark, f"{base.rstrip('/')}/{name}", schema)
    return df.withColumn("dt", F.coalesce("dt", F.lit(""))).select(*schema.fieldNames())


def write_analytics(df: DataFrame, base: str, name: str) -> str:
    """Stores one analytics table.  Repeated anomaly rows are written where
    they are made: they outnumber the log, and a shuffle would hold them in
    memory."""
    _, partition_by = schemas.ANALYTICS_TABLES[name]
    path = f"{base.rstrip('/')}/{name}"
    write_table(df, path, partition_by, rebalance=name != "anomalies")
    return path


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, counted by Spark."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, path: str, schema, partition_by, values) -> None:
    """Empties the listed partitions of a table stored at ``path``.

    ``values`` holds one tuple of partition values per partition, in
    ``partition_by`` order (NULL for the default partition).  Dynamic
    overwrite only replaces partitions that receive rows, so a partition
    whose recomputed result is empty is cleared with a static partition
    overwrite from an empty query, issued through a temporary external table
    over the same folder (dropping that table leaves the files alone).

    A tuple may leave out the last partition columns: one statement then
    empties all partitions that share its values.
    """
    values = [tuple(v) for v in values]
    if not values:
        return
    partition_by = list(partition_by)
    name = f"ticketscope_clear_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    part_ddl = ", ".join(f"`{c}` STRING" for c in partition_by)
    part_names = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, {part_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'static') "
        f"PARTITIONED BY ({part_names}) LOCATION {_sql_text(path)}"
    )
    try:
        nulls = [f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols]
        for vals in values:
            spec = [f"`{c}` = {'NULL' if v is None else _sql_text(str(v))}" for c, v in zip(partition_by, vals)]
            free = [f"`{c}`" for c in partition_by[len(vals) :]]
            if not free:
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({', '.join(spec)})")
            empty = ", ".join([*nulls, *["CAST(NULL AS STRING)" for _ in free]])
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({', '.join(spec + free)}) SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def partition_filter(partition_by, values):
    """Predicate selecting the listed partitions (NULL-safe), usable for
    partition pruning."""
    cond = F.lit(False)
    for vals in values:
        one = F.lit(True)
        for c, v in zip(partition_by, vals):
            one = one & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | one
    return cond
