"""Skew-safe running values per key ("carry forward" state).

A running window partitioned only by the key sends every row of a key to one
task, and a hot key (a shared session id, or all rows without one) then
serialises the job.  These operators run the scan in two levels instead:

1. rows are cut into chunks by key and a time bucket, and the running value
   is computed inside each chunk;
2. each chunk is summarised to one row, the summaries of a key are scanned in
   bucket order to get what earlier chunks carry in, and that is joined back.

Chunks of one key go to different tasks; the second level only sees one row
per chunk.  Rows whose key is NULL never share state and pass through with
their own values.

Rows of one key with equal times are ordered by the carried value itself,
so the result never depends on arrival order: for the latest value, rows
without a value come first and values ascend; for the first value, values
ascend and rows without one come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def _chunked(df: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Adds the chunk number: the time bucket for rows with a key; for rows
    without one (which share no state) a hash of the row, so they spread
    over tasks instead of meeting in one NULL-key partition."""
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.withColumn("_chunk", F.when(F.col(key).isNull(), spread).otherwise(_bucket(F.col(ts), bucket_seconds)))


def carry_last(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``out``: the latest non-NULL ``value`` of the key up to and including each row.

    Ordered by ``ts``; rows with a NULL key get their own ``value``.  The
    rows are shuffled once (for the window); the chunk summaries read the
    input again but shuffle only pre-aggregated rows.
    """
    chunked = _chunked(df, key, ts, bucket_seconds)
    inner = (
        Window.partitionBy(key, "_chunk")
        .orderBy(F.col(ts), F.col(value).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_local = chunked.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(inner))

    # Chunk summaries are aggregated from the rows with a map-side partial
    # step, so only one row per chunk and task is shuffled.
    position = F.when(F.col(value).isNotNull(), F.struct(F.col(ts), F.col(value)))
    summary = (
        chunked.where(F.col(key).isNotNull())
        .groupBy(key, "_chunk")
        .agg(F.max_by(F.col(value), position).alias("_chunk_last"))
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(before).alias("_carry"))

    joined = with_local.join(carry, [key, "_chunk"], "left")
    result = joined.withColumn(
        out, F.when(F.col(key).isNull(), F.col(value)).otherwise(F.coalesce("_local", "_carry"))
    )
    return result.select(*df.columns, out)


def carry_first(
    df: DataFrame,
    key: str,
    ts: str,
    value: str,
    first_out: str,
    flag: Column,
    first_ts_out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds two first-touch columns per key, ordered by ``ts``:

    * ``first_out``: the ``value`` of the earliest row so far that has one;
    * ``first_ts_out``: the earliest ``ts`` so far among rows where ``flag``
      holds (rows at the same time count as "so far").

    Rows with a NULL key use only themselves.
    """
    flagged = df.withColumn("_flag", flag)
    chunked = _chunked(flagged, key, ts, bucket_seconds)
    inner = (
        Window.partitionBy(key, "_chunk")
        .orderBy(F.col(ts), F.col(value).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peers = (
        Window.partitionBy(key, "_chunk")
        .orderBy(F.col(ts))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_local = chunked.withColumns(
        {
            "_local_first": F.first(F.col(value), ignorenulls=True).over(inner),
            "_local_ts": F.min(F.when(F.col("_flag"), F.col(ts))).over(peers),
        }
    )
    # Chunk summaries are aggregated from the rows with a map-side partial
    # step, so only one row per chunk and task is shuffled.
    position = F.when(F.col(value).isNotNull(), F.struct(F.col(ts), F.col(value)))
    summary = (
        chunked.where(F.col(key).isNotNull())
        .groupBy(key, "_chunk")
        .agg(
            F.min_by(F.col(value), position).alias("_chunk_first"),
            F.min(F.when(F.col("_flag"), F.col(ts))).alias("_chunk_ts"),
        )
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key,
        "_chunk",
        F.first("_chunk_first", ignorenulls=True).over(before).alias("_carry_first"),
        F.min("_chunk_ts").over(before).alias("_carry_ts"),
    )
    joined = with_local.join(carry, [key, "_chunk"], "left")
    loose = F.col(key).isNull()
    result = joined.withColumns(
        {
            first_out: F.when(loose, F.col(value)).otherwise(F.coalesce("_carry_first", "_local_first")),
            first_ts_out: F.when(loose, F.when(F.col("_flag"), F.col(ts))).otherwise(
                F.coalesce("_carry_ts", "_local_ts")
            ),
        }
    )
    return result.select(*df.columns, first_out, first_ts_out)


def previous_value(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``out``: the ``value`` of the previous row of the same ``keys``,
    in (``ts``, ``value``) order; NULL for the first row.  Rows with a NULL
    key column get NULL.

    The same two levels as the running values: ``lag`` inside each
    (keys, time bucket) chunk, and for a chunk's first row the last value of
    the nearest earlier chunk, found from one summary row per chunk.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    chunked = df.withColumn(
        "_chunk", F.when(has_key, _bucket(F.col(ts), bucket_seconds)).otherwise(spread)
    )
    inner = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ts), F.col(value).asc_nulls_first())
    with_local = chunked.withColumns(
        {"_local": F.lag(F.col(value)).over(inner), "_first": F.row_number().over(inner) == 1}
    )
    position = F.struct(F.col(ts), F.col(value))
    summary = (
        chunked.where(has_key).groupBy(*keys, "_chunk").agg(F.max_by(F.col(value), position).alias("_chunk_last"))
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", F.last("_chunk_last").over(before).alias("_carry"))
    joined = with_local.join(carry, [*keys, "_chunk"], "left")
    prev = F.when(~has_key, F.lit(None)).when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local"))
    return joined.withColumn(out, prev.cast(df.schema[value].dataType)).select(*df.columns, out)
