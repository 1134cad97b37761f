"""Web archives: writing WARC files with an index, reading records by range.

Tasks write one compressed file each and return an index row per record with
its file, offset, length, URL and digest.  Readers start from the index:
selected records are sorted by position and neighbours are fetched together
with one range read.  Files are addressed through ``pyarrow.fs``, so the
folder may be on any shared storage that it knows.

Of pages with equal payloads one is stored; the others become revisit
records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm.text import utf8

#: Records are fetched together if at most GAP bytes lie between them, in
#: reads of about RANGE bytes.
GAP = 64 << 10
RANGE = 8 << 20
#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT = 0

INDEX = "file string, offset long, length long, page_id string, url string, digest string, record_type string"
RECORD = "page_id string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path if "://" in path or path.startswith("file:") else f"file://{path}"))


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> tuple[bytes, str, str]:
    """A WARC record, its type and its payload digest.  ``refers_to`` is the
    page stored in full, or None for the full record itself."""
    sha, kind = digest(payload), "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "") or None,
        "WARC-Payload-Digest": f"sha1:{sha}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", kind, sha


def parse(data: bytes) -> tuple:
    """The RECORD columns of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None

    def page(name: str) -> str | None:
        return headers[name][len("<urn:page:") : -1] if name in headers else None

    sha = headers["WARC-Payload-Digest"].partition(":")[2]
    if payload is not None and digest(payload) != sha:
        raise ValueError(f"record of page {page('WARC-Record-ID')} is damaged")
    return page("WARC-Record-ID"), headers["WARC-Type"], sha, int(headers["Payload-Length"]), page("WARC-Refers-To"), payload


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as archives below
    ``folder`` and returns the stored index.

    Among equal payloads of at least ``least_revisit`` bytes the page with
    the largest id is stored in full.  NULL html is an empty payload.  A page
    without an id is stored in full, with an empty id.  A file left by a lost
    or repeated task is in no index row and so is never read.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", utf8(F.col("html")).alias("html")).withColumn("sha", F.sha1("html"))
    shared = rows.where(F.length("html") >= least_revisit).groupBy("sha").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")
    )
    joined = rows.join(shared.where("n > 1").select("sha", "stored"), "sha", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"),
        "url",
        "html",
        F.when(F.col("page_id") != F.col("stored"), F.col("stored").cast("string")).alias("refers_to"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        storage, base = _storage(folder)
        storage.create_dir(base)
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        offset = 0
        with storage.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in batch.itertuples(index=False):
                    data, kind, sha = record(page_id, url, html, refers_to, date)
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    member = packer.compress(data) + packer.flush()
                    out.write(member)
                    index.append((name, offset, len(member), page_id, url, sha, kind))
                    offset += len(member)
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])

    joined.mapInPandas(run, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def ranges(positions: Iterable[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Groups sorted (offset, length) pairs into those fetched together."""
    group: list[tuple[int, int]] = []
    for offset, length in positions:
        if group and (offset - sum(group[-1]) > GAP or offset + length - group[0][0] > RANGE):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read(spark: SparkSession, folder: str, selected: DataFrame) -> DataFrame:
    """The records of the index rows ``selected``, with columns RECORD.
    ``payload`` is NULL for revisits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = _storage(folder)
        for batch in batches:
            for name, rows in batch.groupby("file"):
                with storage.open_input_file(f"{base}/{name}") as source:
                    for group in ranges(sorted(zip(rows["offset"], rows["length"]))):
                        first = group[0][0]
                        data = source.read_at(sum(group[-1]) - first, first)
                        records = [parse(zlib.decompress(data[o - first : o - first + n], 31)) for o, n in group]
                        yield pd.DataFrame(records, columns=[c.split()[0] for c in RECORD.split(", ")])

    near = selected.select("file", "offset", "length", F.floor(F.col("offset") / RANGE).alias("block"))
    # Index rows are few bytes that stand for large reads: a fixed number keeps
    # Spark from merging tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = near.repartition(tasks, "file", "block").sortWithinPartitions("file", "offset")
    return placed.select("file", "offset", "length").mapInPandas(run, RECORD)
