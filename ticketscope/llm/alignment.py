"""Aligns the tokens of two tokenizers over the same text.

Where tokens of both end at the same byte, the text is cut; the tokens
between two cuts form a group.  Groups are found by pointer jumping: every
token points to the farthest-right token that it overlaps, and all pointers
are doubled together until each token points to the last one of its group.

How often two ids overlap is counted over the corpus, which shows for each
token the counterpart it usually has.

Neither tokenizer joins characters across the start of a word, so words are
aligned once and remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.llm.language_model import chunks
from ticketscope.llm.text import stretches, tokenizer_file
from ticketscope.sources.tables import fresh_dir

NAMES = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
#: How the byte-level tokenizer splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Workers remember up to so many words, of so many characters at most.
REMEMBERED, LONGEST = 200_000, 32
#: Characters of text aligned at once.
AT_ONCE = 1 << 18
#: Links counted at once.
LINKS_AT_ONCE = 1_000_000
#: Pairs with at least this share of all links are looked up in a broadcast
#: table, which so has at most a million rows; the others are joined.
FREQUENT = 1e-6


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Group of each token, those of A first, named by the group's last token.

    Arguments are the end offsets of both tokenizers' tokens, rising to the
    same last one.
    """
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    pointer = np.concatenate([len(ends_a) + over_a, over_b])
    # Of two tokens that end together, the one of B is the last.
    ends_group = np.flatnonzero(ends_a[over_b] == ends_b)
    pointer[len(ends_a) + ends_group] = len(ends_a) + ends_group
    while True:
        farther = pointer[pointer]
        if (farther == pointer).all():
            return pointer
        pointer = farther


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in A, in B) of all tokens that share a byte.  Between two
    successive ends of either tokenizer lies exactly one such pair."""
    ends = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


class Aligner(dict):
    """By word: tokens of A, tokens of B, groups, their ids as text, and the
    code ``a << 32 | b`` of each link as bytes; None if the tokenizers do not
    give back the word's bytes."""

    def __init__(self, ranks: bytes, model: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        ranked = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.a = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranked, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.length_a = np.zeros(max(ranked.values()) + 1, np.int64)
        for token, rank in ranked.items():
            self.length_a[rank] = len(token)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.length_b = np.array([len(p) for p in self.bytes_b])
        self.space_b = self.b.piece_to_id("▁")

    def learn(self, words: list[str]) -> None:
        """Aligns words that start with a space, all together."""
        # The model puts a space before every text itself.
        ids_b = [found or [self.space_b] for found in self.b.encode([w[1:] for w in words], num_threads=1)]
        kept = []
        for word, b in zip(words, ids_b):
            if b"".join([self.bytes_b[i] for i in b]) == word.encode():
                kept.append((word, self.a.encode_ordinary(word), b))
            else:
                self[word] = None
        if not kept:
            return
        # Both tokenizers end a token at the end of each word, so one array
        # holds all of them and no group spans two.
        a, b = (np.array([i for k in kept for i in k[side]]) for side in (1, 2))
        ends_a, ends_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        label = groups(ends_a, ends_b)
        link_a, link_b = overlaps(ends_a, ends_b)
        codes = a[link_a] << 32 | b[link_b]
        link_word = np.searchsorted(np.cumsum([len(k[1]) for k in kept]), link_a, "right")
        links = np.split(codes, np.searchsorted(link_word, np.arange(1, len(kept))))
        at_a = at_b = 0
        for (word, of_a, of_b), codes in zip(kept, links):
            named: dict[int, tuple[list, list]] = {}
            for side, ids, labels in ((0, of_a, label[at_a:]), (1, of_b, label[len(a) + at_b :])):
                for i, group in zip(ids, labels[: len(ids)].tolist()):
                    named.setdefault(group, ([], []))[side].append(str(i))
            text = ";".join([",".join(x) + "|" + ",".join(y) for x, y in named.values()])
            self[word] = len(of_a), len(of_b), len(named), text, codes.tobytes()
            at_a, at_b = at_a + len(of_a), at_b + len(of_b)

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """For each text: tokens of A and B, groups, groups as text, links."""
        cut = [[w for w in stretches(" " + t) if w] if t else [] for t in texts]
        new = list({w for words in cut for w in words if w not in self})
        if new:
            self.learn(new)
        for words in cut:
            found = [self[w] for w in words]
            if not found or None in found:
                yield 0, 0, 0, "", b""
            else:
                a, b, n, text, links = zip(*found)
                yield sum(a), sum(b), sum(n), ";".join(text), b"".join(links)
        for word in new:
            if len(word) > LONGEST:
                del self[word]
        if len(self) > REMEMBERED:
            self.clear()


@lru_cache(maxsize=1)
def worker_aligner(ranks: bytes, model: bytes) -> Aligner:
    """The aligner of this process, which keeps its words from task to task."""
    return Aligner(ranks, model)


def align(docs: DataFrame, ranks: bytes | None = None, model: bytes | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_a``, ``n_b`` (tokens of the
    byte-level and of the sentencepiece tokenizer), ``n_groups``, ``groups``
    (``a1,a2|b1;a3|b2``: ids of both, group by group) and ``links``, one 64-bit
    code ``a << 32 | b`` for each pair of tokens that share a byte.

    Both tokenizers see the text after one space.  NULL and empty texts, and
    texts that a tokenizer changes, have no tokens.  Strings of special
    tokens are plain text.  Repeated rows are aligned as often as they occur.
    """
    files = ranks or tokenizer_file("byte_bpe_50k.tiktoken"), model or tokenizer_file("piece_bpe_32k.model")
    shipped = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(*shipped.value)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            ids, texts = batch.columns
            sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for rows in chunks(sizes, AT_ONCE) if len(sizes) else ():
                part = texts.slice(rows.start, rows.stop - rows.start)
                found = zip(*aligner.align(part.to_pylist()))
                columns = [pa.array(c, kind) for c, kind in zip(found, kinds)]
                if columns:
                    yield pa.RecordBatch.from_arrays([ids.slice(rows.start, len(part)), *columns], NAMES)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, ``n`` (how often it occurs) and ``best`` (no other link of
    the same id of B occurs more often)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = pc.binary_length(column).to_numpy() // 8
            for rows in chunks(sizes, LINKS_AT_ONCE) if len(sizes) else ():
                found = b"".join(column.slice(rows.start, rows.stop - rows.start).to_pylist())
                link, n = np.unique(np.frombuffer(found, np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n, pa.int64())], ["link", "n"])

    counted = aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    # At most as many links as the other tokenizer has ids.
    of_b = Window.partitionBy(F.col("link").bitwiseAND(2**32 - 1))
    return counted.withColumn("best", F.col("n") == F.max("n").over(of_b))


def agreement(aligned: DataFrame) -> DataFrame:
    """``aligned``, a stored table with a unique column ``row``, without its
    links but with ``n_links``, ``n_best`` (links whose count over the whole
    table is the highest of their id of B) and ``count_sum`` (counts of all
    links added up)."""
    spark, folder = aligned.sparkSession, fresh_dir(aligned.sparkSession, "alignment")
    link_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") >= max(1.0, total * FREQUENT)).orderBy("link").toPandas()
    shipped = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("link", "n", "best")))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n, best = shipped.value
        for batch in batches:
            rows = []
            for links in batch["links"]:
                links = np.frombuffer(links, np.int64)
                at = np.minimum(np.searchsorted(known, links), len(known) - 1) if len(known) else np.zeros(len(links), int)
                found = known[at] == links if len(known) else np.zeros(len(links), bool)
                rows.append((best[at[found]].sum(), n[at[found]].sum(), links[~found]))
            yield pd.DataFrame(rows, columns=["best", "sum", "rare"]).assign(row=batch["row"].to_numpy())

    looked_up = aligned.select("row", "links").mapInPandas(look_up, "best long, sum long, rare array<long>, row long")
    looked_up.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    rare = found.select("row", F.explode("rare").alias("link")).groupBy("row", "link").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("rare_best"), F.sum(F.col("n") * F.col("times")).alias("rare_sum")
    )
    sums = found.select("row", "best", "sum").join(rare, "row", "left").select(
        "row",
        (F.col("best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )
    return aligned.withColumn("n_links", (F.octet_length("links") / 8).cast("long")).drop("links").join(sums, "row").drop("row")
