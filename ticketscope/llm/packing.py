"""Packs tokenized documents into training sequences of equal length.

Harmonic packing: a piece belongs to class j if j pieces of its length, but
not j + 1, fit a sequence, and every sequence of class j takes exactly j
pieces.  Tasks fill their own sequences and hold only unfinished ones, so
packing needs no shuffle and its memory does not grow with the corpus.
Documents may be cut; cutting at 1/j of a sequence keeps padding small.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ticketscope.llm.text import stretches, tokenizer_file

CAPACITY = 1024
#: Id put after each document.
END = 0
#: A piece is cut unless sequences of such pieces waste at most this share.
WASTE = 1 / 32
#: Stretches of text a worker remembers, and characters of the longest.
REMEMBERED, LONGEST = 500_000, 64

#: How byte_bpe_50k splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class Encoder(dict):
    """Token ids of stretches of text, as little-endian 32-bit integers,
    worked out when first asked for."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.bpe = tiktoken.Encoding(
            "byte_bpe",
            pat_str=PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens=SPECIAL,
        )

    def __missing__(self, stretch: str) -> bytes:
        special = "<|" in stretch
        ids = self.bpe.encode(stretch, allowed_special="all") if special else self.bpe.encode_ordinary(stretch)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(stretch) <= LONGEST:
            self[stretch] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join([self[s] for s in stretches(text)])


def cuts(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces a document of ``length`` tokens is cut into."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        if capacity - capacity // rest * rest <= capacity * WASTE:
            pieces.append(rest)
            break
        pieces.append(capacity // (capacity // (rest + 1) + 1))
        rest -= pieces[-1]
    return pieces


class Packer:
    """Fills sequences; a piece is a tuple whose third field is its length."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.unfinished: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """The pieces of the sequence that this one completes, if any."""
        fits = self.capacity // piece[2]
        waiting = self.unfinished.setdefault(fits, [])
        waiting.append(piece)
        if len(waiting) == fits:
            yield from self._close(self.unfinished.pop(fits))

    def finish(self) -> Iterator[tuple]:
        """Packs what unfinished sequences hold, longest first, each piece
        into the first sequence with room."""
        bins: list[list[tuple]] = []
        room: list[int] = []
        for piece in sorted((p for waiting in self.unfinished.values() for p in waiting), key=lambda p: -p[2]):
            at = next((k for k, free in enumerate(room) if free >= piece[2]), len(bins))
            if at == len(bins):
                bins.append([])
                room.append(self.capacity)
            bins[at].append(piece)
            room[at] -= piece[2]
        for pieces in bins:
            yield from self._close(pieces)


def pack(
    docs: DataFrame, ranks: bytes | None = None, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``ids`` (little-endian 32-bit),
    ``sequence_id`` and ``offset`` in the sequence.

    A NULL or empty text is its end id alone.  Repeated rows are packed as
    often as they occur, and rows without an id keep NULL.  Pad a sequence
    to ``capacity`` unless its length is a power of two.
    """
    ranks = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)
    key = docs.schema[doc_id]
    longs = [StructField(c, LongType()) for c in ("start", "length", "doc_tokens")]
    more = [StructField("ids", BinaryType()), StructField("sequence_id", LongType()), StructField("offset", LongType())]
    schema = StructType([StructField("doc_id", key.dataType), *longs, *more])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, out = Encoder(shipped.value), Packer(capacity, TaskContext.get().partitionId() << 40), []
        fields, kind = schema.fieldNames(), None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * len(fields)
            types = [kind, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

        end = np.array([END], "<u4").tobytes()
        for docs_in in batches:
            kind = docs_in.schema.field(0).type
            for key, value in zip(docs_in.column(0).to_pylist(), docs_in.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for length in cuts(total, capacity):
                    out.extend(packer.add((key, start, length, total, ids[4 * start : 4 * (start + length)])))
                    start += length
                if len(out) >= 5_000:
                    yield batch()
        if kind is not None:
            out.extend(packer.finish())
            yield batch()

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(run, schema)
