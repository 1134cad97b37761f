"""Counts the tokens of texts without producing them.

Byte-pair merging over a linked list of symbols with a heap of adjacent
pairs: the pair whose joined piece ranks lowest in the vocabulary is merged
first.  Each merge removes one symbol, so the count is the number of initial
symbols less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketscope.llm.text import stretches, tokenizer_file

#: Stretches of text a worker remembers, and characters of the longest.
REMEMBERED, LONGEST = 1_000_000, 64
SPACE = "▁"


class TokenCounter(dict):
    """Token counts of stretches of text for a sentencepiece BPE model."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ordinary = [
            i
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        ]
        ordinary.sort(key=lambda i: -pieces.get_score(i))
        self.ranks: dict[str, int] = {}
        score, rank = None, 0
        for i in ordinary:  # equal scores share a rank, and the leftmost pair goes first
            if pieces.get_score(i) != score:
                score, rank = pieces.get_score(i), rank + 1
            self.ranks[pieces.id_to_piece(i)] = rank

    def __missing__(self, stretch: str) -> int:
        count = self.merged(stretch.replace(" ", SPACE))
        if len(stretch) <= LONGEST:
            self[stretch] = count
        return count

    def merged(self, symbols: str) -> int:
        """Tokens of a stretch; a character outside the vocabulary takes one
        for each of its UTF-8 bytes."""
        ranks = self.ranks
        part: list[str | None] = list(symbols)
        n = len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[p], i, p) for i in range(n - 1) if (p := symbols[i : i + 2]) in ranks]
        heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if part[i] is None or j >= n or len(part[i]) + len(part[j]) != len(pair) or part[i] + part[j] != pair:
                continue  # one of the two was merged meanwhile
            part[i], part[j] = pair, None
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (p := pair + part[k]) in ranks:
                    heappush(heap, (ranks[p], i, p))
            h = before[i]
            if h >= 0 and (p := part[h] + pair) in ranks:
                heappush(heap, (ranks[p], h, p))
        return n - merges + sum(len(p.encode()) - 1 for p in part if p and len(p) == 1 and p not in ranks)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum([self[s] for s in stretches(" " + text.replace(SPACE, " "))])


def token_count(docs: DataFrame, text: str = "text", model: bytes | None = None) -> Column:
    """Number of tokens of a text column of ``docs``; 0 for NULL and empty
    texts.  ``model`` is a sentencepiece BPE model file's contents."""
    shipped = docs.sparkSession.sparkContext.broadcast(model or tokenizer_file("piece_bpe_32k.model"))

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shipped.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(F.col(text))
