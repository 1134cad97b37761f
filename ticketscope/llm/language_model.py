"""Scores texts with a bigram model held in a log-frequency Bloom filter.

The filter stores no words, only how often a word or pair of words occurs,
on a logarithmic scale: an n-gram of level q is entered as (n-gram, 1) to
(n-gram, q), and its level is read back by probing until a probe fails.
Levels stand for the mean count of the n-grams that have them, so the
quantised counts still add up to the corpus.

Counts come from all training texts, and every n-gram is stored, so the
filter grows with the corpus.  It is broadcast in sections of at most
``FILTER_BYTES``.  A usual corpus is one section.  For a larger one the texts
are stored as word numbers, and each n-gram is looked up in its own section.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticketscope.llm.text import utf8
from ticketscope.sources.tables import fresh_dir

#: Ratio of counts between two levels.
BASE = 1.5
PROBES, BITS_PER_ENTRY = 4, 10
#: Bytes of the filter in one broadcast.
FILTER_BYTES = 128 << 20
#: N-grams built into one part of the filter by one task, about.
PART_NGRAMS = 500_000
DISCOUNT, PAIR_WEIGHT = 0.75, 0.4
#: Words with at least this share of all tokens are looked up in a broadcast
#: table, which so has at most a million rows; the others are joined.
FREQUENT = 1e-6

#: Tokens a worker handles at once while scoring, and while counting.
TOKENS_AT_ONCE, COUNTED_AT_ONCE = 250_000, 1_000_000

#: Stands for the end of a text, and before its first word.
END = 2**64 - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(texts: pd.Series, most: int = TOKENS_AT_ONCE) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Hashes of the words of UTF-8 texts, each text followed by an end.

    Yields a slice of ``texts``, its tokens and where each text starts,
    with about ``most`` tokens at once.
    """
    parts: list[np.ndarray] = []
    first = total = 0
    for k, text in enumerate(texts):
        words = text.lower().split()
        parts.append(np.array([*map(xxh64_intdigest, words), END], np.uint64))
        total += len(words) + 1
        if total >= most or k == len(texts) - 1:
            ends = np.cumsum([len(p) for p in parts])
            yield slice(first, k + 1), np.concatenate(parts), np.append(0, ends[:-1])
            parts, first, total = [], k + 1, 0


def chunks(sizes: np.ndarray, most: int = TOKENS_AT_ONCE) -> Iterator[slice]:
    """Splits rows of these sizes into runs of about ``most`` in total."""
    ends = [*np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1, len(sizes)]
    return map(slice, [0, *ends[:-1]], ends)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; texts begin at ``starts``,
    where an end stands before."""
    before = np.roll(tokens, 1)
    before[starts] = np.uint64(END)
    return mixed(mixed(before) * _ODD + tokens)


def counts(texts: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``pair`` (or single word) over UTF-8 column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, words, starts in tokens_of(batch["text"], COUNTED_AT_ONCE):
                for pair, keys in ((False, words), (True, pairs(words, starts))):
                    key, n = np.unique(keys, return_counts=True)
                    yield pd.DataFrame({"key": key.view(np.int64), "pair": pair, "n": n})

    found = texts.select("text").mapInPandas(count, "key long, pair boolean, n long")
    return found.groupBy("key", "pair").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LogFrequencyFilter:
    """One section of the filter, with the figures of the whole model."""

    #: The bits of the parts in this section, one after the other.
    bits: bytearray
    #: Number of parts in all sections, and the parts in this one.
    parts: int
    held: range
    #: Mean count by level, for words and for pairs; level 0 is 0.
    words: np.ndarray
    pairs: np.ndarray
    tokens: int
    distinct: int

    @property
    def whole(self) -> bool:
        return len(self.held) == self.parts

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 if it was never entered in this section."""
        bits = np.frombuffer(self.bits, np.uint8)
        size = np.uint64(len(bits) // len(self.held) * 8)
        number = part(keys, self.parts)
        going = np.flatnonzero((number >= self.held.start) & (number < self.held.stop))
        base = (number - np.uint64(self.held.start)) * size
        level = np.zeros(len(keys), np.int64)
        while len(going):
            found = np.ones(len(going), bool)
            for at in positions(keys[going], level[going] + 1, size):
                at = base[going] + at
                found &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            going = going[found]
            level[going] += 1
        return np.minimum(level, len(self.words) - 1)

    def token_levels(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Two rows: level of each token, and of its pair with the one before."""
        return np.stack([self.repeated_levels(keys) for keys in (tokens, pairs(tokens, starts))])

    def repeated_levels(self, keys: np.ndarray) -> np.ndarray:
        """``levels`` of keys of which many are equal."""
        key, where = np.unique(keys, return_inverse=True)
        return self.levels(key).astype(np.uint8)[where]

    def log10(self, levels: np.ndarray) -> np.ndarray:
        """Log probability of each token after the one before it, from the
        ``token_levels`` of whole texts in all sections together."""
        count, together = self.words[levels[0]], self.pairs[levels[1]]
        # What is taken off the counts is shared equally by all words and one
        # more that stands for any unseen one, so none of these is likelier
        # than a word seen once.
        shared = DISCOUNT * self.distinct / (self.distinct + 1)
        single = np.maximum((np.maximum(count - DISCOUNT, 0) + shared) / max(1, self.tokens), 1e-12)
        # Every text ends with an end, which so also stands before the next.
        before = np.roll(count, 1)
        after = np.minimum(together / np.maximum(before, 1), 1)
        return np.log10(np.where(before > 0, PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * single, single))


def part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys ^ _ODD) >> np.uint64(40)) % np.uint64(parts)


def positions(keys: np.ndarray, level: np.ndarray, size: np.uint64) -> Iterator[np.ndarray]:
    """The bits of (key, level) in a part of ``size`` bits."""
    first = mixed(keys + level.astype(np.uint64) * _ODD)
    step = mixed(first) | np.uint64(1)
    for k in range(PROBES):
        yield (first + np.uint64(k) * step) % size


def build(counted: DataFrame) -> Iterator[LogFrequencyFilter]:
    """Sections of the filter for a stored table of ``counts``, at least one."""
    spark = counted.sparkSession
    level = F.least(F.floor(F.log(BASE, F.col("n")) + 1e-9) + 1, F.lit(99)).cast("int")
    leveled = counted.withColumn("level", level)
    sizes = leveled.groupBy("pair", "level").agg(F.count("*").alias("ngrams"), F.sum("n").alias("total")).collect()
    means = np.zeros((2, 101))
    for r in sizes:
        means[int(r["pair"]), r["level"]] = r["total"] / r["ngrams"]
    parts = 1 + sum(r["ngrams"] for r in sizes) // PART_NGRAMS
    entries = sum(r["ngrams"] * r["level"] for r in sizes)
    # Parts are equal in size; an eighth more covers the uneven split.
    size = 64 + int(entries * BITS_PER_ENTRY * 1.125 / 8 / parts)

    def number(keys: pd.Series) -> np.ndarray:
        return part(keys.to_numpy().view(np.uint64), parts).astype(np.int64)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(part=number(rows["key"]))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(size * 8, bool)
        keys, level = rows["key"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        for k in range(1, int(level.max()) + 1):
            going = keys[level >= k]
            for at in positions(going, np.full(len(going), k), np.uint64(size * 8)):
                bits[at] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    keyed = leveled.select("key", "level").mapInPandas(numbered, "key long, level int, part long")
    folder = fresh_dir(spark, "language-filter")
    keyed.groupBy("part").applyInPandas(fill, "part long, bits binary").write.parquet(f"{folder}/parts")
    filled = spark.read.parquet(f"{folder}/parts")
    words = [r for r in sizes if not r["pair"]]
    tokens, distinct = sum(r["total"] for r in words), sum(r["ngrams"] for r in words)
    step = max(1, FILTER_BYTES // size)
    for first in range(0, parts, step):
        held = range(first, min(first + step, parts))
        bits = bytearray(len(held) * size)
        for r in filled.where(F.col("part").between(held.start, held.stop - 1)).toLocalIterator():
            at = (r["part"] - first) * size
            bits[at : at + size] = r["bits"]
        yield LogFrequencyFilter(bits, parts, held, *means, tokens, distinct)


def packed(tokens: np.ndarray) -> tuple[bytes, bytes]:
    """Tokens as the different ones among them and the place of each there,
    which takes a third of the room."""
    words, places = np.unique(tokens, return_inverse=True)
    return words.tobytes(), places.astype(np.min_scalar_type(len(words))).tobytes()


def unpacked_keys(words: bytes, places: bytes, sizes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of all pairs, of ``packed`` texts of these
    sizes, and where each text starts."""
    different = np.frombuffer(words, np.uint64)
    tokens = different[np.frombuffer(places, np.min_scalar_type(len(different)))]
    starts = np.append(0, np.cumsum(np.frombuffer(sizes, np.int64))[:-1])
    return np.concatenate([tokens, pairs(tokens, starts)]), starts


def score_by_section(stored: DataFrame, sections: Iterable[LogFrequencyFilter], folder: str) -> DataFrame:
    """``row`` and ``score`` of texts stored in runs: the first ``row`` of a run
    holds the ``packed`` tokens of all its texts, whose rows follow each other.

    Each section is broadcast in turn and reads the levels of its own keys.
    Only these levels are stored, one byte each, in the order of the keys:
    the keys themselves follow from the tokens and would take many times the
    room of the texts.
    """
    spark, sections, number = stored.sparkSession, iter(sections), 0
    section = next(sections)
    parts, step = section.parts, len(section.held)
    runs = stored.select("row", "words", "places", "sizes")
    while section is not None:
        shipped = spark.sparkContext.broadcast(section)

        def look_up(batches: Iterator[pd.DataFrame], shipped=shipped, number=number) -> Iterator[pd.DataFrame]:
            for batch in batches:
                # Most rows are not the first of their run.
                for run in batch[batch["words"].notna()].itertuples():
                    keys, _ = unpacked_keys(run.words, run.places, run.sizes)
                    own = keys[part(keys, parts) // np.uint64(step) == number]
                    levels = shipped.value.repeated_levels(own).tobytes()
                    yield pd.DataFrame({"row": [run.row], "section": [number], "levels": [levels]})

        found = runs.mapInPandas(look_up, "row long, section int, levels binary")
        found.write.option("compression", "zstd").parquet(f"{folder}/levels-{number}")
        shipped.destroy()
        figures, section, number = replace(section, bits=bytearray()), next(sections, None), number + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                keys, starts = unpacked_keys(run.words, run.places, run.sizes)
                section, levels = part(keys, parts) // np.uint64(step), np.zeros(len(keys), np.uint8)
                for f in run.found:
                    levels[section == f["section"]] = np.frombuffer(f["levels"], np.uint8)
                scores = np.add.reduceat(figures.log10(levels.reshape(2, -1)), starts)
                yield pd.DataFrame({"row": run.row + np.arange(len(starts)), "score": scores})

    levels = spark.read.parquet(*[f"{folder}/levels-{k}" for k in range(number)])
    levels = levels.groupBy("row").agg(F.collect_list(F.struct("section", "levels")).alias("found"))
    return runs.where("words IS NOT NULL").join(levels, "row").mapInPandas(add_up, "row long, score double")


def score(docs: DataFrame, training: Column, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``held_out`` (``training`` is not
    true), ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (exact
    add-a-half word probabilities) and ``score``, both log10.

    A NULL or empty text is its end alone.
    Repeated rows are scored as often as they occur.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "language-model")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), utf8(F.col("text")).alias("text"))
    counts(docs.where("training")).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    sections = build(counted)
    model = next(sections)
    words = counted.where("NOT pair").select("key", "n")
    frequent = words.where(F.col("n") >= max(1, model.tokens) * FREQUENT).orderBy("key").toPandas()
    whole = model if model.whole else None
    shipped = spark.sparkContext.broadcast((whole, frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, keys, n = shipped.value
        for batch in batches:
            for rows, tokens, starts in tokens_of(batch["text"]):
                ends, signed = np.append(starts[1:], len(tokens)), tokens.view(np.int64)
                found, base = np.zeros(len(tokens), bool), np.zeros(len(tokens))
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, signed), len(keys) - 1)
                    found = keys[at] == signed
                    base = np.where(found, np.log10(n[at] + 0.5), 0.0)
                score, run = None, (None, None, None)
                if model:
                    score = np.add.reduceat(model.log10(model.token_levels(tokens, starts)), starts)
                else:
                    run = (*packed(tokens), (ends - starts).tobytes())
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[rows].to_numpy(),
                        "training": batch["training"].iloc[rows].to_numpy(),
                        "n_tokens": ends - starts,
                        "frequent": np.add.reduceat(found, starts, dtype=np.int64),
                        "base": np.add.reduceat(base, starts),
                        "score": score,
                        **{name: [x] + [None] * (len(starts) - 1) for name, x in zip(("words", "places", "sizes"), run)},
                        "rare": [signed[a:b][~found[a:b]] for a, b in zip(starts, ends)],
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, training boolean, n_tokens long, frequent long, base double, score double, rare array<long>, words binary, places binary, sizes binary"
    scored = docs.mapInPandas(run, schema).withColumn("row", F.monotonically_increasing_id())
    scored.write.option("compression", "zstd").parquet(f"{folder}/scored")
    stored = spark.read.parquet(f"{folder}/scored")
    scored = stored.drop("rare", "words", "places", "sizes")
    if not model.whole:
        scored = scored.drop("score").join(score_by_section(stored, chain([model], sections), folder), "row")
    rare = stored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("sum"))
    total = F.lit(float(np.log10(model.tokens + 0.5 * (model.distinct + 1))))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        "score",
    )
