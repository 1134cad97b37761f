"""Toxicity by compression distance.

zstandard dictionaries are built from labelled text, some from ordinary
documents and some from what only toxic documents say.  A window of text that
the toxic dictionary compresses much better than the ordinary one resembles
toxic text.  What a difference in length says, and how much of it makes a
document toxic, is calibrated on the labelled rows.

Two kinds of windows cover every text.  Overlapping windows of several words
are compared under dictionaries trained on passages, which finds threats and
insults made of ordinary words.  Windows of one word find single insults,
which among other words would save too few bytes to stand out; workers
remember them, so a repeated word costs one lookup.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketscope.llm.text import lower_ascii, utf8

#: Labelled documents of each class that the model is fitted on, about.
TRAINING_ROWS = 6_000
#: Least share of a common word among all different pairs of ordinary text.
#: At most so many words as its inverse can have it.
COMMON = 1 / 5_000
#: Different preceding words a toxic passage must have been seen after, so
#: that copies of one document do not make their words toxic.
LEAST_SUPPORT = 4
#: Natural log of how much likelier a passage must be in toxic documents.
LEAST_LOG_ODDS = 3.0
#: Words in a window of several, and words from one window to the next.
WINDOW, STEP = 6, 3
#: Bytes of a trained dictionary, and ordinary passages it is trained on, about.
DICTIONARY, PASSAGES = 16_384, 40_000
#: Words a worker remembers before it starts afresh, and the longest of them.
REMEMBERED, LONGEST = 1_000_000, 64

#: Most bytes that zstandard adds to a text it cannot shorten: once, and for
#: every so many bytes one more.
FRAME, PER_BLOCK = 9, 256

#: Stands before every passage and every window.  A known passage so is one
#: match together with it, and a window never too short to be compressed.
LEAD = b"\x00passage:\x00 "

WORD = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
BETWEEN_SQL = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ToxicityModel:
    #: Common words, and words that set toxic documents apart.
    shared: bytes
    toxic: bytes
    #: Trained on ordinary passages, and on passages of toxic documents only.
    plain_passages: bytes = b""
    toxic_passages: bytes = b""
    #: Evidence of a word by (bytes saved by the toxic dictionary, bytes left
    #: with it), and of a longer window by bytes saved: log of how much
    #: oftener toxic documents have it.
    evidence: dict[tuple[int, int], float] = field(default_factory=dict, hash=False)
    passage_evidence: dict[int, float] = field(default_factory=dict, hash=False)
    #: Intercept and weights of log(1 + evidence) of words, log(1 + words)
    #: and log(1 + evidence) of longer windows.
    weights: tuple[float, ...] = (-2.0, 4.0, -0.5, 0.0)


def _compressor(content: bytes, level: int, **settings: int) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=64, dict_size=len(content), write_content_size=False, write_dict_id=False, **settings
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class Windows:
    """Compressed lengths of windows under both kinds of dictionaries."""

    def __init__(self, model: ToxicityModel):
        self.model, self.seen = model, {}
        # Lengths under the toxic dictionary that can tell anything at all, so
        # that most windows need not be compressed a second time.
        self.telling = {left for _, left in model.evidence}
        self.least_saving = min(model.passage_evidence, default=1)
        # Many words start alike, so matches are searched deeply.
        self.ordinary, self.toxic = (
            _compressor(content, 19, min_match=3, search_log=12) for content in (model.shared, model.shared + model.toxic)
        )
        if model.toxic_passages:
            self.plain_passages, self.toxic_passages = (
                _compressor(content, 3, min_match=5)
                for content in (model.plain_passages, model.toxic_passages + model.plain_passages)
            )

    def lengths(self, word: bytes) -> tuple[int, int]:
        """Bytes saved by the toxic dictionary, bytes left with it."""
        window = LEAD + word + b" "
        left = len(self.toxic.compress(window))
        return len(self.ordinary.compress(window)) - left, left

    def evidence(self, word: bytes) -> float:
        window = LEAD + word + b" "
        left = len(self.toxic.compress(window))
        if left not in self.telling:
            return 0.0
        return self.model.evidence.get((len(self.ordinary.compress(window)) - left, left), 0.0)

    def passage_savings(self, words: list[bytes]) -> list[int]:
        """Bytes that the toxic dictionary saves on each window of several
        words, or 0 where they are too few to tell anything; a shorter text is
        one window."""
        if not self.model.toxic_passages:
            return []
        plain, toxic = self.plain_passages.compress, self.toxic_passages.compress
        found = []
        for k in range(0, max(1, len(words) - WINDOW + STEP), STEP):
            window = b" ".join(words[k : k + WINDOW])
            left, size = len(toxic(window)), len(window)
            most = size + FRAME + size // PER_BLOCK - left
            found.append(len(plain(window)) - left if most >= self.least_saving else 0)
        return found

    def weigh(self, text: bytes) -> tuple[float, int, float]:
        """Evidence in all words of a text, their number, and evidence in all
        longer windows."""
        seen, words = self.seen, WORD.findall(text.lower())
        if len(seen) > REMEMBERED:
            seen.clear()
        new = set(words).difference(seen)
        for word in new:
            seen[word] = self.evidence(word)
        total = sum(map(seen.__getitem__, words))
        for word in new:
            if len(word) > LONGEST:
                del seen[word]
        known = self.model.passage_evidence
        return total, len(words), sum([known[n] for n in self.passage_savings(words) if n in known]) if known else 0.0


@lru_cache(maxsize=1)
def worker_windows(model: ToxicityModel) -> Windows:
    """The windows of this process, which keep their words from task to task."""
    return Windows(model)


def _features(evidence: np.ndarray, words: np.ndarray, passages: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(words)), np.log1p(evidence), np.log1p(words), np.log1p(passages)], axis=1)


def probability(model: ToxicityModel, found: np.ndarray) -> np.ndarray:
    """Of texts given by what ``Windows.weigh`` returns, one row each."""
    return 1 / (1 + np.exp(-np.clip(_features(*found.T) @ np.array(model.weights), -30, 30)))


def _support(grams: DataFrame) -> tuple[DataFrame, Column]:
    """Different words before each ``gram`` in toxic and in ordinary text, and
    the log of how much likelier it is in toxic text."""
    counted = grams.distinct().groupBy("gram").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")
    )
    counted = counted.checkpoint()
    total = counted.agg(F.sum("toxic"), F.sum("ordinary")).first()
    base = math.log(((total[0] or 0) + 1) / ((total[1] or 0) + 1))
    return counted, F.log((F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5)) - base


def _windows(labelled: DataFrame, size: int) -> DataFrame:
    """``toxic``, and for each word of each text its place ``at``, a hash of
    the word ``before`` it and the ``window`` of ``size`` words from it on."""
    words = F.array_remove(F.split(lower_ascii(F.col("text")), BETWEEN_SQL), "")

    def window(_: Column, at: Column) -> Column:
        text = F.array_join(F.slice("words", at + 1, size), " ")
        return F.struct(at.alias("at"), F.xxhash64(F.get("words", at - 1)).alias("before"), text.alias("window"))

    return labelled.select("toxic", words.alias("words")).select("toxic", F.inline(F.transform("words", window)))


def _distinctive_words(labelled: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Words that set toxic documents apart, and common words of ordinary
    ones, each list from weakest to strongest.

    A word counts once for each different word before it, so that copies of a
    document do not make their words toxic.
    """
    support, odds = _support(_windows(labelled, 1).select("toxic", F.col("window").alias("gram"), "before"))
    apart = support.where((F.col("toxic") >= LEAST_SUPPORT) & (odds >= LEAST_LOG_ODDS)).orderBy((F.col("toxic") * odds).desc(), "gram")
    ordinary = support.agg(F.sum("ordinary")).first()[0] or 0
    common = support.where(F.col("ordinary") >= max(1.0, ordinary * COMMON)).orderBy(F.desc("ordinary"), "gram")
    return tuple([r["gram"].encode() for r in df.collect()][::-1] for df in (apart, common))


def _distinctive_passages(labelled: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Windows of toxic documents that start with two words which set them
    apart, and a sample of windows of ordinary documents."""
    support, odds = _support(_windows(labelled, 2).select("toxic", F.xxhash64("window").alias("gram"), "before"))
    apart = support.where((F.col("toxic") >= LEAST_SUPPORT) & (odds >= LEAST_LOG_ODDS)).select("gram")
    windows, window = _windows(labelled, WINDOW), F.substring("window", 1, WINDOW * LONGEST).alias("window")
    start = F.xxhash64(F.substring_index("window", " ", 2)).alias("gram")
    toxic = windows.where("toxic = 1").select(start, window).join(F.broadcast(apart), "gram", "left_semi")
    # Nothing is learnt from more copies of a window than a dictionary needs.
    toxic = toxic.groupBy("window").agg(F.least(F.count("*"), F.lit(LEAST_SUPPORT)).alias("n"))
    ordinary = support.agg(F.sum("ordinary")).first()[0] or 0
    part = F.pmod(F.xxhash64(F.substring_index("window", " ", 1), "at", "before"), F.lit(1_000_000)) < 1_000_000 * PASSAGES / max(1, ordinary)
    plain = windows.where("toxic = 0").where(part).select(window)
    return (
        [r["window"].encode() for r in toxic.orderBy("window").collect() for _ in range(r["n"])],
        sorted(r["window"].encode() for r in plain.collect()),
    )


def _trained(passages: list[bytes]) -> bytes:
    """Dictionary trained on passages; few of them are the dictionary."""
    joined = b" ".join(dict.fromkeys(passages))
    if len(joined) <= DICTIONARY:
        return joined
    return zstandard.train_dictionary(DICTIONARY, passages).as_bytes()


def _regression(x: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression in which a row counts ``times``."""

    def loss(w: np.ndarray) -> float:
        return times @ np.logaddexp(0, (1 - 2 * toxic) * (x @ w)) + 0.05 * w @ w

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (toxic - p)) - 0.1 * w
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        # Where one class is rare, a whole step can lead too far.
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return w


def _log_odds(counts: tuple[Counter, Counter]) -> dict:
    """By outcome: log of how much oftener toxic documents have it, where
    that is clear and the toxic dictionary saves bytes."""
    all_ordinary, all_toxic = (sum(c.values()) + 1 for c in counts)
    odds = {
        k: math.log((n + 0.5) / all_toxic) - math.log((counts[0][k] + 0.5) / all_ordinary) for k, n in counts[1].items()
    }
    return {k: v for k, v in odds.items() if v > 1 and (k[0] if isinstance(k, tuple) else k) > 0}


def _calibrate(model: ToxicityModel, sample: DataFrame, times: dict[int, float]) -> ToxicityModel:
    """Learns what differences in length tell, then fits the document weights;
    a document of class k stands for ``times[k]`` labelled ones.

    Texts are measured by Spark; the driver gets how often a document has
    each difference, of which there are at most some hundreds.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows, lengths = Windows(model), {}
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORD.findall(text.lower())
                for word in set(words).difference(lengths):
                    lengths[word] = windows.lengths(word)
                pairs = Counter(lengths[w] for w in words)
                saved = Counter(windows.passage_savings(words))
                rows.append((toxic, [[*k, n] for k, n in pairs.items()], [[k, n] for k, n in saved.items()]))
            yield pd.DataFrame(rows, columns=["toxic", "words", "passages"])

    measured = sample.select(utf8(F.col("text")).alias("text"), "toxic").mapInPandas(
        measure, "toxic int, words array<array<int>>, passages array<array<int>>"
    )
    rows = measured.collect()
    words = [Counter({(a, b): n for a, b, n in r["words"]}) for r in rows]
    passages = [Counter({k: n for k, n in r["passages"]}) for r in rows]
    evidence = []
    for found in (words, passages):
        counts = (Counter(), Counter())
        for r, c in zip(rows, found):
            counts[r["toxic"]].update(c)
        evidence.append(_log_odds(counts))
    sums = [np.array([sum(n * known.get(k, 0.0) for k, n in c.items()) for c in f]) for f, known in zip((words, passages), evidence)]
    x = _features(sums[0], np.array([sum(c.values()) for c in words], float), sums[1])
    w = _regression(x, np.array([r["toxic"] for r in rows], float), np.array([times[r["toxic"]] for r in rows]))
    return replace(model, evidence=evidence[0], passage_evidence=evidence[1], weights=tuple(map(float, w)))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, doc_id: str = "doc_id") -> ToxicityModel:
    """Model from the texts of ``docs`` whose id has a label ``toxic`` (0 or 1).

    About ``training_rows`` documents of each class are used at most, picked
    by the hash of their id.  They also calibrate the model, each class with
    the weight it has among all labels, so that a rare class is never missed.
    Only the picked ids are broadcast, so no text moves but theirs.  Without
    labels every text gets the same score.
    """
    labels = labels.where("toxic IN (0, 1)").select(F.col(doc_id).alias("labelled"), F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*[F.when(F.col("toxic") == k, training_rows / n) for k, n in sizes.items()], F.lit(0.0))
    picked = labels.select("labelled", "toxic", (part < share).alias("train")).where("train")
    texts = docs.where("text IS NOT NULL").select(doc_id, "text").join(F.broadcast(picked), F.col(doc_id) == F.col("labelled"))
    sample = texts.select("text", "toxic").checkpoint()
    apart, common = _distinctive_words(sample)
    toxic, plain = _distinctive_passages(sample)
    words = [b"".join(LEAD + word + b" " for word in part) for part in (common, apart)]
    model = ToxicityModel(*words, _trained(plain), _trained(toxic))
    if not (apart or toxic) or len(sizes) < 2:
        return model
    return _calibrate(model, sample, {k: max(1.0, n / training_rows) for k, n in sizes.items()})


def scorer(model: ToxicityModel):
    """Column function: probability that a text is toxic.  NULL and empty
    texts hold no window and get the model's lowest score."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        windows = worker_windows(model)
        for texts in batches:
            yield pd.Series(probability(model, np.array([windows.weigh(t) for t in texts], float).reshape(-1, 3)))

    return lambda text: score(utf8(text))
