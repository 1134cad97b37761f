import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketscope.llm import language_model as m


def test_base_is_exact_and_model_beats_it(spark):
    rng = random.Random(8)
    phrases = [" ".join(f"w{rng.randrange(400)}" for _ in range(12)) for _ in range(40)]
    docs = [(k, " ".join(rng.choices(phrases, k=6)) + f" New{k}\t") for k in range(300)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r["doc_id"]: r for r in m.score(frame, F.col("doc_id") % 5 != 1).collect()}
    tokens = {k: [*text.lower().split(), ""] for k, text in docs}
    counts = Counter(t for k, words in tokens.items() if k % 5 != 1 for t in words)
    total, distinct = sum(counts.values()), len(counts)
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert rows[k]["base_score"] == pytest.approx(base, abs=1e-6)
        assert rows[k]["n_known"] == sum(w in counts for w in words)
        assert (rows[k]["n_tokens"], rows[k]["train_tokens"], rows[k]["held_out"]) == (len(words), total, k % 5 == 1)
    held = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_filter_gives_levels_back(spark):
    counted = spark.createDataFrame(
        [(k * 7919, k % 2 == 0, 1 + k % 50 + (k % 2 == 0)) for k in range(5000)], "key long, pair boolean, n long"
    )
    [model] = m.build(counted)
    rows = counted.collect()
    levels = model.levels(np.array([r["key"] for r in rows]).view(np.uint64))
    exact = [math.floor(math.log(r["n"], m.BASE) + 1e-9) + 1 for r in rows]
    assert all(levels >= exact) and np.mean(levels == exact) > 0.95
    unseen = model.levels(np.arange(1, 5000, dtype=np.uint64) * np.uint64(7919) + np.uint64(3))
    assert np.mean(unseen > 0) < 0.05


def test_pairs_seen_once_count(spark):
    texts = ["red fox", "blue cat", "red fox", "red cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in m.score(docs, F.col("doc_id") < 2).collect()}
    assert scores[2] == scores[0] > scores[3] + 0.3


def test_unseen_words_are_the_least_likely(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(3000)]
    common = [1 / (k + 1) for k in range(3000)]
    texts = [" ".join(rng.choices(words, common, k=80)) for _ in range(400)]
    letters = [" ".join("".join(rng.choices("qxzjkv", k=7)) for _ in range(80)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(letters, 1000)], "doc_id long, text string")
    rows = m.score(docs, F.col("doc_id") < 350).where("held_out").collect()
    real, junk = ([r["score"] / r["n_tokens"] for r in rows if (r["doc_id"] >= 1000) == k] for k in (False, True))
    assert max(junk) < min(real) - 1
    # Level 0 is an unseen word, level 1 one that was seen once.
    [model] = m.build(spark.createDataFrame([(k, False, 1 + k // 50) for k in range(100)], "key long, pair boolean, n long"))
    unseen, once = model.log10(np.array([[0, 1], [0, 0]]))[[0, 1]]
    assert unseen < once


def test_scores_do_not_depend_on_the_size_of_a_broadcast(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(m, "PART_NGRAMS", 200)
    monkeypatch.setattr(m, "TOKENS_AT_ONCE", 5000)

    def scores():
        return sorted((str(r["doc_id"]), r["n_tokens"], r["score"]) for r in m.score(odd_docs, F.lit(True)).collect())

    whole = scores()
    monkeypatch.setattr(m, "FILTER_BYTES", 1500)
    split = scores()
    assert [r[:2] for r in split] == [r[:2] for r in whole]
    assert [r[2] for r in split] == pytest.approx([r[2] for r in whole])


def test_a_filter_in_sections_takes_little_room(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    phrases = [" ".join(f"w{rng.randrange(900)}" for _ in range(12)) for _ in range(300)]
    texts = [" ".join(rng.choices(phrases, k=60)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(2)
    monkeypatch.setattr(m, "PART_NGRAMS", 500)
    monkeypatch.setattr(m, "FILTER_BYTES", 3000)
    monkeypatch.setattr(m, "fresh_dir", lambda _, name: str(tmp_path / name))
    scored = m.score(docs, F.lit(True))
    tokens = sum(r["n_tokens"] for r in scored.collect())
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert stored < 6 * tokens


def test_odd_rows(spark, odd_docs, no_docs):
    rows = m.score(odd_docs, F.lit(True)).collect()
    assert len(rows) == odd_docs.count()
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (2, 3, 4)} == {1}
    untrained = m.score(odd_docs, F.lit(False)).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in untrained)
    assert m.score(no_docs, F.lit(True)).count() == 0
