"""Verdicts on texts made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from ticketscope.llm import quality, toxicity


def prose(rng, n, extra=()):
    parts = ["ta", "ri", "mon", "el", "su", "ka", "ven", "do"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    for word in extra:
        words[rng.randrange(n)] = word
    return " ".join(words)


def test_repeats_by_definition():
    words = b"a b c d e f a b c d e g".split()
    assert quality.repeated_words(words) == 10
    assert quality.repeated_words(b"x x x x x x".split()) == 6
    assert quality.repeated_words(b"a b c".split()) == 0
    assert quality.repeated_lines(b"a\n\nb\n a\na\n \n \na") == 2


def test_trusted_text_is_kept_and_junk_is_not(spark):
    rng = random.Random(4)
    good = [(k, prose(rng, 80)) for k in range(150)]
    junk = [(k, " ".join(w.upper() + "%%!!" for w in prose(rng, 80).split())) for k in range(150, 200)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(k,) for k in range(60)], "doc_id long")
    ratios = quality.weights(docs, labels)
    kept = {r["doc_id"] for r in docs.select("doc_id", quality.judge(ratios)["kept"].alias("kept")).where("kept").collect()}
    assert kept == set(range(150))


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    nobody = spark.createDataFrame([], "doc_id long")
    ratios = quality.weights(odd_docs, nobody)
    assert not ratios.any()
    rows = odd_docs.select("doc_id", quality.judge(ratios).alias("q")).select("doc_id", "q.*").collect()
    measured = {r["doc_id"]: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert measured[2]["n_words"] == measured[4]["n_words"] == 0 and measured[2]["base_failed"]
    assert measured[1]["kept"] and not measured[5]["kept"]
    assert measured[6]["word_chars"] == len("naïveÉTÉ中文🙂don't\x00stop")
    assert no_docs.select(quality.judge(quality.weights(no_docs, nobody))).count() == 0


def test_toxic_texts_score_higher(spark):
    rng = random.Random(6)
    insults = ["blorkhead", "grumflaw", "snivelrat", "drosswit"]
    rows = [(prose(rng, 150, rng.choices(insults, k=4) if k % 5 == 0 else ()), int(k % 5 == 0)) for k in range(500)]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in enumerate(rows[:400])], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    held = spark.createDataFrame(rows[400:], "text string, toxic int")
    scored = held.select("toxic", toxicity.scorer(model)(held["text"]).alias("score")).collect()
    right = np.mean([(r["score"] >= 0.3) == r["toxic"] for r in scored])
    assert right > 0.95


def test_few_toxic_labels_among_many(spark):
    rng = random.Random(9)
    insults = ["blorkhead", "grumflaw", "snivelrat", "drosswit"]
    rows = [(k, prose(rng, 60, insults if k % 250 == 0 else ()), int(k % 250 == 0)) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"), training_rows=100)
    held = [(prose(rng, 60, insults if k % 2 else ()), k % 2) for k in range(40)]
    scored = spark.createDataFrame(held, "text string, toxic int")
    scored = scored.select("toxic", toxicity.scorer(model)(scored["text"]).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.3) == r["toxic"] for r in scored]) > 0.9


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    model = toxicity.fit(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    score = toxicity.scorer(model)
    scores = [r[0] for r in odd_docs.select(score(odd_docs["text"])).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert no_docs.select(score(no_docs["text"])).count() == 0


def test_phrase_of_ordinary_words_is_caught(spark):
    """Made-up words; toxic documents differ by one phrase of six of them."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioubcdlmnprst") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    phrase, rows = " ".join(words[100:106]), []
    for k in range(1200):
        text = rng.choices(words, k=80)
        if k % 8 == 0:
            text[20:20], text[60:60] = [phrase], [phrase]
        rows.append((k, " ".join(text), int(k % 8 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    held = docs.where("doc_id % 3 = 0").select("toxic", toxicity.scorer(model)(F.col("text")).alias("score")).collect()
    assert all((r["score"] >= 0.3) == (r["toxic"] == 1) for r in held)
