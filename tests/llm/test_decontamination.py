import random
import re

from ticketscope.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, items, window=10):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        w = WORD.findall(lower(passage))
        for k in range(max(1, len(w) - window + 1) if w else 0):
            gram = w[k : k + window]
            for at in range(len(words) - len(gram) + 1):
                if words[at : at + len(gram)] == gram:
                    hit.update(range(at, at + len(gram)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "c3", "É", "é", "dog"]
    passage = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 10, 12, 25, 1)]
    items = [(k, p) for k, p in enumerate([*passage, passage[2], None, "", "..."])]
    docs = []
    for k in range(60):
        parts = [" ".join(rng.choices([*vocabulary, "zz"], k=rng.randint(0, 15))), rng.choice(passage).upper()]
        rng.shuffle(parts)
        docs.append((k, rng.choice([" ", "--", "\n"]).join(parts) + rng.choice(["", ".", "!\n"])))
    docs += [(100, None), (101, ""), (102, "?!"), (103, " dog ")]
    got = d.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got.collect()}
    assert got == {k: brute_force(text, items) for k, text in docs}


def test_odd_rows_and_removal(spark, odd_docs, no_docs):
    items = spark.createDataFrame(
        [(7, "quick brown fox jumps over the lazy dog and runs")], "item_id long, text string"
    )
    found = d.contamination(odd_docs, items).collect()
    assert sorted((r["n_hit"] for r in found), reverse=True)[:3] == [10, 10, 0] and len(found) == odd_docs.count()
    kept = d.remove_documents(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 2
    cut = d.remove_spans(odd_docs, items)
    assert cut.columns == odd_docs.columns and cut.count() == odd_docs.count()
    assert {r["text"] for r in cut.where("doc_id = 1").collect()} == {"The far away from here today"}
    assert d.contamination(no_docs, items).count() == 0
    assert d.remove_documents(odd_docs, items.limit(0)).count() == odd_docs.count()
