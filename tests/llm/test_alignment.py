"""Groups and links of two tokenizers' tokens against a direct computation."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ticketscope.llm import alignment


def test_pointer_jumping_finds_common_ends():
    rng = np.random.default_rng(1)
    for _ in range(200):
        last = int(rng.integers(1, 40))
        a, b = (np.union1d(rng.integers(1, last + 1, rng.integers(0, last)), [last]) for _ in range(2))
        cuts = np.intersect1d(a, b)
        group = [int(np.searchsorted(cuts, end)) for end in [*a, *b]]
        label = alignment.groups(a, b)
        assert len(set(zip(group, label.tolist()))) == len(cuts) == len(set(label.tolist()))
        x, y = alignment.overlaps(a, b)
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        expected = [(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]]
        assert list(zip(x.tolist(), y.tolist())) == expected


def test_alignment_equals_the_tokenizer_libraries(spark, odd_docs):
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    more = ["<|endoftext|> end </s>", "a ", "  two  spaces ", "one\u2581two", "\n\n x\t"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 50)), "doc_id long, text string"))
    for row, text in zip(alignment.align(docs).collect(), [r["text"] for r in docs.collect()]):
        if not text or "\u2581" in text:
            assert (row["n_a"], row["n_b"], row["n_groups"], row["groups"], bytes(row["links"])) == (0, 0, 0, "", b"")
            continue
        sides = [g.split("|") for g in row["groups"].split(";")]
        ids_a, ids_b = ([int(i) for side in sides for i in side[k].split(",")] for k in (0, 1))
        assert ids_a == a.encode(" " + text, add_special_tokens=False).ids
        assert ids_b == b.encode(text)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (len(ids_a), len(ids_b), len(sides))


def test_agreement_counts_links_of_the_whole_table(spark, monkeypatch):
    rows = [(0, [1 << 32 | 7, 1 << 32 | 7, 2 << 32 | 7]), (1, [2 << 32 | 8, 1 << 32 | 7]), (2, []), (3, [3 << 32 | 8])]
    counts = Counter(link for _, links in rows for link in links)
    best = {7: 3, 8: 1}
    expected = {k: (len(x), sum(counts[i] == best[i % 2**32] for i in x), sum(counts[i] for i in x)) for k, x in rows}
    stored = [(k, k, np.array(x, "<i8").tobytes()) for k, x in rows]
    table = spark.createDataFrame(stored, "doc_id long, row long, links binary")
    for frequent in (0.0, 0.3, 2.0):  # all, some and no links in the broadcast table
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        got = alignment.agreement(table).collect()
        assert {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in got} == expected


def test_no_documents(spark, no_docs):
    aligned = alignment.align(no_docs).withColumn("row", F.monotonically_increasing_id())
    assert alignment.agreement(aligned).count() == 0
