"""Every corpus entry point and the pipeline on small made-up tables, against
plain Python."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from ticketscope.llm import corpus
from ticketscope.sources.tables import fresh_dir

ITEM = "what is the capital city of the old kingdom by the river"
CLASHING = "hit_id string, kept_id string, good_id string, spans string"


@pytest.fixture(scope="module")
def tables(spark):
    """Texts of ordinary words, some with a copy, a benchmark passage, an
    insult or no text; and pages with copies and odd addresses."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(300)]
    for k in range(0, 300, 10):
        texts[k] = " ".join(w if i % 9 else "wretch" for i, w in enumerate(texts[k].split()))
    texts[1], texts[2], texts[3], texts[4] = None, "", texts[5], f"{texts[4]} {ITEM} {texts[4]}"
    base = fresh_dir(spark, "corpus-test")

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    docs = [(k, t, "en", f"s{k % 3}", len(t or ""), "x", "x", "x", "x") for k, t in enumerate(texts)]
    store("documents", docs, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")
    store("labels", [(k, int(k % 4 == 1 or k % 10 != 0), int(k % 10 == 0)) for k in range(300)], "doc_id long, quality int, toxic int")
    store("benchmark", [(1, ITEM), (2, " ".join(words[:2])), (3, None)], "item_id long, text string")
    urls = ["https://Shop.Example.com/de/a?b", "http://a.net/", "x://example.net/en/1", "x://org/fr", "x://w.org/fr/#/", "no scheme", None]
    pages = [(k, u, f"<html><body><article><h1>T{k % 3}</h1><p>{texts[6]}</p></article></body></html>") for k, u in enumerate(urls)]
    store("pages", [*pages, (7, "x://y", None)], "page_id long, url string, html string")
    return base, dict(enumerate(texts)), {k: (u, h) for k, u, h in [*pages, (7, "x://y", None)]}


def rows_of(frame, key="doc_id"):
    rows = {r[key]: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


def test_contamination(spark, tables):
    base, texts, _ = tables
    rows = rows_of(corpus.benchmark_contamination(spark, base))
    assert rows[4]["n_hit"] >= 12 and rows[4]["contaminated"] and rows[1]["n_words"] == 0
    assert {r["items_sha256"] for r in rows.values() if r["n_items"] == 0} == {hashlib.sha256(b"").hexdigest()}
    assert all(r["n_words"] == len((texts[k] or "").split()) for k, r in rows.items())


def test_quality_measures(spark, tables):
    base, texts, _ = tables
    for k, r in rows_of(corpus.quality_verdicts(spark, base)).items():
        words = (texts[k] or "").split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] <= (not r["base_failed"])


def test_url_verdicts(spark, tables):
    base, _, pages = tables
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    for k, r in rows_of(corpus.url_verdicts(spark, base), "page_id").items():
        found = re.match(r".*?://([^/?#]*)([^?#]*)", pages[k][0] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), v, h + p) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits)[2] if fits else None)
        assert r["verdict"] == (max(fits)[1] if fits else "allow")


def test_archived_pages(spark, tables):
    base, _, pages = tables
    payloads = {k: (html or "").encode() for k, (_, html) in pages.items()}
    for k, r in rows_of(corpus.archived_pages(spark, base), "page_id").items():
        full = max(i for i, p in payloads.items() if p == payloads[k])
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payloads[k]).digest()).decode()
        assert (r["payload_bytes"], r["record_type"], r["refers_to"]) == (
            (len(payloads[k]), "response", None) if full == k else (len(payloads[k]), "revisit", full)
        )


def test_page_texts(spark, tables):
    base, texts, pages = tables
    rows = rows_of(corpus.page_texts(spark, base), "page_id")
    assert all(r["text"] == (f"T{k % 3}\n{texts[6]}" if pages[k][1] else "") for k, r in rows.items())
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_sizes_groups_and_scores(spark, tables):
    base, texts, _ = tables
    sizes = rows_of(corpus.document_tokens(spark, base))
    assert all(r["n_bytes"] == len((texts[k] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 4096) for k, r in sizes.items())
    groups = rows_of(corpus.near_duplicate_groups(spark, base))
    assert groups[3]["component_id"] == groups[5]["component_id"] == 3
    assert (groups[1]["fingerprint"], groups[2]["component_id"]) == ("0" * 16, 1)
    scores = rows_of(corpus.toxicity_scores(spark, base))
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % 4 == 2) for k, r in scores.items())
    assert all(r["predicted"] == (k % 10 == 0) for k, r in scores.items())
    likely = rows_of(corpus.language_model_scores(spark, base))
    assert likely[1]["n_tokens"] == 1 and all(r["held_out"] == (zlib.crc32(str(k).encode()) % 5 == 1) for k, r in likely.items())


def test_packed_alignment_shards_and_audit(spark, tables):
    base, _, _ = tables
    pieces = corpus.packed_sequences(spark, base).toPandas()
    for _, document in pieces.sort_values("start").groupby("doc_id"):
        assert document["length"].sum() == document["doc_tokens"].iloc[0]
        assert (document["start"] == document["length"].cumsum() - document["length"]).all()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 1024).all() and pieces["doc_id"].nunique() == 300
    aligned = rows_of(corpus.aligned_tokens(spark, base))
    assert aligned[1]["groups_sha256"] == "" and aligned[5]["groups_sha256"] == aligned[3]["groups_sha256"] != ""
    shards = corpus.sharded_documents(spark, base).toPandas()
    assert shards.groupby("shard").size().isin([7, 8]).all() and set(shards["law"]) == {"rows"}
    audit = corpus.filter_effects(spark, base)
    assert audit.count() == 3 * 120 * 5
    assert audit.where("filter_order = 'EABCD' AND step = 1").agg({"removed": "sum"}).first()[0] == 2


def test_pipeline_keeps_clean_documents(spark, tables):
    base, _, _ = tables
    left = set(range(300)) - {1, 2, 4, 5, *range(0, 300, 10)}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, base).select("doc_id").distinct().collect()} == left
