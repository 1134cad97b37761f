"""One entry point per corpus operator, taking ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``pages``
as Parquet.  Every function works on whole tables and whole texts and
returns one row per document, page or packed piece.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.llm import (
    alignment,
    decontamination,
    extraction,
    filter_audit,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    token_count,
    toxicity,
    url_rules,
    warc,
)
from ticketscope.llm.text import utf8
from ticketscope.sources.tables import fresh_dir, shared_dir

#: Least score of a document that counts as toxic.
TOXIC = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # several operators checkpoint
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and a digest
    of the items found."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training
    sequences, with a checksum of its ids."""
    pieces = packing.pack(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a
    model's context."""
    docs = table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count.token_count(docs).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the least document id of its group
    of near duplicates."""
    grouped = simhash.with_component_id(simhash.group(table(spark, tables_dir, "documents")))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text and whether it is worth keeping."""
    docs = table(spark, tables_dir, "documents")
    good = table(spark, tables_dir, "labels").where("quality = 1")
    judged = docs.select("doc_id", quality.judge(quality.weights(docs, good)).alias("q"))
    return judged.select("doc_id", "q.*")


#: Rules of the crawl: (verdict, host, start of path).
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's URL."""
    return url_rules.judge(table(spark, tables_dir, "pages"), url_rules.rule_table(spark, CRAWL_RULES))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and reads every record back."""
    pages = table(spark, tables_dir, "pages")
    folder = fresh_dir(spark, "archive")
    index = warc.write(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.read(spark, folder, index).select(
        F.col("page_id").try_cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to"),
    )


def held_out_for_toxicity() -> Column:
    """A quarter of the documents, whose labels the toxicity model never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Probability that the text of ``docs`` is toxic, by a model of its
    labelled documents."""
    model = toxicity.fit(docs, labels.where(~held_out_for_toxicity()))
    return toxicity.scorer(model)(F.col("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as such."""
    docs = table(spark, tables_dir, "documents")
    score = toxicity_score(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out_for_toxicity().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a bigram model and under plain
    word frequencies, learnt from four fifths of the documents."""
    training = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 1
    scored = language_model.score(table(spark, tables_dir, "documents"), training)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", extraction.main_text().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how
    usual the pairs of ids are in the corpus."""
    aligned = alignment.align(table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = fresh_dir(spark, "aligned")
    stored = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links")
    stored.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return alignment.agreement(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order: short texts
    (A), texts with few different words (B), with many capitals (C), with
    symbols (D), and repeated texts (E)."""
    words, text = filter_audit.words(F.col("text")), F.col("text")
    capitals = F.length("text") - F.length(F.translate("text", string.ascii_uppercase, ""))
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length("text"),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return filter_audit.audit(table(spark, tables_dir, "documents"), filters, "E", table(spark, tables_dir, "labels"), "source")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of each document, sorted so that shards can be skipped
    by source, language or length."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(utf8(F.col("text"))).alias("text_crc32"),
    )
    placed = sharding.assign(docs, ["source", "lang", "n_chars"], shards, ["text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
