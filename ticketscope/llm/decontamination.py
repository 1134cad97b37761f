"""Finds and removes benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item is hashed into
a set that is broadcast; documents are scanned once, each of their word
windows probes the set, and a hit counts only if the words are equal too.
Everything runs as built-in expressions, so no text leaves the JVM.

The set is broadcast in parts of at most ``PART_GRAMS`` windows.  A usual
benchmark collection is one part; a very large one costs one scan per part
and never more memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.text import lower_ascii, same_row, with_row_key

#: Consecutive words that must be equal.
WINDOW = 10
#: Windows in one broadcast; about 200 bytes each.
PART_GRAMS = 500_000

#: Characters outside words: all of ASCII but letters and digits.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words(text: Column) -> Column:
    """Words of a text in order.  Text that starts or ends with a separator
    has an empty first or last element, which is no word; NULL stays NULL."""
    return F.split(lower_ascii(text), f"[{BETWEEN}]+")


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    parts = F.split(text, f"[{BETWEEN}]+")
    edges = F.when(text.rlike(f"^[{BETWEEN}]*\\z"), F.size(parts)).otherwise(
        text.rlike(f"^[{BETWEEN}]").cast("int") + text.rlike(f"[{BETWEEN}]\\z").cast("int")
    )
    return F.coalesce(F.size(parts) - edges, F.lit(0))


def item_grams(items: DataFrame, window: int = WINDOW, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of all items with the ids of the items they occur in:
    ``gram`` (words), ``gram_hash``, ``items`` (ids as text).

    An item of fewer words than ``window`` is one window of its own length;
    one without words has none.
    """
    w = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - F.lit(window - 1), F.lit(1)))
    grams = items.select(F.col(item_id).cast("string").alias("item"), F.array_remove(words(F.col(text)), "").alias("words")).where(
        F.size(w) > 0
    )
    return (
        grams.select("item", F.explode(F.transform(starts, lambda i: F.slice(w, i, window))).alias("gram"))
        .groupBy("gram")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("length", F.size("gram"))
    )


def find_hits(docs: DataFrame, grams: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document holding a gram: its key, ``spans`` (structs
    ``start``, ``length`` in words, sorted) and ``items`` (ids, sorted)."""
    sizes = {r["length"]: r["count"] for r in grams.groupBy("length").count().collect()}  # at most WINDOW rows
    parts = max(1, -(-sum(sizes.values()) // PART_GRAMS))
    w, codes, start = F.col("words"), F.col("codes"), F.col("start")

    def window_hash(length: int) -> Column:
        return F.when(start + length <= F.size(codes), F.xxhash64(*[F.get(codes, start + k) for k in range(length)]))

    def gram_hash(length: int) -> Column:
        return F.when(F.col("length") == length, F.xxhash64(*[F.xxhash64(F.get("gram", F.lit(k))) for k in range(length)]))

    grams = grams.withColumn("gram_hash", F.coalesce(*[gram_hash(n) for n in sizes or [1]]))
    # Each word is hashed once, each window from the hashes of its words.
    # The outer explodes keep Spark from splitting every text a second time
    # for an inferred filter, and from hashing again in the join condition.
    probes = (
        with_row_key(docs, doc_id, text, words(F.col(text)).alias("words"))
        .withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
        .select("*", F.posexplode_outer("codes").alias("start", "code"))
        .withColumn("probe", F.explode_outer(F.array(*[window_hash(n) for n in sizes or [1]])))
    )
    equal = (F.col("probe") == F.col("gram_hash")) & (F.slice(w, start + 1, F.col("length")) == F.col("gram"))
    hits = [
        probes.join(F.broadcast(grams.where(F.pmod("gram_hash", F.lit(parts)) == part)), equal).select(
            "doc_id", "content", F.struct("start", "length").alias("span"), "items"
        )
        for part in range(parts)
    ]
    return (
        reduce(DataFrame.unionByName, hits)
        .groupBy("doc_id", "content")
        .agg(
            F.array_sort(F.collect_set("span")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )


def covered_words(spans: Column) -> Column:
    """Words inside any of the sorted spans, each counted once."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("until"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(end - F.greatest(span["start"], seen["until"]), F.lit(0))
        return F.struct((seen["total"] + fresh).alias("total"), F.greatest(end, seen["until"]).alias("until"))

    return F.aggregate(spans, start, add, lambda seen: seen["total"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    benchmark windows), ``items`` (ids of the items found, sorted as text).

    NULL and empty texts have no words.  Rows equal in id and text get equal
    results; documents with the same or no id but other text are kept apart.
    """
    found = find_hits(docs, item_grams(items, window), doc_id)
    every = with_row_key(docs, doc_id, "text", word_count(F.col("text")).alias("n_words"))
    return every.join(found, same_row(every, found), "left").select(
        every["doc_id"],
        "n_words",
        F.coalesce(covered_words(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _removable(items: DataFrame, window: int, short_items: bool) -> DataFrame:
    """Windows that a removal looks for.  An item shorter than a window, such
    as two common words, proves nothing unless asked for."""
    grams = item_grams(items, window)
    return grams if short_items else grams.where(F.col("length") == window)


def _hit_row(doc_id: str) -> Column:
    """Join condition of documents ``d`` with the hits ``h`` in them."""
    return F.col(f"d.{doc_id}").eqNullSafe(F.col("h.doc_id")) & (F.xxhash64("d.text") == F.col("h.content"))


def remove_documents(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", short_items: bool = False
) -> DataFrame:
    """The documents without any benchmark window, all columns unchanged.

    NULL and empty texts stay.  Items shorter than a window are looked for
    only with ``short_items``.
    """
    found = find_hits(docs, _removable(items, window, short_items), doc_id)
    return docs.alias("d").join(found.alias("h"), _hit_row(doc_id), "left_anti")


def remove_spans(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", short_items: bool = False
) -> DataFrame:
    """All documents, benchmark passages cut out of their text; the
    separators before a removed word go with it.  NULL texts stay NULL."""
    found = find_hits(docs, _removable(items, window, short_items), doc_id)

    def inside(i: Column) -> Column:
        return F.exists("h.spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["length"]))

    pieces = F.regexp_extract_all("d.text", F.lit(f"[{BETWEEN}]*[^{BETWEEN}]+"), 0)
    tail = F.regexp_extract("d.text", f"[{BETWEEN}]*\\z", 0)
    kept = F.concat(F.array_join(F.filter(pieces, lambda _, i: ~inside(i)), ""), tail)
    text = F.when(F.col("h.spans").isNull(), F.col("d.text")).otherwise(kept)
    columns = [text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(found.alias("h"), _hit_row(doc_id), "left").select(*columns)
