"""Words and token files shared by the corpus operators."""

from __future__ import annotations

import os
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes, empty for NULL.

    Python's ``bytes.split()`` and ``bytes.lower()`` know ASCII white space
    and A-Z only, which is how the operators define words and case.
    """
    return F.coalesce(text, F.lit("")).cast("binary")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder`` (default: TOKENIZER_DIR).

    Read where the job starts and shipped to the tasks, so workers need no
    copy of the folder.  These files are a few megabytes.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def with_row_key(docs: DataFrame, doc_id: str, text: str, *more: Column) -> DataFrame:
    """``doc_id`` and ``content`` (64-bit hash of the text), which together
    identify a document even where ids are NULL or repeated."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("content"), *more)


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the key of ``with_row_key``; NULL ids match."""
    return (left["content"] == right["content"]) & left["doc_id"].eqNullSafe(right["doc_id"])


_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_WORD_STARTS = re.compile(r"(?<=\S)(?= )")


def stretches(text: str) -> list[str]:
    """Cuts a text before each space that follows a character other than
    white space.  No tokenizer used here joins symbols across such a place,
    so stretches can be tokenized alone, and their results remembered."""
    if _BLANK_BEFORE_SPACE.search(text):
        return _WORD_STARTS.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]
