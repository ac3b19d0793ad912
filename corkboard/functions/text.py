"""Tag parsing, tokenisation and blank string checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def tags(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags, dropping empty ones."""
    trimmed = F.transform(F.split(F.lower(tag_list), ","), lambda tag: F.trim(tag))
    return F.array_distinct(F.array_remove(trimmed, ""))


def extract_words(text: Column) -> Column:
    """Tokenise text into lowercase sequences of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
