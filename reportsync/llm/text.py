"""Word tokenization shared by all operators. A word is a run of any characters other than ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null. Splitting on one literal character avoids the regex engine."""
    return F.array_remove(
        F.split(F.regexp_replace(or_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")
