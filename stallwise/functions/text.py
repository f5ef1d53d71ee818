"""Tokenize review comments."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_PUNCTUATION = r"\p{Punct}"
# Matches anything except Unicode whitespace and the four ASCII separator control characters.
_WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation marks, adding no space: ``bom,mas`` becomes ``bommas``."""
    return F.regexp_replace(text, _ASCII_PUNCTUATION, "")


def lower_words(text: Column) -> Column:
    """Split text into lowercase words, preserving order, accents, digits and emoji."""
    # Without the collation, lower() uses the JVM locale, and a Turkish locale maps I to ı.
    lowered = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def tokenize_comment(text: Column) -> Column:
    """Strip punctuation and split the text into lowercase words."""
    return lower_words(strip_punctuation(text))


def remove_stopwords(words: Column, stop_words: Collection[str]) -> Column:
    """Drop stop words from an array. Unlike ``array_except``, this preserves duplicates."""
    return F.filter(words, lambda word: ~word.isin(list(stop_words)))
