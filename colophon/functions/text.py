"""Tokenization, normalization and phrase matching for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{M}\p{N}]+"


def words(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, marks and numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def folded(text: Column) -> Column:
    """Normalize case and punctuation by joining the lowercase tokens with single spaces."""
    return F.array_join(words(text), " ")


def character_ngrams(text: Column, length: int) -> Column:
    """Extract all character n-grams of the given ``length`` in a single pass over the text."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Return whether the text contains the literal phrase (no wildcards), ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(phrase)))
