"""Normalize name variants such as ``Ada Ross``, ``ADA ROSS``, ``Ross, Ada`` and ``A. Ross``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.text import words

# Generational suffixes, which records include inconsistently.
_SUFFIX = r"[ ,]+(?:JR|SR)\.? *\z"


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens, with given names first."""
    # Uppercase first so that all-caps and mixed-case spellings match (ß becomes SS).
    normalized_name = F.regexp_replace(F.upper(name), _SUFFIX, "")
    return words(F.regexp_replace(normalized_name, r"(?s)\A([^,]*),(.*)\z", "$2 $1"))


def surname(tokens: Column) -> Column:
    """Return the last token from ``tokenize_name``, or null if there are none."""
    return F.try_element_at(tokens, F.lit(-1))


def short_name(tokens: Column) -> Column:
    """Return the first initial and surname, which all variants of a name share."""
    return F.concat(F.left(F.get(tokens, 0), F.lit(1)), F.lit(" "), surname(tokens))
