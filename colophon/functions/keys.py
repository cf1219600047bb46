"""Column expressions for author and language keys, such as ``/authors/A7``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTHOR_PREFIX = "/authors/"


def extract_keys(entries: Column) -> Column:
    """Extract ``key`` from each array element, preserving order, duplicates and nulls."""
    return entries.getField("key")


def first_author(keys: Column) -> Column:
    """Return the first (main) author's key, or null for an empty array."""
    return F.get(keys, 0)


def strip_key_prefix(key: Column, prefix: str = AUTHOR_PREFIX) -> Column:
    """Remove every occurrence of ``prefix`` from the key, since dumps sometimes repeat it."""
    return F.replace(key, F.lit(prefix), F.lit(""))


def main_author_id(authors: Column) -> Column:
    """Return the ID of the first author in ``authors``."""
    return strip_key_prefix(first_author(extract_keys(authors)))


def credited_author_ids(authors: Column) -> Column:
    """Return the distinct author IDs in ``authors``, excluding nulls and empty strings."""
    author_ids = F.transform(extract_keys(authors), lambda key: strip_key_prefix(key))
    return F.array_distinct(F.filter(author_ids, lambda author_id: author_id != ""))
