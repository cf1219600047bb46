"""Cleansing rules that determine whether a dump record is a valid book.

Each rule is a boolean column over the raw fields and ``publish_year``. A record passes only if
the rule evaluates to true, so null counts as a failure. Values are not trimmed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, Column]

# Default lower bound on page count (exclusive) and publication year range (inclusive).
PAGE_THRESHOLD = 20
FIRST_YEAR = 1950
LAST_YEAR = 2022

# Largest page count that the books table can store.
MAX_PAGES = 2**31 - 1

RULE_NAMES = ("title", "authors", "publish_date", "pages", "year")


def has_title() -> Column:
    """Check that the title is neither null nor empty."""
    return F.col("title") != ""


def has_authors() -> Column:
    """Check that the authors array is not null. An empty array passes."""
    return F.col("authors").isNotNull()


def has_publish_date() -> Column:
    """Check that the publication date is neither null nor empty. It need not be parseable."""
    return F.col("publish_date") != ""


def has_pages_above(threshold: int = PAGE_THRESHOLD) -> Column:
    """Check that the page count exceeds ``threshold``."""
    return F.col("number_of_pages") > threshold


def has_storable_pages_above(threshold: int = PAGE_THRESHOLD) -> Column:
    """Check that the page count exceeds ``threshold`` and is at most ``MAX_PAGES``."""
    return has_pages_above(threshold) & (F.col("number_of_pages") <= MAX_PAGES)


def published_between(
    first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> Column:
    """Check that the publication year is non-null and within the inclusive range."""
    return F.col("publish_year").between(first_year, last_year)


def row_rules(page_threshold: int = PAGE_THRESHOLD) -> list[Column]:
    """Return the four rules that depend only on raw fields."""
    return [
        has_title(),
        has_authors(),
        has_publish_date(),
        has_pages_above(page_threshold),
    ]


def book_rules(
    rule_names: Sequence[str] = RULE_NAMES,
    page_threshold: int = PAGE_THRESHOLD,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> dict[str, Column]:
    """Return the named rules in the given order. Extend the result to add custom rules."""
    rules = {
        "title": has_title(),
        "authors": has_authors(),
        "publish_date": has_publish_date(),
        "pages": has_storable_pages_above(page_threshold),
        "year": published_between(first_year, last_year),
    }
    unknown_names = [name for name in rule_names if name not in rules]
    if unknown_names:
        raise ValueError(f"unknown rules {unknown_names}; choose from {list(rules)}")
    return {name: rules[name] for name in rule_names}


def fails(rule: Column) -> Column:
    """Return whether a record fails the rule. The result is never null."""
    return ~F.coalesce(rule, F.lit(False))
