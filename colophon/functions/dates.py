"""Parse years from the free-text publication dates in dumps."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their number of days in a non-leap year.
MONTH_DAYS = {
    "january": 31,
    "february": 28,
    "march": 31,
    "april": 30,
    "may": 31,
    "june": 30,
    "july": 31,
    "august": 31,
    "september": 30,
    "october": 31,
    "november": 30,
    "december": 31,
}

# The date formats that the catalogue declares, as Spark datetime patterns.
DECLARED_FORMATS = ("MMMM dd, yyyy", "yyyy", "MMMM yyyy", "MMMM d, yyyy")

# Common date formats that ``parse_year`` does not support, or supports only partially.
ADDITIONAL_FORMATS = (
    "yyyy-MM-dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "d MMMM yyyy",
    "MMMM d yyyy",
    "yyyyMMdd",
    "'c'yyyy",
    "'['yyyy']'",
)

_DAY_PATTERNS = {
    28: "0?[1-9]|1[0-9]|2[0-8]",
    30: "0?[1-9]|[12][0-9]|30",
    31: "0?[1-9]|[12][0-9]|3[01]",
}
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)

_FORMAT_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.", re.DOTALL)
_TOKEN_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MMMM": "[a-z]+",
    "MMM": "[a-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "''": "'",
    "[": "(?:",
    "]": ")?",
}


def _build_leading_year_pattern() -> str:
    """Build one regex for all accepted dates. It checks month lengths and leap years too."""
    prefixes = [
        f"{month[:3]}(?:{month[3:]})? +(?:(?:{_DAY_PATTERNS[days]}), +)?"
        for month, days in MONTH_DAYS.items()
    ]
    prefixes.append(f"feb(?:ruary)? +29, +(?={_LEAP_YEAR_PATTERN})")
    return rf"(?i)^ *(?:{'|'.join(prefixes)})??([0-9]{{4}})(?![0-9])"


_LEADING_YEAR_PATTERN = _build_leading_year_pattern()


def parse_year(text: Column) -> Column:
    """Parse the year from text starting like ``1995``, ``March 1995`` or ``March 5, 1995``.

    Month names are English, full or three-letter, and case-insensitive. Leading and repeated spaces
    are allowed, and text after the year is ignored unless it starts with a digit. The day must be
    valid for its month. Any other input returns null and never raises an error. The result does
    not depend on the session's time parser policy.
    """
    return F.nullif(F.regexp_extract(text, _LEADING_YEAR_PATTERN, 1), F.lit("")).cast(
        "int"
    )


def _format_to_regex(date_format: str) -> str:
    """Convert ``date_format`` to a regex that matches its layout without validating the date."""
    parts = []
    for token in _FORMAT_TOKEN.finditer(date_format):
        if token[0] in _TOKEN_PATTERNS:
            parts.append(_TOKEN_PATTERNS[token[0]])
        elif token[1]:
            parts.append(".+?")
        else:
            parts.append(re.escape(token[0].strip("'")))
    return rf"(?i)\A{''.join(parts)}\z"


def _parse_year_with_format(text: Column, date_format: str) -> Column:
    # The regex pre-check rejects signs and padding, and avoids most parse failures,
    # each of which incurs the cost of an exception.
    return F.when(
        text.rlike(_format_to_regex(date_format)),
        F.year(F.try_to_date(text, date_format)),
    )


def year_from_formats(
    text: Column, formats: Sequence[str] = DECLARED_FORMATS
) -> Column:
    """Parse the year using the first of ``formats`` that matches the whole text, or return null.

    Formats are Spark datetime patterns. Matching is case-insensitive, and the date must be valid.
    """
    return first_matching_format(text, formats).getField("publish_year")


def first_matching_format(
    text: Column, formats: Sequence[str] = DECLARED_FORMATS
) -> Column:
    """Return a struct of one-based ``format_number`` and ``publish_year``, or null if no match."""
    if not formats:
        raise ValueError("at least one date format is needed")
    candidates = []
    for format_number, date_format in enumerate(formats, start=1):
        year = _parse_year_with_format(text, date_format)
        candidate = F.struct(
            F.lit(format_number).alias("format_number"), year.alias("publish_year")
        )
        candidates.append(F.when(year.isNotNull(), candidate))
    return F.coalesce(*candidates)


def extract_max_year(text: Column) -> Column:
    """Extract the largest four-digit number anywhere in text such as ``©1987, 1995``, or null."""
    years = F.regexp_extract_all(text, F.lit("(?<![0-9])[0-9]{4}(?![0-9])"), 0)
    return F.array_max(years).cast("int")


def date_shape(text: Column) -> Column:
    """Mask each digit as ``9`` and each word as ``a``, for example ``99 a 9999``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]", "9")


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return F.try_subtract(year, F.pmod(year, F.lit(10)))
