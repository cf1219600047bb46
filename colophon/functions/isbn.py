"""Validate and normalize raw ISBNs, which may contain hyphens, notes or bad check digits."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISBN-10 and ISBN-13 formats and checksum weights, from ISO 2108.
_ISBN_10_PATTERN = r"\A[0-9]{9}[0-9xX]\z"
_ISBN_13_PATTERN = r"\A97[89][0-9]{10}\z"
_WEIGHTS_10 = (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
_WEIGHTS_13 = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)
_BOOK_PREFIX = "978"


def compact_isbn(typed: Column) -> Column:
    """Remove hyphens and spaces from a raw ISBN."""
    return F.replace(F.replace(typed, F.lit("-")), F.lit(" "))


def _weighted_sum(compact: Column, weights: Sequence[int]) -> Column:
    """Return the weighted sum of the leading digits. X, the only valid letter, counts as 10."""
    digits = (
        F.least(F.ascii(F.substring(compact, position, 1)) - ord("0"), F.lit(10))
        for position in range(1, len(weights) + 1)
    )
    return reduce(add, (digit * weight for digit, weight in zip(digits, weights)))


def _validation_error(
    compact: Column, regex: str, weights: Sequence[int], modulus: int
) -> Column:
    return (
        F.when(compact.isNull() | (compact == ""), "empty")
        .when(~compact.rlike(regex), "malformed")
        .when(_weighted_sum(compact, weights) % modulus != 0, "check_digit")
    )


def isbn_10_error(compact: Column) -> Column:
    """Return ``empty``, ``malformed`` or ``check_digit``, or null for a valid ISBN-10."""
    return _validation_error(compact, _ISBN_10_PATTERN, _WEIGHTS_10, 11)


def isbn_13_error(compact: Column) -> Column:
    """Return ``empty``, ``malformed`` or ``check_digit``, or null for a valid ISBN-13."""
    return _validation_error(compact, _ISBN_13_PATTERN, _WEIGHTS_13, 10)


def to_isbn_13(compact: Column) -> Column:
    """Normalize a valid ISBN-10 or ISBN-13 to ISBN-13. Return null for invalid input."""
    prefix_sum = sum(
        int(digit) * weight for digit, weight in zip(_BOOK_PREFIX, _WEIGHTS_13)
    )
    check_digit = F.pmod(
        -(_weighted_sum(compact, _WEIGHTS_13[3:12]) + prefix_sum), F.lit(10)
    )
    isbn_13 = F.concat(
        F.lit(_BOOK_PREFIX), F.substring(compact, 1, 9), check_digit.cast("string")
    )
    return F.when(isbn_13_error(compact).isNull(), compact).when(
        isbn_10_error(compact).isNull(), isbn_13
    )


def extract_valid_isbns(*isbn_arrays: Column) -> Column:
    """Return the distinct valid ISBNs across all input arrays, normalized to ISBN-13."""
    raw_isbns = F.flatten(F.array_compact(F.array(*isbn_arrays)))
    normalized_isbns = F.transform(F.transform(raw_isbns, compact_isbn), to_isbn_13)
    return F.array_distinct(F.array_compact(normalized_isbns))
