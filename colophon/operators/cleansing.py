"""Transform raw dump records into books. All operators are shuffle-free and support streaming."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.functions.dates import parse_year
from colophon.functions.keys import extract_keys, main_author_id
from colophon.functions.rules import PAGE_THRESHOLD, Rules, book_rules, fails, row_rules
from colophon.functions.values import evaluate_once
from colophon.schema import BOOKS_SCHEMA, RAW_RECORD_SCHEMA

# The raw fields that describe a book; the two excluded fields hold author names.
BOOK_FIELDS = [
    name for name in RAW_RECORD_SCHEMA.names if name not in ("name", "personal_name")
]


def passes_all(rules: Iterable[Column]) -> Column:
    """Return a predicate that is true if every rule passes, and false or null otherwise."""
    return reduce(and_, rules, F.lit(True))


def apply_rules(records: DataFrame, rules: Iterable[Column] | None = None) -> DataFrame:
    """Return the records that pass every rule. Defaults to the four row rules."""
    return records.filter(passes_all(row_rules() if rules is None else rules))


def flatten_key_arrays(records: DataFrame) -> DataFrame:
    """Flatten ``authors`` and ``languages`` from arrays of entries to arrays of their keys."""
    return records.withColumns(
        {name: extract_keys(F.col(name)) for name in ("authors", "languages")}
    )


def with_publish_year(records: DataFrame) -> DataFrame:
    """Add ``publish_year``, which is null if no year can be parsed from ``publish_date``."""
    return records.withColumn(
        "publish_year", evaluate_once(parse_year(F.col("publish_date")))
    )


def select_book_fields(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the 14 book fields, with all authors and the date as text."""
    return flatten_key_arrays(records).select(*keep, *BOOK_FIELDS)


def clean_records(
    records: DataFrame, page_threshold: int = PAGE_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the book fields of records that pass the four row rules. The year is not validated."""
    return select_book_fields(apply_rules(records, row_rules(page_threshold)), keep)


def get_accepted_records(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the raw records that pass the book rules, with ``publish_year`` added."""
    rules = book_rules() if rules is None else rules
    return apply_rules(with_publish_year(records), rules.values())


def get_rejected_records(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the raw records that fail any rule, with the failed rule names in ``reasons``."""
    rules = book_rules() if rules is None else rules
    reasons = F.concat_ws(
        ",", *(F.when(fails(rule), name) for name, rule in rules.items())
    )
    rejected = with_publish_year(records).filter(fails(passes_all(rules.values())))
    return rejected.select(*records.columns, reasons.alias("reasons"))


def build_books(
    records: DataFrame, rules: Rules | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one books table row per record that passes the rules, with ``keep`` columns first.

    Only the first author is kept, and the date is reduced to its year. Records are not
    deduplicated. Numbers that overflow their column type become null.
    """
    derived_columns = {
        "languages": extract_keys(F.col("languages")),
        "latest_revision": F.col("latest_revision").try_cast("int"),
        "number_of_pages": F.col("number_of_pages").try_cast("int"),
        "author_id": main_author_id(F.col("authors")),
    }
    return (
        get_accepted_records(records, rules)
        .withColumns(derived_columns)
        .select(*keep, *BOOKS_SCHEMA.names)
    )


def build_wide_books(
    records: DataFrame,
    extra_fields: StructType,
    rules: Rules | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extend ``build_books`` with ``extra_fields``, copied from the records or null if missing."""
    columns = {
        field.name: F.col(field.name) if field.name in records.columns else F.lit(None)
        for field in extra_fields
    }
    typed_columns = {
        name: col.try_cast(extra_fields[name].dataType) for name, col in columns.items()
    }
    books = build_books(
        records.withColumns(typed_columns), rules, [*keep, *extra_fields.names]
    )
    return books.select(*keep, *BOOKS_SCHEMA.names, *extra_fields.names)
