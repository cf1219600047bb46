"""Load books from a dump into the books table, or query them directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.functions.rules import Rules
from colophon.operators.cleansing import build_books, build_wide_books
from colophon.operators.questions import (
    DEFAULT_PHRASE,
    QUESTION_COLUMNS,
    QUESTIONS,
    answer_questions,
    validate_question_numbers,
)
from colophon.operators.repeats import find_missing_books
from colophon.schema import RAW_RECORD_SCHEMA
from colophon.sources.books_table import added_columns, append_books, create_books_table
from colophon.sources.dump import read_dump
from colophon.sources.workspace import materialize_work_table


def load_records(
    records: DataFrame, table: str, location: str, rules: Rules | None = None
) -> None:
    """Append the valid books in ``records`` to the table, creating it if needed.

    Existing rows are not modified and nothing is deduplicated, so a rerun appends duplicates.
    Columns added to the table are populated from record fields with the same names.
    """
    create_books_table(records.sparkSession, table, location)
    added_schema = added_columns(records.sparkSession, table)
    append_books(
        build_wide_books(records, added_schema, rules), table, added_schema.names
    )


def read_dump_for_table(
    spark: SparkSession, path: str, table: str, location: str
) -> DataFrame:
    """Read dump files using the raw record schema extended with the table's added columns."""
    create_books_table(spark, table, location)
    extra_fields = [
        field
        for field in added_columns(spark, table)
        if field.name not in RAW_RECORD_SCHEMA.names
    ]
    return read_dump(spark, path, StructType([*RAW_RECORD_SCHEMA, *extra_fields]))


def load_dump(
    spark: SparkSession,
    path: str,
    table: str,
    location: str,
    rules: Rules | None = None,
) -> None:
    """Run ``load_records`` on the dump files at ``path`` in a single pass with no shuffle."""
    load_records(
        read_dump_for_table(spark, path, table, location), table, location, rules
    )


def merge_records(
    records: DataFrame, table: str, location: str, rules: Rules | None = None
) -> DataFrame:
    """Append and return the distinct books that are not already in the table.

    Reruns and resent drops add no rows. Added columns are excluded from the comparison.
    """
    spark = records.sparkSession
    create_books_table(spark, table, location)
    added_schema = added_columns(spark, table)
    missing = find_missing_books(
        build_wide_books(records, added_schema, rules), spark.table(table)
    )
    # Materialize before appending, since re-evaluating afterwards would find no missing books.
    new_books = materialize_work_table(missing, "new-books")
    if not new_books.isEmpty():
        append_books(new_books, table, added_schema.names)
    return new_books


def answer_from_dump(
    spark: SparkSession,
    path: str,
    question_numbers: Sequence[int] = QUESTIONS,
    phrase: str = DEFAULT_PHRASE,
    keep_ties: bool = True,
    rules: Rules | None = None,
) -> DataFrame:
    """Answer the selected questions from dump files, parsing the files only once."""
    validate_question_numbers(question_numbers)
    books = build_books(read_dump(spark, path), rules).select(*QUESTION_COLUMNS)
    return answer_questions(
        materialize_work_table(books, "books"), question_numbers, phrase, keep_ties
    )


def answer_from_table(
    spark: SparkSession,
    table: str,
    question_numbers: Sequence[int] = QUESTIONS,
    phrase: str = DEFAULT_PHRASE,
    keep_ties: bool = True,
) -> DataFrame:
    """Answer the selected questions from the books table. Each reads only the columns it needs."""
    validate_question_numbers(question_numbers)
    return answer_questions(spark.table(table), question_numbers, phrase, keep_ties)
