"""Summary tables that are updated incrementally from each new dump, without rescanning old data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.rules import Rules
from colophon.operators.authors import compute_author_totals
from colophon.operators.cleansing import build_books
from colophon.sources.snapshots import SnapshotTable

AUTHOR_SUMMARY_SCHEMA = "author_id string, book_count bigint, added_count bigint, first_year int, last_year int"


def create_author_summary(books: DataFrame, folder: str) -> None:
    """Summarise the books per author, unless the folder already holds a summary."""
    table = SnapshotTable(books.sparkSession, folder, AUTHOR_SUMMARY_SCHEMA)
    if not table.snapshot.parts:
        table.replace(
            compute_author_totals(books).withColumn(
                "added_count", F.lit(0).cast("long")
            )
        )


def refresh_author_summary(
    records: DataFrame, folder: str, dump_name: str, rules: Rules | None = None
) -> None:
    """Merge a dump's books into the summary. ``added_count`` holds each author's new book count.

    ``dump_name`` is recorded in the same commit, so retries are idempotent.
    """
    table = SnapshotTable(records.sparkSession, folder, AUTHOR_SUMMARY_SCHEMA)
    if dump_name in table.snapshot.changes:
        return
    existing_totals = table.read().withColumn("added_count", F.lit(0).cast("long"))
    new_totals = compute_author_totals(build_books(records, rules))
    merged = (
        existing_totals.unionByName(
            new_totals.withColumn("added_count", F.col("book_count"))
        )
        .groupBy("author_id")
        .agg(
            F.sum("book_count").alias("book_count"),
            F.sum("added_count").alias("added_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
    table.replace(merged, change=dump_name)


def author_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of the author summary."""
    return SnapshotTable(spark, folder, AUTHOR_SUMMARY_SCHEMA).read()
