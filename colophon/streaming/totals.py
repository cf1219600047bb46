"""Streaming aggregates that are updated as records arrive.

Running aggregates are held in Spark's state store, with partial aggregation before the shuffle.
After each micro-batch they are committed atomically to a snapshot table, so readers see the
values from either before or after the batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.functions.rules import Rules
from colophon.functions.timetable import Timetable
from colophon.operators.cleansing import build_books
from colophon.operators.questions import integer_mean
from colophon.sources.snapshots import SnapshotTable
from colophon.streaming.files import run_available_now
from colophon.streaming.repeats import deduplicate_stream

AUTHOR_COUNTS_SCHEMA = "author_id string, book_count bigint, newest_year int"
YEARLY_REPORT_SCHEMA = "publish_year int, book_count bigint, author_count bigint, average_pages int, max_pages int"
EDIT_WINDOWS_SCHEMA = (
    "window_start timestamp_ntz, record_count bigint, late_count bigint"
)

# Compact an aggregate table into a single part once it reaches this many parts.
MAX_PARTS = 16

# An edit is late if its drop lands more than this long after the end of its window.
LATENESS_THRESHOLD = timedelta(hours=12)


def update_author_counts(
    records: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    rules: Rules | None = None,
    max_parts: int = MAX_PARTS,
) -> None:
    """Update each author's book count and latest publication year.

    There are too many authors to rewrite on every batch, so only changed rows are appended.
    """
    counts = (
        build_books(records, rules)
        .groupBy("author_id")
        .agg(
            F.count("*").alias("book_count"), F.max("publish_year").alias("newest_year")
        )
    )
    _write_changed_rows(
        counts, target_dir, AUTHOR_COUNTS_SCHEMA, checkpoint_dir, max_parts
    )


def author_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the output of ``update_author_counts``: one row per author."""
    return _read_latest_counts(SnapshotTable(spark, target_dir, AUTHOR_COUNTS_SCHEMA))


def _write_changed_rows(
    aggregates: DataFrame,
    target_dir: str,
    schema: str,
    checkpoint_dir: str,
    max_parts: int,
) -> None:
    """Process all available input, appending only the rows that each micro-batch changed."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = SnapshotTable(batch_df.sparkSession, target_dir, schema)
        table.append(batch_df)
        if len(table.snapshot.parts) >= max_parts:
            table.replace(_read_latest_counts(table))

    run_available_now(
        aggregates.writeStream.outputMode("update").foreachBatch(write_batch),
        checkpoint_dir,
    )


def highest_figures(parts: DataFrame) -> DataFrame:
    """Return the maximum of each metric, grouped by the first column.

    Metrics never decrease, so the maximum is the latest value and batch replays are idempotent.
    """
    key_column, *metric_columns = parts.columns
    return parts.groupBy(key_column).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def _read_latest_counts(table: SnapshotTable) -> DataFrame:
    return (
        highest_figures(table.read()) if len(table.snapshot.parts) > 1 else table.read()
    )


def update_yearly_report(
    records: DataFrame, target_dir: str, checkpoint_dir: str, rules: Rules | None = None
) -> None:
    """Update each year's book count, exact distinct author count, and mean and maximum pages.

    Streaming aggregations do not support exact distinct counts. Instead, deduplicated
    (year, author) pairs are unioned with the books and counted separately. Each batch then only
    touches the state of its own authors.
    """
    books = build_books(records, rules)
    distinct_year_authors = deduplicate_stream(
        books.select("publish_year", "author_id").dropna(subset="author_id"),
        ["publish_year", "author_id"],
    )
    books_and_authors = books.select("publish_year", "number_of_pages").unionByName(
        distinct_year_authors, allowMissingColumns=True
    )
    report = books_and_authors.groupBy("publish_year").agg(
        F.count_if(F.col("author_id").isNull()).alias("book_count"),
        F.count("author_id").alias("author_count"),
        integer_mean(F.sum("number_of_pages"), F.count("number_of_pages")).alias(
            "average_pages"
        ),
        F.max("number_of_pages").alias("max_pages"),
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        SnapshotTable(batch_df.sparkSession, target_dir, YEARLY_REPORT_SCHEMA).replace(
            batch_df
        )

    run_available_now(
        report.writeStream.outputMode("complete").foreachBatch(write_batch),
        checkpoint_dir,
    )


def yearly_report(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the output of ``update_yearly_report``: one row per year."""
    return SnapshotTable(spark, target_dir, YEARLY_REPORT_SCHEMA).read()


def update_edit_windows(
    records: DataFrame,
    drops: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    schedule: Timetable = Timetable(),
    lateness_threshold: timedelta = LATENESS_THRESHOLD,
    max_parts: int = MAX_PARTS,
) -> None:
    """Update the counts of edited records and late arrivals for each time window.

    A late record updates its window, however old that window is. Records whose drop is missing
    from ``drops`` are counted, but never as late. State holds one row per window, and each batch
    writes only the windows it changed.
    """
    edits = records.dropna(subset="last_modified").select(
        schedule.period_start(F.col("last_modified")).alias("window_start"), "drop_id"
    )
    is_late = F.col("landed_at") > F.col("window_start") + F.lit(
        schedule.interval + lateness_threshold
    )
    window_counts = (
        join_lookup(edits, drops.select("drop_id", "landed_at"), ["drop_id"], "left")
        .groupBy("window_start")
        .agg(
            F.count("*").alias("record_count"), F.count_if(is_late).alias("late_count")
        )
    )
    _write_changed_rows(
        window_counts, target_dir, EDIT_WINDOWS_SCHEMA, checkpoint_dir, max_parts
    )


def edit_windows(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the output of ``update_edit_windows``: one row per window."""
    return _read_latest_counts(SnapshotTable(spark, target_dir, EDIT_WINDOWS_SCHEMA))
