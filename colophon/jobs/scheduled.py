"""Scheduled incremental load that writes each listed drop to the books table exactly once.

Any scheduler can call ``load_due_drops``; the ``Schedule`` only assigns each drop to a run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.functions.rules import Rules
from colophon.functions.timetable import Timetable, utc_literal
from colophon.jobs.ledgered_table import (
    LOADED,
    LedgeredTable,
    open_ledger,
    filter_records_by_drops,
)
from colophon.sources.workspace import ensure_checkpointed


def load_due_drops(
    records: DataFrame,
    drops: DataFrame,
    table: str,
    location: str,
    state_folder: str,
    run_time: datetime | None = None,
    schedule: Timetable = Timetable(),
    rules: Rules | None = None,
) -> None:
    """Load the unprocessed drops that are scheduled at or before ``run_time``.

    If ``run_time`` is omitted, all listed drops are due. Missed runs are caught up in a single
    pass. Records from drops that are not listed in ``drops`` are never loaded.
    """
    due_drops = drops.select(
        "drop_id", "file_name", schedule.next_run(F.col("landed_at")).alias("run_at")
    )
    if run_time is not None:
        due_drops = due_drops.filter(F.col("run_at") <= utc_literal(run_time))
    load_drops(
        LedgeredTable(records.sparkSession, table, location, state_folder),
        records,
        due_drops,
        rules,
    )


def load_drops(
    table: LedgeredTable,
    records: DataFrame,
    drops: DataFrame,
    rules: Rules | None = None,
) -> None:
    """Append books from the ``drops`` not yet in the ledger, and record those drops as loaded."""
    new_drops = ensure_checkpointed(
        drops.join(table.ledger.read(), "drop_id", "left_anti")
    )
    if new_drops.isEmpty():
        return
    new_records = filter_records_by_drops(records, new_drops)
    staging = table.new_staging()
    book_counts = table.stage_drops(staging, new_records, rules)
    record_counts = new_records.groupBy("drop_id").agg(
        F.count("*").alias("record_count")
    )
    entries = new_drops.join(record_counts, "drop_id", "left").join(
        book_counts, "drop_id", "left"
    )
    entries = entries.fillna(0).withColumn("verdict", F.lit(LOADED))
    table.commit(staging, table.with_filled(entries, records))


def read_loaded_drops(spark: SparkSession, state_folder: str) -> DataFrame:
    """Return the ledger entry for each loaded drop."""
    return open_ledger(spark, state_folder).read().filter(F.col("verdict") == LOADED)


def build_run_report(spark: SparkSession, state_folder: str) -> DataFrame:
    """Aggregate the ledger into counts per run, with a running total of books loaded."""
    runs = (
        read_loaded_drops(spark, state_folder)
        .groupBy("run_at")
        .agg(
            F.count("*").alias("drop_count"),
            F.sum("record_count").alias("record_count"),
            F.sum("book_count").alias("book_count"),
        )
    )
    return runs.withColumn(
        "table_rows", F.sum("book_count").over(Window.orderBy("run_at"))
    )
