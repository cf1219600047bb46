"""Backfill a table for a new page threshold or year range without a full reload."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.rules import (
    FIRST_YEAR,
    LAST_YEAR,
    PAGE_THRESHOLD,
    Rules,
    book_rules,
    fails,
)
from colophon.jobs.drop_stores import drop_ids
from colophon.jobs.ledgered_table import LOADED, LedgeredTable
from colophon.operators.cleansing import passes_all


@dataclass(frozen=True)
class Limits:
    """The lower bound on page count (exclusive) and year range (inclusive) for a valid book."""

    page_threshold: int = PAGE_THRESHOLD
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR

    def rules(self) -> Rules:
        return book_rules(**asdict(self))


def backfill_table(
    table: LedgeredTable,
    records: DataFrame,
    old: Limits,
    new: Limits,
    quarantine_folder: str,
) -> None:
    """Add books that pass only the new thresholds, and quarantine stored rows that fail them.

    ``records`` are the records loaded under the ``old`` thresholds. Drops marked as held or
    withdrawn in the ledger are excluded. Stored rows are validated on page count and year only,
    and nulls fail. Rejected rows move to ``quarantine_folder`` unchanged, and only the files that
    contain them are rewritten.

    The same commit records the new thresholds in the ledger, so the backfill is idempotent and
    safe to retry. Raises ``ValueError`` if the recorded thresholds match neither old nor new.
    """
    current = Limits(**table.ledger.snapshot.notes.get("limits", asdict(old)))
    if current == new:
        return
    if current != old:
        raise ValueError(f"the table stands at {current}, not at {old}")

    rules, staging = new.rules(), table.new_staging()
    if excluded_drop_ids := drop_ids(
        table.ledger.read().filter(F.col("verdict") != LOADED)
    ):
        records = records.filter(~F.col("drop_id").isin(excluded_drop_ids))
    books = table.books_of(
        records, {**rules, "is_new": fails(passes_all(old.rules().values()))}
    )

    is_rejected = fails(rules["pages"] & rules["year"])
    rejected_books = table.spark.table(table.name).filter(is_rejected)
    if files := table.files_at(rejected_books.select("_metadata.file_path")):
        books_to_rewrite = table.read_files(files)
        books_to_rewrite.filter(is_rejected).write.parquet(f"{staging}/held")
        books = books.unionByName(books_to_rewrite.filter(~is_rejected))
    books.write.partitionBy(table.partition_columns).parquet(f"{staging}/books")
    table.commit(
        staging, outgoing=files, holding_folder=quarantine_folder, limits=asdict(new)
    )
