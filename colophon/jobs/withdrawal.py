"""Roll back faulty drops by deleting their books from a table that has no primary key.

Duplicate rows are interchangeable, so the drops' books are rebuilt and the same number of copies
of each is deleted from the table. Only files with deleted rows are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup, bloom_prefilter
from colophon.functions.rules import Rules
from colophon.functions.values import row_digest
from colophon.jobs.ledgered_table import (
    LOADED,
    WITHDRAWN,
    LedgeredTable,
    filter_records_by_drops,
)
from colophon.schema import BOOKS_SCHEMA
from colophon.sources.workspace import ScratchSpace, ensure_checkpointed


def withdraw_drops(
    table: LedgeredTable,
    records: DataFrame,
    drop_ids: Sequence[int],
    rules: Rules | None = None,
) -> None:
    """Delete the books that these drops added, and mark the drops as withdrawn in the ledger.

    Drops that were never loaded or are already withdrawn are skipped, and a withdrawn drop is not
    loaded again. ``records`` and ``rules`` must match the original load, with the limits of the
    last backfill. Raises ``ValueError`` if the rebuilt books do not match the ledger and the table.
    """
    requested = table.ledger.read().filter(F.col("drop_id").isin(list(drop_ids)))
    loaded, withdrawn = (
        requested.filter(F.col("verdict") == verdict) for verdict in (LOADED, WITHDRAWN)
    )
    entries = ensure_checkpointed(
        loaded.join(withdrawn.select("drop_id"), "drop_id", "left_anti")
    )
    if entries.isEmpty():
        return
    staging = table.new_staging()
    expected_count = entries.agg(F.sum("book_count")).first()[0]
    with ScratchSpace(table.spark, "withdrawn") as scratch:
        books = scratch.table(_reconstruct_loaded_books(table, records, entries, rules))
        deletes = scratch.table(_allocate_deletes_to_files(table, books))
        # Ledger counts date from the original load, so they are stale after a backfill.
        expected_count = (
            books.count() if "limits" in table.ledger.snapshot.notes else expected_count
        )
        if (
            not expected_count
            == books.count()
            == (deletes.agg(F.sum("taken")).first()[0] or 0)
        ):
            raise ValueError(
                f"these records and rules do not give the {expected_count} books that were loaded"
            )
        if files := table.files_at(deletes.select("file")):
            remaining_books = table.read_files(files).exceptAll(books)
            remaining_books.write.partitionBy(table.partition_columns).parquet(
                f"{staging}/books"
            )
    table.commit(
        staging, entries.withColumn("verdict", F.lit(WITHDRAWN)), outgoing=files
    )


def _reconstruct_loaded_books(
    table: LedgeredTable, records: DataFrame, entries: DataFrame, rules: Rules | None
) -> DataFrame:
    """Rebuild the drops' books. Columns added to the table after a drop was loaded are null."""
    books = table.books_of(
        filter_records_by_drops(records, entries), rules, keep=["drop_id"]
    )
    added_columns = table.added_columns.names
    if added_columns:
        books = join_lookup(
            books, entries.select("drop_id", "filled_columns"), ["drop_id"]
        )
    masked_columns = (
        F.when(F.array_contains("filled_columns", c), F.col(c)).alias(c)
        for c in added_columns
    )
    return books.select(*BOOKS_SCHEMA.names, *masked_columns)


def _allocate_deletes_to_files(table: LedgeredTable, books: DataFrame) -> DataFrame:
    """Return the number of copies of each book to delete (``taken``) from each ``file``.

    Files with the most matching rows are chosen first, to avoid rewriting files that only contain
    an incidental duplicate.
    """
    digest = row_digest(books.columns).alias("digest")
    target_counts = books.groupBy(digest).agg(F.count("*").alias("wanted"))
    # Prefilter with a Bloom filter so that digests are only computed for candidate rows.
    rows_with_metadata = table.spark.table(table.name).select("*", "_metadata")
    candidates = bloom_prefilter(
        rows_with_metadata, books, ["title", "author_id", "number_of_pages"]
    )
    digests = candidates.select(digest, F.col("_metadata.file_path").alias("file"))
    match_counts = ensure_checkpointed(
        join_lookup(digests, target_counts, ["digest"])
        .groupBy("digest", "wanted", "file")
        .count()
    )
    file_totals = match_counts.groupBy("file").agg(F.sum("count").alias("total"))
    running_count = F.sum("count").over(
        Window.partitionBy("digest").orderBy(F.desc("total"), "file")
    )
    delete_count = F.least("count", F.col("wanted") - running_count + F.col("count"))
    return (
        join_lookup(match_counts, file_totals, ["file"])
        .select("file", delete_count.alias("taken"))
        .filter("taken > 0")
    )
