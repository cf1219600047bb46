"""Compaction and cleanup for a long-lived table that is loaded twice a day, and for its stores.

Maintenance never deletes files. Obsolete files are moved to a ``retired`` folder, which is safe to
empty at any time, and every maintenance run reports that folder's disk usage.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.jobs.drop_stores import STORES
from colophon.jobs.ledgered_table import LedgeredTable
from colophon.jobs.summaries import AUTHOR_SUMMARY_SCHEMA
from colophon.schema import RECORDS_SCHEMA
from colophon.sources.small_files import (
    SMALL_FILE_BYTES,
    TARGET_FILE_BYTES,
    select_files_to_compact,
)
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.storage import Storage, StorageUsage
from colophon.streaming.totals import (
    AUTHOR_COUNTS_SCHEMA,
    EDIT_WINDOWS_SCHEMA,
    YEARLY_REPORT_SCHEMA,
    highest_figures,
)


class Retired(NamedTuple):
    """Files and bytes retired by one maintenance run, and the total disk usage of ``retired``."""

    superseded_files: int
    superseded_bytes: int
    files_on_disk: int
    bytes_on_disk: int

    @classmethod
    def between(cls, before: StorageUsage, after: StorageUsage) -> "Retired":
        return cls(after.files - before.files, after.bytes - before.bytes, *after)

    def __str__(self) -> str:
        return (
            "retired {} files of {} bytes; {} files of {} bytes await removal".format(
                *self
            )
        )


class StoreKind(NamedTuple):
    """A store's schema, merge function and number of leading parts excluded from compaction."""

    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    spared_parts: int = 0


STORE_KINDS = {
    name: StoreKind(store.schema, store.merge) for name, store in STORES.items()
} | {
    "author_counts": StoreKind(AUTHOR_COUNTS_SCHEMA, highest_figures),
    "edit_windows": StoreKind(EDIT_WINDOWS_SCHEMA, highest_figures),
    "yearly_report": StoreKind(YEARLY_REPORT_SCHEMA),
    "author_summary": StoreKind(AUTHOR_SUMMARY_SCHEMA),
    "current_records": StoreKind(RECORDS_SCHEMA, spared_parts=1),
}


def maintain_table(
    table: LedgeredTable,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Retired:
    """Compact small data files, compact the ledger into one file and retire superseded files.

    All rows are preserved, including duplicates. Large files are not read. Orphaned files from
    interrupted runs are also retired. If maintenance is interrupted at any point, the next job
    that opens the table recovers it.
    """
    ledger = table.ledger
    storage = table.storage
    size_limits = (small_file_bytes, target_file_bytes)
    usage_before = storage.usage(table.retired)
    _compact_small_files(table, *size_limits)
    if len(ledger.snapshot.parts) > 1:
        ledger.replace(ledger.read().repartition(1))
    ledger.retire_superseded(f"{table.retired}/ledger")
    maintain_store(
        table.spark, table.first_drops, "first_drops", table.retired, *size_limits
    )
    # The last commit has completed, so any remaining staging folders are orphaned.
    staging = f"{table.state_folder}/staging"
    orphaned_paths = [f"{staging}/{name}" for name in storage.visible_names(staging)]
    orphaned_paths += storage.unfinished(table.location)
    storage.move_all(
        {path: f"{table.retired}/staging/{uuid4().hex}" for path in orphaned_paths}
    )
    return Retired.between(usage_before, storage.usage(table.retired))


def maintain_store(
    spark: SparkSession,
    folder: str,
    kind: str,
    retired_folder: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> Retired:
    """Compact a store's small parts and move superseded and orphaned files to ``retired_folder``.

    ``kind`` is a key of ``STORE_KINDS``; a store of another kind raises ``ValueError``. The store's
    contents and its record of processed drops or batches are unchanged, even if interrupted.
    """
    schema, merge, excluded_parts = STORE_KINDS[kind]
    table = SnapshotTable(spark, folder, schema)
    storage = Storage(spark, retired_folder)
    for part in table.snapshot.parts[:1]:
        columns = set(spark.read.parquet(f"{folder}/parts/{part}").columns)
        if (
            columns != set(table.read([]).columns)
            or table.snapshot.notes.get("kind", kind) != kind
        ):
            raise ValueError(f"{folder} is not a store of the kind {kind}")
    usage_before = storage.usage(retired_folder)
    table.fold_small_parts(
        merge, small_file_bytes, target_file_bytes, spared_parts=excluded_parts
    )
    table.retire_superseded(retired_folder)
    return Retired.between(usage_before, storage.usage(retired_folder))


def maintain_stores(
    spark: SparkSession,
    folder: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, Retired]:
    """Run ``maintain_store`` on the four stores written by ``update_stores``.

    Obsolete files are moved to a ``retired`` folder alongside the stores.
    """
    size_limits = (small_file_bytes, target_file_bytes)
    return {
        name: maintain_store(
            spark, f"{folder}/{name}", name, f"{folder}/retired/{name}", *size_limits
        )
        for name in STORES
    }


def _compact_small_files(
    table: LedgeredTable, small_file_bytes: int, target_file_bytes: int
) -> None:
    file_sizes = table.storage.data_files(table.location)
    partitions = defaultdict(dict)
    for file, size in file_sizes.items():
        if size < small_file_bytes:
            partitions[file.rpartition("/")[0]][file] = size
    small_files = [
        file for sizes in partitions.values() for file in select_files_to_compact(sizes)
    ]
    if not small_files:
        return
    books = table.read_files(small_files)
    staging = table.new_staging()
    file_count = math.ceil(
        sum(file_sizes[file] for file in small_files) / target_file_bytes
    )
    if table.partition_columns:
        # Range partitioning co-locates a partition's rows but lets a large one span several files.
        books = books.repartitionByRange(
            file_count, *table.partition_columns, F.hash("title")
        )
    else:
        books = books.coalesce(file_count)
    books.write.partitionBy(table.partition_columns).parquet(f"{staging}/books")
    table.commit(staging, outgoing=small_files)
