"""The books table, paired with a ledger that ensures each drop is processed only once.

A Parquet table and its ledger cannot be updated atomically, so each change has three steps:

1. Write the new files to a staging folder. A failure here leaves only orphaned files.
2. Record the change in the ledger under the staging folder's name. This is the commit point.
3. Move the files into place. Every job first completes this step for the previous change.

Files are never deleted. Those removed from the table move to ``retired`` in the state folder,
which the table owner can purge at any time. Only one writer is supported at a time. A reader that
lists the table during step 3, or after a failure in that step, sees a partially applied change.
"""

import json
import re
from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.functions.rules import Rules
from colophon.jobs.drop_stores import drop_ids
from colophon.operators.cleansing import build_wide_books
from colophon.schema import BOOKS_SCHEMA
from colophon.sources.books_table import (
    added_columns,
    create_books_table,
    discover_partitions,
    partition_columns,
)
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.storage import Storage

LEDGER_SCHEMA = (
    "drop_id bigint, file_name string, run_at timestamp_ntz, record_count bigint, "
    "book_count bigint, resent_count bigint, verdict string, filled_columns array<string>"
)
LOADED = "loaded"
WITHDRAWN = "withdrawn"

# Part count that triggers compaction of the ledger into a single part.
MAX_LEDGER_PARTS = 8


def open_ledger(spark: SparkSession, state_folder: str) -> SnapshotTable:
    """Open the ledger, which has one row per loaded or held drop, plus one per withdrawal."""
    return SnapshotTable(spark, f"{state_folder}/ledger", LEDGER_SCHEMA, remembered=1)


def filter_records_by_drops(records: DataFrame, drops: DataFrame) -> DataFrame:
    """Filter records to the given drops. The predicate is pushed down to skip all other files."""
    return records.filter(F.col("drop_id").isin(drop_ids(drops)))


class LedgeredTable:
    """A ledger-backed table. Opening it creates it if needed and recovers an interrupted commit."""

    def __init__(
        self, spark: SparkSession, table: str, location: str, state_folder: str
    ) -> None:
        create_books_table(spark, table, location)
        self.spark = spark
        self.name = table
        self.location = location
        self.state_folder = state_folder
        self.storage = Storage(spark, location)
        self.partition_columns = partition_columns(spark, table)
        self.added_columns = added_columns(spark, table)
        self.ledger = open_ledger(spark, state_folder)
        self._move_files()

    @property
    def retired(self) -> str:
        return f"{self.state_folder}/retired"

    @property
    def first_drops(self) -> str:
        return f"{self.state_folder}/first_drops"

    def new_staging(self) -> str:
        """Return a new staging path. Files in its ``books`` folder move to the table on commit."""
        return f"{self.state_folder}/staging/{uuid4().hex}"

    def books_of(
        self, records: DataFrame, rules: Rules | None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Build books from the records using this table's full schema."""
        return build_wide_books(records, self.added_columns, rules, keep)

    def with_filled(self, entries: DataFrame, records: DataFrame) -> DataFrame:
        """Tag ledger entries with the added columns ``records`` populate, for later withdrawal."""
        populated_columns = [
            name for name in self.added_columns.names if name in records.columns
        ]
        return entries.withColumn(
            "filled_columns", F.lit(populated_columns).cast("array<string>")
        )

    def stage_drops(
        self, staging: str, records: DataFrame, rules: Rules | None
    ) -> DataFrame:
        """Write books to staging and return the count per drop, read from the Parquet footers."""
        books = self.books_of(records, rules, keep=["drop_id"])
        books.write.partitionBy("drop_id", *self.partition_columns).parquet(
            f"{staging}/books"
        )
        staged_books = self.spark.read.schema(books.schema).parquet(f"{staging}/books")
        return staged_books.groupBy("drop_id").agg(F.count("*").alias("book_count"))

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read books from ``files``, given as paths relative to the table location."""
        paths = [f"{self.location}/{file}" for file in files]
        schema = StructType([*BOOKS_SCHEMA, *self.added_columns])
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*paths).select(*schema.names)

    def files_at(self, file_uris: DataFrame) -> list[str]:
        """Convert a column of ``file_path`` URIs to distinct paths relative to the table root."""
        root = f"{self.storage.qualified(self.location)}/"
        paths = (unquote(uri) for (uri,) in file_uris.distinct().collect())
        return [self.storage.qualified(path).removeprefix(root) for path in paths]

    def commit(
        self,
        staging: str,
        entries: DataFrame | None = None,
        outgoing: Sequence[str] = (),
        holding_folder: str | None = None,
        **metadata: Any,
    ) -> None:
        """Record ``entries`` in the ledger, retire ``outgoing`` files and publish the staged books.

        Files staged under ``held`` move to ``holding_folder``. ``metadata`` is saved in the ledger.
        """
        plan = {"outgoing": list(outgoing), "holding_folder": holding_folder}
        self.storage.create_text(f"{staging}/plan.json", json.dumps(plan))
        new_rows = self.ledger.read(parts=[])
        if entries is not None:
            new_rows = new_rows.unionByName(entries, allowMissingColumns=True)
        change_id = staging.rpartition("/")[2]
        if len(self.ledger.snapshot.parts) + 1 >= MAX_LEDGER_PARTS:
            self.ledger.replace(
                self.ledger.read().union(new_rows).repartition(1), change_id, **metadata
            )
        else:
            self.ledger.append(new_rows.repartition(1), change_id, **metadata)
        self._move_files()

    def _move_files(self) -> None:
        for change_id in self.ledger.snapshot.changes[-1:]:
            staging = f"{self.state_folder}/staging/{change_id}"
            if not self.storage.exists(f"{staging}/plan.json"):
                continue
            plan = json.loads(self.storage.read_text(f"{staging}/plan.json"))
            moves = {
                source: f"{self.retired}/{change_id}/{file}"
                for file in plan["outgoing"]
                if self.storage.exists(source := f"{self.location}/{file}")
            }
            for file in self.storage.data_files(f"{staging}/books"):
                # Turn the drop_id partition directory into a file name prefix.
                relative_path = re.sub(r"\Adrop_id=([^/]+)/(.*/)?", r"\2drop-\1-", file)
                moves[f"{staging}/books/{file}"] = f"{self.location}/{relative_path}"
            for file in self.storage.data_files(f"{staging}/held"):
                moves[f"{staging}/held/{file}"] = f"{plan['holding_folder']}/{file}"
            self.storage.move_all(moves)
            discover_partitions(self.spark, self.name)
