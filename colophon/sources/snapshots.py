"""A Parquet table with atomic, snapshot-based commits."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.sources.small_files import (
    SMALL_FILE_BYTES,
    TARGET_FILE_BYTES,
    select_files_to_compact,
)
from colophon.sources.storage import Storage


@dataclass(frozen=True)
class Snapshot:
    """A table version: its part directories, committed change IDs and job metadata."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A versioned table for results that jobs update: summaries, current records and ledgers.

    Each write goes to a new subdirectory and is committed only once a snapshot file lists it.
    Readers never see a partial write, a job can read the table while writing the next version, and
    an interrupted write leaves the table unchanged. A write can carry a change ID so that a retry
    can detect it was already committed; ``remembered`` limits how many IDs are retained (all by
    default). Files are never deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        remembered: int | None = None,
    ) -> None:
        self._remembered = slice(-remembered if remembered else None, None)
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._storage = Storage(spark, folder)
        self.snapshot = self._latest_snapshot()

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given parts. A new table is empty."""
        parts = self.snapshot.parts if parts is None else parts
        if not parts:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self._spark.createDataFrame([], self._schema).limit(0)
        part_dirs = [f"{self._folder}/parts/{part}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*part_dirs)

    def append(self, rows: DataFrame, change: str | None = None, **notes: Any) -> None:
        """Append rows and update the ``notes`` metadata in a single commit."""
        self._commit([*self.snapshot.parts, self._write_part(rows)], change, **notes)

    def replace(self, rows: DataFrame, change: str | None = None, **notes: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        self._commit([self._write_part(rows)], change, **notes)

    def fold_small_parts(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        small_file_bytes: int = SMALL_FILE_BYTES,
        target_file_bytes: int = TARGET_FILE_BYTES,
        min_parts: int = 1,
        spared_parts: int = 0,
    ) -> None:
        """Compact parts with small files into one part, applying ``merge_fn`` to their rows.

        At least ``min_parts`` must qualify, and the first ``spared_parts`` are always excluded.
        Only the parts being compacted are read.
        """
        file_sizes = {}
        for part in self.snapshot.parts[spared_parts:]:
            part_files = self._storage.data_files(f"{self._folder}/parts/{part}")
            if sum(part_files.values()) < small_file_bytes * len(part_files):
                file_sizes |= {(part, name): size for name, size in part_files.items()}
        small_parts = sorted({part for part, _ in select_files_to_compact(file_sizes)})
        input_sizes = [
            size for (part, _), size in file_sizes.items() if part in small_parts
        ]
        target_file_count = max(math.ceil(sum(input_sizes) / target_file_bytes), 1)
        if len(small_parts) >= min_parts and len(input_sizes) > target_file_count:
            compacted_part = self._write_part(
                merge_fn(self.read(small_parts)).coalesce(target_file_count)
            )
            self._commit(
                [
                    *(part for part in self.snapshot.parts if part not in small_parts),
                    compacted_part,
                ]
            )

    def superseded_folders(self) -> list[str]:
        """List unreferenced part directories. Delete them only while no job is running."""
        parts = self._storage.visible_names(f"{self._folder}/parts")
        return [
            f"{self._folder}/parts/{part}"
            for part in parts
            if part not in self.snapshot.parts
        ]

    def retire_superseded(self, archive_dir: str) -> None:
        """Move unused parts and snapshot files to a new subdirectory of ``archive_dir``."""
        snapshots_dir = f"{self._folder}/snapshots"
        target = f"{archive_dir}/{uuid4().hex}"
        old_snapshots = [
            f"{snapshots_dir}/{name}"
            for name in self._storage.visible_names(snapshots_dir)[:-1]
        ]
        unused_paths = [
            *self.superseded_folders(),
            *old_snapshots,
            *self._storage.unfinished(snapshots_dir),
        ]
        self._storage.move_all(
            {path: f"{target}/{path.rpartition('/')[2]}" for path in unused_paths}
        )

    def _latest_snapshot(self) -> Snapshot:
        names = self._storage.visible_names(f"{self._folder}/snapshots")
        if not names:
            return Snapshot()
        text = self._storage.read_text(f"{self._folder}/snapshots/{names[-1]}")
        return Snapshot(**json.loads(text))

    def _write_part(self, rows: DataFrame) -> str:
        part = uuid4().hex
        rows.write.parquet(f"{self._folder}/parts/{part}")
        return part

    def _commit(
        self, parts: list[str], change: str | None = None, **notes: Any
    ) -> None:
        changes = (
            self.snapshot.changes
            if change is None
            else [*self.snapshot.changes, change]
        )
        notes = self.snapshot.notes | notes
        snapshot = Snapshot(
            self.snapshot.number + 1, parts, changes[self._remembered], notes
        )
        path = f"{self._folder}/snapshots/{snapshot.number:010d}.json"
        self._storage.create_text(path, json.dumps(asdict(snapshot)))
        self.snapshot = snapshot
