"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.storage import Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of ``spark.checkpoint.dir``.

    Only a local session may omit the setting. It then falls back to a temporary directory that is
    deleted when Python exits.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            Storage(spark, configured_dir).qualified(configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="colophon-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    parent = get_shared_dir(spark)
    return Storage(spark, parent).create_temporary_folder(parent, label)


def ensure_checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, unless this function returned it."""
    if rows not in _checkpoints:
        get_shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _checkpoints.add(rows)
    return rows


def materialize_work_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet files that are deleted when the application exits."""
    return _materialize_parquet(rows, create_work_dir(rows.sparkSession, label))


class ScratchSpace:
    """A context manager for temporary work tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(table for table, _ in self._tables))

    def table(self, rows: DataFrame, folders_by: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet, optionally partitioned by ``folders_by``."""
        work_dir = create_work_dir(self._spark, self._label)
        self._tables.append(
            (_materialize_parquet(rows, work_dir, folders_by), work_dir)
        )
        return self._tables[-1][0]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables' files, ignoring tables not created by this scratch space."""
        for table, work_dir in self._tables:
            if any(table is released for released in tables):
                Storage(self._spark, work_dir).remove(work_dir)
        self._tables = [
            entry for entry in self._tables if all(entry[0] is not t for t in tables)
        ]


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as that write finishes.

    Spark exposes this only as a session setting, so it is enabled for the duration of the block. A
    query started by another thread in that time also has its shuffle files cleaned up, and
    recomputes them if it is rerun. Results are unaffected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialize_parquet(
    rows: DataFrame, folder: str, folders_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    with dropping_shuffles(spark):
        rows.write.parquet(f"{folder}/rows", partitionBy=folders_by)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
