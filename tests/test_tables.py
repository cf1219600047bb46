"""Tests for the books table, snapshot tables and the shared directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from colophon.sources import books_table, workspace
from colophon.sources.snapshots import SnapshotTable
from tests.support import books, rows_of, settings

SAMPLE_BOOK = {
    "title": "Tides",
    "copyright_date": "1990",
    "author_id": "A1",
    "publish_year": 1999,
}


def test_creating_existing_table_preserves_rows(spark, table, tmp_path):
    books_table.create_books_table(spark, table, str(tmp_path))
    books_table.append_books(books(spark, [SAMPLE_BOOK]), table)
    books_table.create_books_table(spark, table, f"{tmp_path}/")
    assert spark.table(table).count() == 1
    assert spark.catalog.getTable(table).tableType == "EXTERNAL"


def test_create_fails_if_table_exists_at_different_location(spark, table, tmp_path):
    books_table.create_books_table(spark, table, str(tmp_path / "a folder"))
    books_table.create_books_table(spark, table, str(tmp_path / "a folder"))
    with pytest.raises(ValueError, match="already exists"):
        books_table.create_books_table(spark, table, str(tmp_path / "another"))


def test_attach_fails_if_location_is_missing(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        books_table.attach_books_table(spark, table, str(tmp_path / "mistyped"))


def test_append_matches_columns_by_name_and_preserves_existing_files(
    spark, table, tmp_path
):
    books_table.create_books_table(spark, table, str(tmp_path))
    books_df = books(spark, [SAMPLE_BOOK])
    books_table.append_books(books_df, table)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*.parquet")}
    books_table.append_books(books_df.select(*reversed(books_df.columns)), table)
    assert rows_of(spark.table(table)) == rows_of(books_df) * 2
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_append_ignores_uncommitted_files_from_killed_load(spark, table, tmp_path):
    books_table.create_books_table(spark, table, str(tmp_path))
    finished_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202204010800_0001_m_000000"
    )
    books(spark, [{"title": "Half a load"}]).write.parquet(str(finished_task_dir))
    books_table.append_books(books(spark, [SAMPLE_BOOK]), table)
    assert rows_of(spark.table(table), "title") == [("Tides",)]


def test_query_books_uses_given_view_name(spark):
    result_df = books_table.query_books(
        books(spark, [SAMPLE_BOOK]), "SELECT title FROM shelf", view="shelf"
    )
    assert rows_of(result_df) == [("Tides",)]


def test_snapshot_table_appends_and_replaces(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert rows_of(snapshot_table.read()) == []
    snapshot_table.append(spark.range(1), change="first")
    snapshot_table.append(spark.range(1, 2))
    before_df = snapshot_table.read()
    snapshot_table.replace(
        snapshot_table.read().select((F.col("id") + 10).alias("id")), change="second"
    )

    reopened = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert rows_of(reopened.read()) == [(10,), (11,)]
    assert rows_of(before_df) == [(0,), (1,)]
    assert reopened.snapshot.changes == ["first", "second"]
    assert len(reopened.superseded_folders()) == 2


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    snapshot_table.append(spark.range(1))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        snapshot_table.replace(failing_df.toDF("id"), change="doomed")
    reopened = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert rows_of(reopened.read()) == [(0,)]
    assert reopened.snapshot.changes == []


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert SnapshotTable(spark, str(tmp_path), "id bigint").read().count() == 1


def test_work_dirs_are_unique_and_under_configured_shared_dir(spark, tmp_path):
    spark_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        workspace.SHARED_FOLDER_SETTING: str(tmp_path),
    }
    with settings(spark, spark_conf):
        work_dirs = {workspace.create_work_dir(spark, "work") for _ in range(2)}
        assert workspace.ensure_checkpointed(spark.range(3)).count() == 3
    assert len(work_dirs) == 2
    assert all(
        tmp_path in Path(work_dir.removeprefix("file:")).parents
        for work_dir in work_dirs
    )
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.colophon.unset")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.create_work_dir(spark, "work")
