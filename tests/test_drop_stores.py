"""Tests that the auxiliary stores process each drop incrementally and keep file counts bounded."""

import pytest
from pyspark.sql import functions as F

from colophon.jobs import drop_stores, history, revisions, screening, upkeep
from colophon.jobs.ledgered_table import LedgeredTable
from colophon.schema import RECORDS_SCHEMA
from colophon.sources.small_files import SMALL_FILE_BYTES, select_files_to_compact
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.storage import Storage
from colophon.streaming import totals
from colophon.streaming.files import stream_records
from tests.support import (
    SimulatedCrash,
    make_authors,
    record,
    records,
    rows_of,
    shuffled_bytes,
    stopping,
)

INPUT_RECORDS = [
    record(drop_id=1, record_key="a", latest_revision=1),
    record(drop_id=1, record_key=None, authors=[]),
    record(drop_id=2, record_key="a", latest_revision=2, title="Revised"),
    record(drop_id=2, record_key="b", authors=make_authors("A2")),
    record(drop_id=3, record_key="b", authors=make_authors("A2")),
]
AMOUNTS = [
    ("first_drops", "a", 1),
    ("first_drops", "b", 2),
    ("history", "a", 2),
    ("history", "b", 1),
    ("summaries", "1", 2),
    ("summaries", "2", 2),
    ("summaries", "3", 1),
    ("totals", None, 1),
    ("totals", "A1", 2),
    ("totals", "A2", 2),
]


def files(directory):
    """Return the size of each file under a directory, excluding hidden checksum files."""
    return {
        path: path.stat().st_size for path in directory.rglob("[!.]*") if path.is_file()
    }


def make_large_drop(spark, drop_id, first_key, row_count):
    keys_df = spark.range(first_key, first_key + row_count).select(
        (F.col("id") + drop_id * 10**9).alias("record_id"),
        F.lit(drop_id).cast("long").alias("drop_id"),
        F.md5(F.col("id").cast("string")).alias("record_key"),
    )
    return records(spark, []).unionByName(keys_df, allowMissingColumns=True)


def test_maintenance_compacts_to_one_file_and_reports_retired_files(spark, tmp_path):
    records_df = records(spark, INPUT_RECORDS)
    stores_dir = str(tmp_path)
    for drop_id in (3, 1):
        drop_stores.update_stores(
            records_df.filter(F.col("drop_id") == drop_id), stores_dir
        )
    first_reports = upkeep.maintain_stores(spark, stores_dir)
    drop_stores.update_stores(records_df, stores_dir)
    second_reports = upkeep.maintain_stores(spark, stores_dir)
    for name in drop_stores.STORES:
        assert sorted(path.suffix for path in files(tmp_path / name)) == [
            "",
            ".json",
            ".parquet",
        ]
        retired_files = files(tmp_path / "retired" / name)
        assert second_reports[name][2:] == (
            len(retired_files),
            sum(retired_files.values()),
        )
        assert first_reports[name].superseded_files + second_reports[
            name
        ].superseded_files == len(retired_files)

    files_before = files(tmp_path)
    drop_stores.update_stores(records_df, stores_dir)
    assert all(
        report[:2] == (0, 0)
        for report in upkeep.maintain_stores(spark, stores_dir).values()
    )
    assert files(tmp_path) == files_before
    assert rows_of(drop_stores.read_store_metrics(spark, stores_dir)) == AMOUNTS


def test_updates_and_maintenance_recover_from_crash_at_any_step(spark, tmp_path):
    records_df = records(spark, INPUT_RECORDS)
    stores_dir = str(tmp_path)
    drop_stores.update_stores(records_df.filter("drop_id = 2"), stores_dir)
    # Each retry updates one more store before crashing.
    for crash_on_call in (1, 2, 2, 2):
        with stopping(Storage, "move", crash_on_call), pytest.raises(SimulatedCrash):
            drop_stores.update_stores(records_df, stores_dir)
    for crash_on_call in (1, 3, 4):
        with stopping(Storage, "move", crash_on_call), pytest.raises(SimulatedCrash):
            upkeep.maintain_stores(spark, stores_dir)
    drop_stores.update_stores(records_df, stores_dir)
    upkeep.maintain_stores(spark, stores_dir)
    assert rows_of(drop_stores.read_store_metrics(spark, stores_dir)) == AMOUNTS
    assert all(len(files(tmp_path / name)) == 3 for name in drop_stores.STORES)


def test_compaction_skips_large_parts(spark, tmp_path):
    store_dir = str(tmp_path / "history")
    retired_dir = str(tmp_path / "retired")
    history.merge_history(make_large_drop(spark, 1, 0, 20_000), store_dir)
    [large_part] = SnapshotTable(spark, store_dir, RECORDS_SCHEMA).snapshot.parts
    for drop_id in (2, 3):
        history.merge_history(make_large_drop(spark, drop_id, 0, 5), store_dir)
    upkeep.maintain_store(
        spark, store_dir, "history", retired_dir, small_file_bytes=50_000
    )
    parts = SnapshotTable(spark, store_dir, RECORDS_SCHEMA).snapshot.parts
    assert len(parts) == 2 and large_part in parts
    assert (
        history.read_records_as_of(spark, store_dir, 2).filter("drop_id = 2").count()
        == 5
    )
    with pytest.raises(ValueError, match="not a store of the kind totals"):
        upkeep.maintain_store(spark, store_dir, "totals", retired_dir)


def test_compaction_bounds_small_files_and_write_amplification_over_ten_years():
    file_sizes = {}
    rewritten_bytes = 0
    drop_bytes = 100_000
    run_count = 7300
    for run in range(run_count):
        file_sizes[run] = drop_bytes
        small_files = {
            name: size for name, size in file_sizes.items() if size < SMALL_FILE_BYTES
        }
        assert len(small_files) <= 5
        if compacted_bytes := sum(
            file_sizes.pop(name) for name in select_files_to_compact(small_files)
        ):
            file_sizes[run, "combined"] = compacted_bytes
            rewritten_bytes += compacted_bytes
    assert rewritten_bytes < 20 * run_count * drop_bytes


def test_stream_resumes_after_totals_store_maintenance(spark, tmp_path):
    landing, target, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    for _ in range(3):
        records(spark, INPUT_RECORDS[:1]).write.parquet(landing, mode="append")
        totals.update_author_counts(stream_records(spark, landing), target, checkpoint)
        upkeep.maintain_store(spark, target, "author_counts", str(tmp_path / "retired"))
        assert len(files(tmp_path / "out")) == 3
    assert rows_of(totals.author_counts(spark, target)) == [("A1", 3, 1999)]


def test_maintenance_keeps_pending_revisions_separate_from_base(spark, tmp_path):
    store_dir = str(tmp_path / "current")
    for drop_id, row_count in ((1, 100), (2, 2), (3, 1)):
        revisions.upsert_revisions(
            make_large_drop(spark, drop_id, 0, row_count), store_dir
        )
    with pytest.raises(ValueError, match="not a store of the kind history"):
        upkeep.maintain_store(spark, store_dir, "history", str(tmp_path / "retired"))
    upkeep.maintain_store(
        spark, store_dir, "current_records", str(tmp_path / "retired")
    )
    assert len(SnapshotTable(spark, store_dir, RECORDS_SCHEMA).snapshot.parts) == 2
    drop_counts_df = (
        revisions.current_records(spark, store_dir).groupBy("drop_id").count()
    )
    assert rows_of(drop_counts_df) == [(1, 98), (2, 1), (3, 1)]


@pytest.mark.usefixtures("as_if_large")
def test_history_merge_shuffle_scales_with_drop_size(spark, tmp_path):
    history.merge_history(make_large_drop(spark, 1, 0, 100_000), str(tmp_path))
    with shuffled_bytes(spark) as get_shuffle_bytes:
        history.merge_history(make_large_drop(spark, 2, 99_950, 100), str(tmp_path))
        # The stored keys alone are 3.2 MB.
        assert get_shuffle_bytes() < 100_000
    assert history.read_records_as_of(spark, str(tmp_path), 2).count() == 100_050


@pytest.mark.usefixtures("as_if_large")
def test_screening_does_not_shuffle_previously_loaded_records(spark, table, tmp_path):
    ledgered_table = LedgeredTable(
        spark, table, str(tmp_path / "books"), str(tmp_path / "state")
    )
    holding_dir = str(tmp_path / "held")
    screening.screen_and_load_drops(
        ledgered_table, make_large_drop(spark, 1, 0, 100_000), holding_dir
    )
    with shuffled_bytes(spark) as get_shuffle_bytes:
        screening.screen_and_load_drops(
            ledgered_table, make_large_drop(spark, 2, 99_940, 100), holding_dir
        )
        assert get_shuffle_bytes() < 100_000
    verdicts_df = screening.read_drop_verdicts(spark, ledgered_table.state_folder)
    assert rows_of(verdicts_df, "resent_count", "verdict") == [
        (0, "loaded"),
        (60, "resent"),
    ]
