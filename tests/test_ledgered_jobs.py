"""Tests for screening, maintenance, withdrawal and history jobs, including reruns and crashes."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from colophon.functions.rules import book_rules
from colophon.jobs import history, scheduled, screening, upkeep, withdrawal
from colophon.jobs.compaction import compact_books_table
from colophon.jobs.ledgered_table import MAX_LEDGER_PARTS, LedgeredTable
from colophon.sources.books_table import append_books, get_table_location
from colophon.sources.storage import Storage
from tests.support import SimulatedCrash, books, record, records, rows_of, stopping

# A commit's first two Storage.move calls publish its plan and ledger entry; the rest move files.
CRASH_POINTS = [1, 2, 3, 4]


@pytest.fixture
def opened(spark, table, tmp_path):
    """Return a factory that opens a fresh LedgeredTable instance, as each job does."""
    return lambda: LedgeredTable(
        spark, table, str(tmp_path / "the books%"), str(tmp_path / "state")
    )


def load(table, records_df):
    scheduled.load_drops(table, records_df, records_df.select("drop_id").distinct())


def titles(table):
    return [title for (title,) in rows_of(table.spark.table(table.name), "title")]


def files(table):
    return set(table.storage.data_files(table.location))


def drop(drop_id, record_keys, book_count):
    return [
        record(
            drop_id=drop_id,
            record_key=key,
            title=f"Drop {drop_id}" if index < book_count else "",
        )
        for index, key in enumerate(record_keys)
    ]


SCREENING_RECORDS = (
    drop(1, "abcd", 4)
    + drop(2, "abef", 2)
    + drop(3, "aeeg", 4)
    + drop(4, [None] * 3, 1)
)


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_suspect_drops_are_quarantined_once_and_never_loaded(
    spark, opened, tmp_path, stop
):
    records_df = records(spark, SCREENING_RECORDS)
    quarantine_dir = str(tmp_path / "held")
    screening.screen_and_load_drops(
        opened(), records_df.filter("drop_id = 1"), quarantine_dir
    )
    with stopping(Storage, "move", stop), pytest.raises(SimulatedCrash):
        screening.screen_and_load_drops(opened(), records_df, quarantine_dir)
    for _ in range(2):
        screening.screen_and_load_drops(opened(), records_df, quarantine_dir)
    assert rows_of(screening.read_drop_verdicts(spark, opened().state_folder)) == [
        (1, 4, 4, 0, "loaded", 4),
        (2, 4, 2, 2, "loaded", 2),
        (3, 4, 4, 3, "resent", 0),
        (4, 3, 1, 0, "few_books", 0),
    ]
    assert titles(opened()) == ["Drop 1"] * 4 + ["Drop 2"] * 2
    assert rows_of(spark.read.parquet(quarantine_dir).drop("verdict")) == rows_of(
        records_df.filter("drop_id > 2")
    )


def test_screening_thresholds_are_configurable(spark, opened, tmp_path):
    screening.screen_and_load_drops(
        opened(), records(spark, SCREENING_RECORDS), str(tmp_path / "held"), 0.75, 0.6
    )
    verdicts = rows_of(
        screening.read_drop_verdicts(spark, opened().state_folder), "drop_id", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == [
        "loaded",
        "few_books",
        "loaded",
        "few_books",
    ]


def test_ledger_part_count_stays_bounded_across_runs(spark, opened, tmp_path):
    for drop_id in range(MAX_LEDGER_PARTS + 2):
        load(opened(), records(spark, [record(drop_id=drop_id)]))
        assert len(opened().ledger.snapshot.parts) < MAX_LEDGER_PARTS
    upkeep.maintain_table(opened())
    assert [
        len(list((tmp_path / "state" / subdir).glob("[!._]*")))
        for subdir in ("ledger/parts", "ledger/snapshots", "staging")
    ] == [1, 1, 0]
    assert len(files(opened())) == 1
    assert (
        len(titles(opened())) == opened().ledger.read().count() == MAX_LEDGER_PARTS + 2
    )


def test_maintenance_reports_retired_files_and_their_disk_usage(
    spark, opened, tmp_path
):
    load(opened(), records(spark, [record(drop_id=1), record(drop_id=2)]))
    orphaned_dir = tmp_path / "the books%" / "_temporary"
    orphaned_dir.mkdir()
    (orphaned_dir / "unfinished").write_text("of a killed load")
    first_report = upkeep.maintain_table(opened())
    second_report = upkeep.maintain_table(opened())
    retired_files = [
        path
        for path in (tmp_path / "state" / "retired").rglob("[!.]*")
        if path.is_file()
    ]
    disk_usage = (
        len(retired_files),
        sum(path.stat().st_size for path in retired_files),
    )
    assert first_report == (*disk_usage, *disk_usage) and second_report == (
        0,
        0,
        *disk_usage,
    )
    assert not orphaned_dir.exists() and "unfinished" in {
        path.name for path in retired_files
    }


@pytest.mark.parametrize("stop", [*CRASH_POINTS, 6, 8])
def test_crashed_maintenance_loses_no_data_and_skips_large_files(spark, opened, stop):
    records_df = records(spark, [record(drop_id=drop_id) for drop_id in (1, 1, 2, 3)])
    large_df = books(
        spark, [{"title": "Large", "url": [str(hash(str(n))) for n in range(5000)]}]
    )
    append_books(large_df.coalesce(1), opened().name)
    large_files = files(opened())
    load(opened(), records_df.coalesce(1))
    with stopping(Storage, "move", stop), pytest.raises(SimulatedCrash):
        upkeep.maintain_table(opened(), small_file_bytes=30_000)
    upkeep.maintain_table(opened(), small_file_bytes=30_000)
    load(opened(), records_df)
    assert titles(opened()) == ["Large"] + ["Tides"] * 4
    assert large_files < files(opened()) and len(files(opened())) == 2


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_withdrawal_preserves_duplicates_from_other_drops(spark, opened, stop):
    rows = [
        (1, "Tides"),
        (1, "Kept"),
        (2, "Tides"),
        (2, "Tides"),
        (2, "Faulty"),
        (2, ""),
        (3, "Tides"),
    ]
    records_df = records(
        spark, [record(drop_id=drop_id, title=title) for drop_id, title in rows]
    )
    load(opened(), records_df.filter("drop_id < 3"))
    upkeep.maintain_table(opened())
    load(opened(), records_df)
    with stopping(Storage, "move", stop), pytest.raises(SimulatedCrash):
        withdrawal.withdraw_drops(opened(), records_df, [2, 99])
    for _ in range(2):
        withdrawal.withdraw_drops(opened(), records_df, [2, 99])
    load(opened(), records_df)
    assert titles(opened()) == ["Kept", "Tides", "Tides"]
    assert any(name.startswith("drop-3-") for name in files(opened()))
    assert rows_of(
        opened().ledger.read().filter("verdict = 'withdrawn'"), "drop_id", "book_count"
    ) == [(2, 3)]


def test_withdrawal_with_mismatched_rules_raises(spark, opened):
    records_df = records(spark, [record(), record(publish_date="1960")])
    load(opened(), records_df)
    with pytest.raises(ValueError, match="2 books"):
        withdrawal.withdraw_drops(
            opened(), records_df, [1], book_rules(first_year=1990)
        )
    assert titles(opened()) == ["Tides"] * 2


def test_jobs_support_table_partitioned_by_year(spark, opened, table, tmp_path):
    append_books(books(spark, [{"title": "Old", "publish_year": 1999}]), opened().name)
    compact_books_table(spark, table, f"{table}_split", str(tmp_path / "split"))
    partitioned_table = LedgeredTable(
        spark,
        f"{table}_split",
        get_table_location(spark, f"{table}_split"),
        str(tmp_path / "other"),
    )
    records_df = records(
        spark,
        [
            record(drop_id=n, publish_date=year)
            for n in (1, 2)
            for year in ("1999", "2000")
        ],
    )
    load(partitioned_table, records_df)
    upkeep.maintain_table(partitioned_table)
    assert len(files(partitioned_table)) == 2
    withdrawal.withdraw_drops(partitioned_table, records_df, [2])
    assert rows_of(spark.table(partitioned_table.name), "title", "publish_year") == [
        ("Old", 1999),
        ("Tides", 1999),
        ("Tides", 2000),
    ]


EDITED_RECORDS = [
    {
        "record_id": 1,
        "drop_id": 1,
        "record_key": "a",
        "latest_revision": 1,
        "genres": None,
    },
    {
        "record_id": 2,
        "drop_id": 2,
        "record_key": "a",
        "latest_revision": 1,
        "genres": [],
    },
    {
        "record_id": 3,
        "drop_id": 3,
        "record_key": "a",
        "latest_revision": 1,
        "genres": None,
    },
    {
        "record_id": 4,
        "drop_id": 1,
        "record_key": "b",
        "latest_revision": 5,
        "genres": [None],
    },
    {
        "record_id": 5,
        "drop_id": 2,
        "record_key": "b",
        "latest_revision": 5,
        "genres": [None],
    },
    {
        "record_id": 6,
        "drop_id": 3,
        "record_key": "b",
        "latest_revision": None,
        "title": "stale",
    },
    {"record_id": 7, "drop_id": 3, "record_key": None},
]


@pytest.mark.parametrize("order", list(permutations((1, 2, 3))))
def test_history_is_independent_of_merge_order(spark, tmp_path, order):
    edits_df = records(spark, EDITED_RECORDS)
    history_dir = str(tmp_path)
    for drop_id in order:
        history.merge_history(
            edits_df.filter(F.col("drop_id") == drop_id), history_dir, max_parts=3
        )
    versions_df = history.read_record_versions(spark, history_dir)
    assert rows_of(versions_df, *versions_df.columns[:5]) == [
        ("a", 1, 1, 2, 1),
        ("a", 2, 2, 3, 2),
        ("a", 3, 3, None, 3),
        ("b", 1, 1, None, 4),
    ]
    assert rows_of(history.read_records_as_of(spark, history_dir, 2), "record_id") == [
        (2,),
        (5,),
    ]


def test_history_merge_is_atomic_and_idempotent(spark, tmp_path):
    edits_df = records(spark, EDITED_RECORDS)
    history_dir = str(tmp_path)
    with stopping(Storage, "create_text"), pytest.raises(SimulatedCrash):
        history.merge_history(edits_df, history_dir)
    assert history.read_record_versions(spark, history_dir).count() == 0
    history.merge_history(edits_df, history_dir)
    files_before = set(tmp_path.rglob("*"))
    history.merge_history(edits_df, history_dir)
    assert set(tmp_path.rglob("*")) == files_before
    assert history.read_record_versions(spark, history_dir).count() == 4
