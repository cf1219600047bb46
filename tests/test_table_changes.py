"""Tests for threshold backfills and schema evolution on a populated table."""

import json

import pytest

from colophon.jobs import load, scheduled, screening, upkeep, withdrawal
from colophon.jobs.backfill import Limits, backfill_table
from colophon.jobs.compaction import compact_books_table
from colophon.jobs.ledgered_table import LedgeredTable
from colophon.sources.books_table import (
    add_columns,
    append_books,
    attach_books_table,
    get_table_location,
)
from colophon.sources.storage import Storage
from tests.support import SimulatedCrash, books, record, records, rows_of, stopping

USUAL = Limits()
CHANGED = Limits(page_threshold=48, first_year=1900)
INPUT_RECORDS = [
    record(title="Stays", number_of_pages=49),
    *[record(title="Thin", number_of_pages=48)] * 2,
    *[record(title="Old", publish_date="1900")] * 2,
    record(title="Old and thin", publish_date="1900", number_of_pages=30),
    record(title="", publish_date="1900"),
]
ADDED_FIELDS = "record_key string, subjects array<string>, in_print boolean"


@pytest.fixture
def opened(spark, table, tmp_path):
    """Return a factory that opens a fresh table instance, as each job does."""
    return lambda: LedgeredTable(
        spark, table, str(tmp_path / "books"), str(tmp_path / "state")
    )


@pytest.fixture
def side(tmp_path):
    return str(tmp_path / "side")


def load_drops(table, source_df):
    scheduled.load_drops(table, source_df, source_df.select("drop_id").distinct())


def collect_table_rows(table, *columns):
    return rows_of(table.spark.table(table.name), *columns)


def titles(table):
    return [title for (title,) in collect_table_rows(table, "title")]


def files(table):
    return table.storage.data_files(table.location)


@pytest.mark.parametrize("stop", [2, 3, 5])
def test_backfill_is_resumable_and_idempotent(spark, opened, side, stop):
    source_df = records(spark, INPUT_RECORDS).coalesce(1)
    untitled_book = {"title": "", "number_of_pages": 99, "publish_year": 1901}
    append_books(books(spark, [untitled_book]).coalesce(1), opened().name)
    unaffected_files = files(opened())
    append_books(
        books(spark, [{"title": "No year", "number_of_pages": 99}]), opened().name
    )
    load.load_records(source_df, opened().name, opened().location)
    expected_removed = [
        row for row in collect_table_rows(opened()) if row[0] in ("No year", "Thin")
    ]

    with stopping(Storage, "move", stop), pytest.raises(SimulatedCrash):
        backfill_table(opened(), source_df, USUAL, CHANGED, side)
    backfill_table(opened(), source_df, USUAL, CHANGED, side)
    assert unaffected_files.items() < files(opened()).items()
    upkeep.maintain_table(opened())
    backfill_table(opened(), source_df, USUAL, CHANGED, side)
    assert titles(opened()) == ["", "Old", "Old", "Stays"]
    assert rows_of(spark.read.parquet(side)) == expected_removed


def test_backfill_is_reversible_and_rejects_stale_thresholds(spark, opened, side):
    source_df = records(spark, INPUT_RECORDS)
    load.load_records(source_df, opened().name, opened().location)
    rows_before = collect_table_rows(opened())
    backfill_table(opened(), source_df, USUAL, CHANGED, side)
    with pytest.raises(ValueError, match="stands at"):
        backfill_table(opened(), source_df, USUAL, Limits(page_threshold=5), side)
    backfill_table(opened(), source_df, CHANGED, USUAL, side)
    assert collect_table_rows(opened()) == rows_before


def test_backfill_skips_quarantined_drops_and_keeps_loaded_drops_withdrawable(
    spark, opened, side
):
    invalid_record = record(drop_id=3, title="Held", publish_date="1900")
    source_df = records(spark, [*INPUT_RECORDS, record(drop_id=2), invalid_record])
    screening.screen_and_load_drops(opened(), source_df, f"{side}-held")
    backfill_table(opened(), source_df, USUAL, CHANGED, side)
    assert titles(opened()) == ["Old", "Old", "Stays", "Tides"]
    withdrawal.withdraw_drops(opened(), source_df, [1], CHANGED.rules())
    assert titles(opened()) == ["Tides"]


def test_add_columns_rewrites_no_files_and_is_backward_compatible(
    spark, opened, tmp_path
):
    table, location = opened().name, opened().location
    load.load_records(
        records(spark, [record(title="Old", record_key="unread")]), table, location
    )
    files_before = files(opened())
    results_before = rows_of(load.answer_from_table(spark, table))
    add_columns(spark, table, ADDED_FIELDS)
    existing_paths = set(tmp_path.rglob("*"))
    add_columns(spark, table, ADDED_FIELDS)
    assert (
        files(opened()) == files_before and set(tmp_path.rglob("*")) == existing_paths
    )
    assert rows_of(load.answer_from_table(spark, table)) == results_before

    dump_records = [
        record(title="Wide", in_print=True, subjects=["sea", None], record_key="k"),
        record(title="Mistyped", in_print="yes", subjects="sea", record_key=7),
        record(title="", record_key="no book"),
    ]
    (tmp_path / "dump.json").write_text("\n".join(map(json.dumps, dump_records)))
    load.load_dump(spark, str(tmp_path / "dump.json"), table, location)
    append_books(books(spark, [{"title": "Narrow"}]), table)
    incoming = [
        record(title="Merged", record_key="m"),
        record(title="Wide", record_key="again"),
    ]
    load.merge_records(records(spark, incoming), table, location)
    assert collect_table_rows(
        opened(), "title", "record_key", "subjects", "in_print"
    ) == [
        ("Merged", "m", None, None),
        ("Mistyped", "7", None, None),
        ("Narrow", None, None, None),
        ("Old", None, None, None),
        ("Wide", "k", ["sea", None], True),
    ]


@pytest.mark.parametrize(
    "fields",
    ["TITLE int", "weight int", "publish_date date", "drop_id long", "`a.b` int"],
)
def test_add_columns_rejects_all_fields_if_one_conflicts(spark, opened, fields):
    add_columns(spark, opened().name, "weight string")
    with pytest.raises(ValueError, match="not"):
        add_columns(spark, opened().name, f"notes string, {fields}")
    assert opened().added_columns.names == ["weight"]


def test_added_columns_survive_catalog_loss_and_rewrites(
    spark, opened, table, side, tmp_path
):
    rows = [
        record(drop_id=drop_id, record_key=f"k{drop_id}") for drop_id in (1, 2, 3, 4)
    ]
    source_df = records(
        spark, [*rows, record(drop_id=4, record_key="old", publish_date="1900")]
    )
    load_drops(opened(), source_df.filter("drop_id < 3"))
    add_columns(spark, table, ADDED_FIELDS)
    spark.sql(f"DROP TABLE {table}")
    load_drops(opened(), source_df)
    upkeep.maintain_table(opened())
    withdrawal.withdraw_drops(opened(), source_df, [1, 3])
    backfill_table(opened(), source_df, USUAL, CHANGED, side)

    compact_books_table(spark, table, f"{table}_new", str(tmp_path / "new"))
    attach_books_table(
        spark, f"{table}_again", get_table_location(spark, f"{table}_new")
    )
    assert rows_of(spark.table(f"{table}_again"), "record_key") == [
        (None,),
        ("k4",),
        ("old",),
    ]
