"""Tests for batch job output, idempotency and crash recovery."""

import json
from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from colophon import schema
from colophon.jobs import compaction, load, quarantine, revisions, scheduled, summaries
from colophon.operators.cleansing import build_books
from colophon.sources.books_table import (
    append_books,
    attach_books_table,
    create_books_table,
    get_table_location,
)
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.storage import Storage
from tests.support import (
    SimulatedCrash,
    books,
    make_authors,
    frame,
    record,
    records,
    rows_of,
    stopping,
)

FIRST_RUN = datetime(2022, 3, 30, 8)


def test_loading_dump_twice_appends_duplicates(spark, table, tmp_path):
    dump_path = tmp_path / "dump.json"
    # The corrupt line is synthetic test data.
    dump_path.write_text(
        "\n".join([json.dumps(record()), "{broken", json.dumps(record(title=""))])
    )
    for _ in range(2):
        load.load_dump(spark, str(dump_path), table, str(tmp_path / "books"))
    loaded_rows = rows_of(spark.table(table), "title", "author_id", "publish_year")
    assert loaded_rows == [("Tides", "A1", 1999)] * 2


def test_invalid_question_number_raises_before_reading_data(spark):
    with pytest.raises(ValueError, match="1 to 6"):
        load.answer_from_dump(spark, "nowhere", [7])
    with pytest.raises(ValueError, match="1 to 6"):
        load.answer_from_table(spark, "nothing", [0])


def test_merge_inserts_each_missing_book_once(spark, table, tmp_path):
    load.load_records(records(spark, [record(), record()]), table, str(tmp_path))
    variants = [record(), record(genres=[]), record(genres=[]), record(genres=[None])]
    inserted_df = load.merge_records(records(spark, variants), table, str(tmp_path))
    rerun_df = load.merge_records(records(spark, variants), table, str(tmp_path))
    assert rows_of(inserted_df, "genres") == [([],), ([None],)]
    assert rerun_df.count() == 0
    assert spark.table(table).count() == 4


def test_every_record_is_either_accepted_or_quarantined(spark, tmp_path):
    raw_df = records(spark, [record(), record(), record(title=None, name="kept"), {}])
    output_dir = tmp_path / "split"
    with stopping(DataFrameWriter, "parquet", call=2), pytest.raises(SimulatedCrash):
        quarantine.quarantine_records(raw_df, str(output_dir))
    assert not output_dir.exists()
    quarantine.quarantine_records(raw_df, str(output_dir))
    with pytest.raises(FileExistsError):
        quarantine.quarantine_records(raw_df, str(output_dir))

    accepted_df, rejected_df = (
        spark.read.parquet(str(output_dir / name)) for name in ("books", "quarantine")
    )
    assert rows_of(accepted_df) == rows_of(build_books(raw_df))
    assert rows_of(rejected_df.drop("reasons")) == rows_of(
        raw_df.filter("record_id > 2")
    )


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    # These corrupt lines are synthetic test data.
    raw_lines = ["{}", " ", ' {"title": "cut', '{"number_of_pages": "9"}']
    rows = [
        {"line_id": line_id, "drop_id": 7, "line": line}
        for line_id, line in enumerate(raw_lines)
    ]
    lines_df = frame(spark, rows, schema.LINES_SCHEMA)
    drops_df = frame(spark, [], schema.DROPS_SCHEMA)
    counts_df = quarantine.audit_lines(lines_df, drops_df, str(tmp_path / "bad"))
    assert rows_of(counts_df) == [(7, None, 4, 1, 1, 1)]
    assert rows_of(spark.read.parquet(str(tmp_path / "bad"))) == [
        (2, 7, raw_lines[2], "broken"),
        (3, 7, raw_lines[3], "mistyped"),
    ]


@pytest.fixture
def table_with_copies(spark, table, tmp_path):
    rows = [
        {"title": "Tides", "publish_year": year}
        for year in (1999, 1999, 2000, None, None)
    ]
    create_books_table(spark, table, str(tmp_path / "books"))
    append_books(books(spark, rows), table)
    return table


def test_compaction_partitions_by_year_and_is_idempotent(
    spark, table_with_copies, tmp_path
):
    table, compacted, recompacted = (
        f"{table_with_copies}{suffix}" for suffix in ("", "_once", "_twice")
    )
    compaction.compact_books_table(spark, table, compacted, str(tmp_path / "once"))
    compaction.compact_books_table(
        spark, compacted, recompacted, str(tmp_path / "twice")
    )
    assert rows_of(spark.table(compacted), "publish_year") == [
        (None,),
        (1999,),
        (2000,),
    ]
    assert rows_of(spark.table(recompacted)) == rows_of(spark.table(compacted))
    assert len(list(tmp_path.glob("once/*/publish_year=*/*.parquet"))) == 3
    assert spark.table(table).count() == 5

    attach_books_table(spark, f"{table}_attached", get_table_location(spark, compacted))
    assert rows_of(spark.table(f"{table}_attached")) == rows_of(spark.table(compacted))


def test_failed_compaction_leaves_no_table_and_can_be_retried(
    spark, table_with_copies, tmp_path
):
    table = table_with_copies
    compacted = f"{table_with_copies}_compacted"
    failing_title = F.when(
        F.col("publish_year") == 2000, F.raise_error("lost")
    ).otherwise(F.col("title"))
    spark.table(table).withColumn("title", failing_title).createOrReplaceTempView(
        "failing_books"
    )
    with pytest.raises(Exception, match="lost"):
        compaction.compact_books_table(
            spark, "failing_books", compacted, str(tmp_path / "new")
        )
    assert not spark.catalog.tableExists(compacted)
    compaction.compact_books_table(spark, table, compacted, str(tmp_path / "new"))
    assert (spark.table(table).count(), spark.table(compacted).count()) == (5, 3)


@pytest.fixture
def load_until(spark, table, tmp_path):
    """Provide a function that runs the scheduled load `hours` after FIRST_RUN and lists all titles."""
    landing_offsets = {1: -30, 2: 12, 3: 1, 4: 30, 5: 30}
    drop_rows = [
        {"drop_id": drop_id, "landed_at": FIRST_RUN + timedelta(hours=hours)}
        for drop_id, hours in landing_offsets.items()
    ]
    raw_rows = [
        record(drop_id=drop_id, title=f"Drop {drop_id}") for drop_id in (1, 2, 3, 4, 9)
    ]
    raw_rows.append({"drop_id": 2})

    def run_load(hours, target_table=table, location=str(tmp_path / "books")):
        scheduled.load_due_drops(
            records(spark, raw_rows).repartition(3),
            frame(spark, drop_rows, schema.DROPS_SCHEMA),
            target_table,
            location,
            str(tmp_path / "state"),
            FIRST_RUN + timedelta(hours=hours),
        )
        return [title for (title,) in rows_of(spark.table(target_table), "title")]

    return run_load


def test_scheduled_runs_load_due_drops_exactly_once(spark, load_until, tmp_path):
    assert load_until(-1) == []
    assert load_until(11) == ["Drop 1"]
    assert load_until(12) == load_until(12) == ["Drop 1", "Drop 2", "Drop 3"]
    assert load_until(99) == load_until(0) == ["Drop 1", "Drop 2", "Drop 3", "Drop 4"]
    assert rows_of(scheduled.build_run_report(spark, str(tmp_path / "state"))) == [
        (FIRST_RUN, 1, 1, 1, 1),
        (FIRST_RUN + timedelta(hours=12), 2, 3, 2, 3),
        (FIRST_RUN + timedelta(hours=36), 2, 1, 1, 4),
    ]


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (SnapshotTable, "append", 1),
        (Storage, "move", 1),
        (Storage, "move", 2),
        (Storage, "move", 3),
        (Storage, "move", 4),
    ],
    ids=[
        "after staging",
        "while planning",
        "while entering",
        "before moving",
        "while moving",
    ],
)
def test_crashed_run_resumes_without_data_loss_or_duplicates(
    load_until, owner, step, call
):
    with stopping(owner, step, call), pytest.raises(SimulatedCrash):
        load_until(12)
    assert load_until(99) == ["Drop 1", "Drop 2", "Drop 3", "Drop 4"]


def test_scheduled_loads_continue_into_compacted_table(
    spark, load_until, table, tmp_path
):
    load_until(0)
    compacted = f"{table}_compacted"
    compaction.compact_books_table(spark, table, compacted, str(tmp_path / "compacted"))
    titles = load_until(12, compacted, get_table_location(spark, compacted))
    assert titles == ["Drop 1", "Drop 2", "Drop 3"]


REVISIONS = [
    [
        {
            "record_id": 1,
            "record_key": "a",
            "latest_revision": 2,
            "title": "old",
            "name": "gap",
        },
        {"record_id": 2, "record_key": "b", "latest_revision": None},
        {"record_id": 3, "record_key": None, "latest_revision": 9},
    ],
    [
        {"record_id": 4, "record_key": "a", "latest_revision": 2, "title": "edited"},
        {"record_id": 5, "record_key": "b", "latest_revision": -1, "title": "numbered"},
    ],
    [
        {"record_id": 6, "record_key": "a", "latest_revision": 1, "title": "stale"},
        {
            "record_id": 7,
            "record_key": "b",
            "latest_revision": None,
            "title": "unnumbered",
        },
        {"record_id": 8, "record_key": "c", "title": "new"},
    ],
]
EXPECTED_CURRENT_RECORDS = [
    ("a", "edited", None),
    ("b", "numbered", None),
    ("c", "new", None),
]


def current(spark, table_dir):
    return rows_of(
        revisions.current_records(spark, str(table_dir)), "record_key", "title", "name"
    )


@pytest.mark.parametrize(
    "max_pending_share", [0, 1, 10], ids=["folded", "mixed", "pending"]
)
@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_revisions_can_be_upserted_in_any_order(
    spark, tmp_path, order, max_pending_share
):
    for drop_index in order:
        revisions.upsert_revisions(
            records(spark, REVISIONS[drop_index]), str(tmp_path), max_pending_share
        )
    assert current(spark, tmp_path) == EXPECTED_CURRENT_RECORDS


def test_upsert_rewrites_base_only_after_changes_accumulate(spark, tmp_path):
    def upsert(keys, revision):
        rows = [{"record_key": f"k{key}", "latest_revision": revision} for key in keys]
        revisions.upsert_revisions(records(spark, rows), str(tmp_path))
        return SnapshotTable(spark, str(tmp_path), schema.RECORDS_SCHEMA).snapshot.parts

    (base_part,) = upsert(range(100), 1)
    assert upsert(range(5), 2)[0] == upsert(range(3, 8), 3)[0] == base_part
    assert upsert([100], 1) != [base_part]
    current_df = revisions.current_records(spark, str(tmp_path))
    assert rows_of(current_df.groupBy("latest_revision").count()) == [
        (1, 93),
        (2, 3),
        (3, 5),
    ]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    initial_df = records(spark, REVISIONS[0])
    updates_df = records(spark, REVISIONS[1] + REVISIONS[2])
    revisions.upsert_revisions(initial_df, str(tmp_path))
    rows_before = current(spark, tmp_path)
    with stopping(Storage, "create_text"), pytest.raises(SimulatedCrash):
        revisions.upsert_revisions(updates_df, str(tmp_path))
    assert current(spark, tmp_path) == rows_before

    revisions.upsert_revisions(updates_df, str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    revisions.upsert_revisions(updates_df, str(tmp_path))
    assert current(spark, tmp_path) == EXPECTED_CURRENT_RECORDS
    assert set(tmp_path.rglob("*")) == files_before


def test_retried_summary_refresh_counts_dump_once(spark, tmp_path):
    summary_dir = str(tmp_path)
    existing_df = books(
        spark, [{"author_id": "A1", "publish_year": 1960}, {}, {"author_id": "A3"}]
    )
    dump_df = records(
        spark, [record(), record(authors=[]), record(authors=make_authors("A2")), {}]
    )
    summaries.create_author_summary(existing_df, summary_dir)
    with stopping(Storage, "create_text"), pytest.raises(SimulatedCrash):
        summaries.refresh_author_summary(dump_df, summary_dir, "monday")
    for _ in range(2):
        summaries.create_author_summary(existing_df, summary_dir)
        summaries.refresh_author_summary(dump_df, summary_dir, "monday")
    assert rows_of(summaries.author_summary(spark, summary_dir)) == [
        (None, 2, 1, 1999, 1999),
        ("A1", 2, 1, 1960, 1999),
        ("A2", 1, 1, 1999, 1999),
        ("A3", 1, 0, None, None),
    ]

    summaries.refresh_author_summary(records(spark, [record()]), summary_dir, "tuesday")
    counts = rows_of(
        summaries.author_summary(spark, summary_dir), "book_count", "added_count"
    )
    assert counts == [(1, 0), (1, 0), (2, 0), (3, 1)]
