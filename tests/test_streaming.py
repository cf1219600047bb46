"""Tests for streaming jobs across multiple micro-batches, runs with no new data and crashes."""

import json
import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from colophon import schema
from colophon.operators.cleansing import build_books
from colophon.operators.search import find_title_matches
from colophon.operators.sketches import estimate_author_growth
from colophon.sources.books_table import attach_books_table
from colophon.sources.dump import read_dump
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.storage import Storage
from colophon.streaming import feeds, totals
from colophon.streaming.files import stream_records
from colophon.streaming.repeats import is_first_in_batch
from colophon.streaming.summaries import read_drop_summaries, update_drop_summaries
from tests.support import (
    make_arrow_table,
    make_authors,
    frame,
    numbered,
    phrases,
    record,
    rows_of,
    stopping,
)

NOON = datetime(2022, 4, 1, 12)


class LandingZone:
    """A landing directory with the target and checkpoint paths of the job that consumes it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "landing"
        self.folder.mkdir()
        self.target = str(folder / "target")
        self.checkpoint = folder / "checkpoint"
        self.places = (self.target, str(self.checkpoint))
        self.landed = 0

    def land(self, rows):
        table = make_arrow_table(
            numbered(rows, start=self.landed + 1), schema.RECORDS_SCHEMA
        )
        self.landed += len(rows)
        pq.write_table(table, self.folder / f"{self.landed}.parquet")

    def stream(self):
        """Return a streaming DataFrame of records, reading one file per micro-batch."""
        return stream_records(self.spark, str(self.folder), batch_bytes=1)

    def records(self):
        return self.spark.read.parquet(str(self.folder))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def generate_records(seed):
    rng = random.Random(seed)
    return [
        record(
            title=rng.choice(["Tides", "Harry Potter", "Potter's tides", ""]),
            authors=make_authors(rng.choice(["A1", "A1", "A2", f"B{seed}", None])),
            publish_date=str(rng.randint(1998, 2000 + seed)),
            number_of_pages=rng.randint(15, 400),
            record_key=rng.choice(["a", "b", f"k{seed}", None]),
            latest_revision=rng.choice([1, 2, None]),
        )
        for _ in range(40)
    ]


def run_stream_with_restarts(landing, run_job, check_output):
    """Land three drops and check each run's output, including a batch replay and an idle run."""
    landing.land(generate_records(1))
    check_output(run_job())
    landing.forget_last_commit()
    check_output(run_job())
    landing.land(generate_records(2))
    landing.land(generate_records(3))
    check_output(run_job())
    check_output(run_job())


def test_each_dump_file_is_loaded_exactly_once(spark, landing, table):
    def write_dump(filename, titles):
        (landing.folder / filename).write_text(
            "\n".join(json.dumps(record(title=t)) for t in titles)
        )

    def ingest():
        loaded_df = feeds.ingest_new_drops(
            spark, str(landing.folder), *landing.places, batch_bytes=1
        )
        return [title for (title,) in rows_of(loaded_df, "title")]

    assert ingest() == []
    write_dump("first.json", ["a", "b", ""])
    assert ingest() == ingest() == ["a", "b"]
    landing.forget_last_commit()
    write_dump("resent.json", ["a"])
    write_dump("late.json", ["c"])
    os.utime(landing.folder / "late.json", (1e9, 1e9))
    assert ingest() == ["a", "a", "b", "c"]

    attach_books_table(spark, table, landing.target)
    assert rows_of(spark.table(table)) == rows_of(
        build_books(read_dump(spark, str(landing.folder)))
    )


def test_author_counts_match_batch_aggregation(spark, landing):
    def run_job():
        totals.update_author_counts(landing.stream(), *landing.places, max_parts=3)
        return totals.author_counts(spark, landing.target)

    def check_output(counts_df):
        books_by_author = build_books(landing.records()).groupBy("author_id")
        assert rows_of(counts_df) == rows_of(
            books_by_author.agg(F.count("*"), F.max("publish_year"))
        )

    run_stream_with_restarts(landing, run_job, check_output)


def test_yearly_report_matches_batch_aggregation(spark, landing):
    def run_job():
        totals.update_yearly_report(landing.stream(), *landing.places)
        return totals.yearly_report(spark, landing.target)

    def check_output(report_df):
        expected_df = (
            build_books(landing.records())
            .groupBy("publish_year")
            .agg(
                F.count("*"),
                F.count_distinct("author_id"),
                F.floor(F.avg("number_of_pages")),
                F.max("number_of_pages"),
            )
        )
        assert rows_of(report_df) == rows_of(expected_df)

    run_stream_with_restarts(landing, run_job, check_output)


def test_totals_stay_readable_after_failed_commit(spark, landing):
    landing.land([record()])
    landing.land([record()])
    with stopping(Storage, "create_text", call=2), pytest.raises(
        StreamingQueryException
    ):
        totals.update_author_counts(landing.stream(), *landing.places)
    assert rows_of(totals.author_counts(spark, landing.target)) == [("A1", 1, 1999)]
    totals.update_author_counts(landing.stream(), *landing.places)
    assert rows_of(totals.author_counts(spark, landing.target)) == [("A1", 2, 1999)]


def test_alerts_are_emitted_exactly_once(spark, landing):
    phrases_df = phrases(spark, ["POTTER", "potter", "tides", "", None])

    def check_output(alerts_df):
        matches_df = find_title_matches(
            build_books(landing.records(), keep=["record_id"]), phrases_df
        )
        assert (
            rows_of(alerts_df)
            == rows_of(matches_df, "record_id", "phrase_id", "title")
            != []
        )

    run_stream_with_restarts(
        landing,
        lambda: feeds.append_title_alerts(
            landing.stream(), phrases_df, *landing.places
        ),
        check_output,
    )


@pytest.mark.usefixtures("as_if_large")
def test_alerts_handle_thousands_of_phrases_with_common_prefix(spark, landing):
    phrases_df = phrases(
        spark, [f"the complete history of {number}." for number in range(1, 3001)]
    )
    landing.land(
        [
            record(title=f"The Complete History of {number}.")
            for number in (7, 2999, 3001)
        ]
    )
    alerts_df = feeds.append_title_alerts(landing.stream(), phrases_df, *landing.places)
    assert rows_of(alerts_df, "record_id", "phrase_id") == [(1, 7), (2, 2999)]


def test_author_growth_is_estimated_from_stored_sketches(spark, landing):
    def ingest_and_estimate(drop_id, authors):
        landing.land(
            [
                {"drop_id": drop_id, "authors": make_authors(author)}
                for author in authors
            ]
        )
        for _ in range(2):
            update_drop_summaries(landing.stream(), *landing.places, max_parts=3)
            landing.forget_last_commit()
        update_drop_summaries(landing.stream(), *landing.places, max_parts=3)
        # Corrupt the processed files to verify that they are never read again.
        for file in landing.folder.iterdir():
            file.write_text("spoilt")
        return rows_of(
            estimate_author_growth(read_drop_summaries(spark, landing.target))
        )

    assert ingest_and_estimate(2, ["A1", "A2", "A2"]) == [(2, 3, 2, 2)]
    assert ingest_and_estimate(1, ["A1"]) == [(1, 1, 1, 1), (2, 3, 2, 2)]
    ingest_and_estimate(4, ["A3"])
    ingest_and_estimate(3, [None])
    assert ingest_and_estimate(1, ["A2", "A2"]) == [
        (1, 3, 2, 2),
        (2, 3, 2, 2),
        (3, 1, 0, 2),
        (4, 1, 1, 3),
    ]


def test_edit_batch_writes_only_changed_windows(spark, landing):
    landing.land([{"last_modified": NOON + timedelta(days=days)} for days in range(5)])
    landing.land([{"last_modified": NOON}])
    totals.update_edit_windows(
        landing.stream(), frame(spark, [], schema.DROPS_SCHEMA), *landing.places
    )
    table = SnapshotTable(spark, landing.target, totals.EDIT_WINDOWS_SCHEMA)
    assert sorted(table.read([part]).count() for part in table.snapshot.parts) == [1, 5]
    assert rows_of(totals.edit_windows(spark, landing.target), "record_count") == [
        (1,)
    ] * 4 + [(2,)]


def test_deduplication_keeps_one_unmodified_record_per_revision(landing):
    def check_output(deduplicated_df):
        keyed_df = landing.records().dropna(subset="record_key")
        dedup_keys = ("record_key", "latest_revision")
        assert rows_of(deduplicated_df, *dedup_keys) == rows_of(
            keyed_df.select(*dedup_keys).distinct()
        )
        assert deduplicated_df.exceptAll(keyed_df).isEmpty()

    run_stream_with_restarts(
        landing,
        lambda: feeds.append_deduplicated_records(landing.stream(), *landing.places),
        check_output,
    )


def test_late_edit_updates_its_event_time_window(spark, landing):
    recent_window_start = NOON.replace(hour=8)
    old_window_start = NOON.replace(hour=20) - timedelta(days=400)
    deadline = recent_window_start + timedelta(hours=24)
    drop_rows = [
        {"drop_id": 1, "landed_at": deadline},
        {"drop_id": 2, "landed_at": deadline + timedelta(seconds=1)},
    ]

    def update_and_read_windows():
        drops_df = frame(spark, drop_rows, schema.DROPS_SCHEMA)
        totals.update_edit_windows(landing.stream(), drops_df, *landing.places)
        return rows_of(totals.edit_windows(spark, landing.target))

    landing.land([{"last_modified": recent_window_start}, {"last_modified": NOON}, {}])
    assert update_and_read_windows() == [(recent_window_start, 2, 0)]
    landing.forget_last_commit()
    landing.land(
        [
            {"last_modified": NOON, "drop_id": 2},
            {"last_modified": old_window_start, "drop_id": 2},
        ]
    )
    landing.land([{"last_modified": old_window_start, "drop_id": 77}])
    assert update_and_read_windows() == [
        (old_window_start, 2, 1),
        (recent_window_start, 3, 1),
    ]


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(0, 30_000, numPartitions=1).select(
        F.lit("same").alias("key")
    )
    assert duplicates_df.filter(is_first_in_batch(F.col("key"))).count() == 3
