"""Streaming jobs that append to a directory. Each returns all rows written there so far."""

from pyspark.sql import DataFrame, SparkSession

from colophon.functions.rules import Rules
from colophon.operators.cleansing import build_books
from colophon.operators.search import find_title_matches
from colophon.sources.storage import Storage
from colophon.streaming.files import (
    MAX_BYTES_PER_TRIGGER,
    append_batches,
    append_to_folder,
    stream_dump,
)
from colophon.streaming.repeats import deduplicate_stream

ALERTS_SCHEMA = "record_id bigint, phrase_id bigint, title string"


def ingest_new_drops(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    rules: Rules | None = None,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Append the books from each dump file that has arrived since the last run.

    Files are tracked by name, so the same content under a new name is ingested again.
    """
    books = build_books(stream_dump(spark, landing_dir, batch_bytes), rules)
    return append_to_folder(books, target_dir, checkpoint_dir)


def append_title_alerts(
    records: DataFrame,
    phrases: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
    rules: Rules | None = None,
) -> DataFrame:
    """Append an alert for each watched phrase found in the title of an incoming book."""
    spark = records.sparkSession

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        books = build_books(batch_df, rules, keep=["record_id"]).select(
            "record_id", "title"
        )
        return find_title_matches(books, phrases).select(
            "record_id", "phrase_id", "title"
        )

    append_batches(records, build_alerts, target_dir, checkpoint_dir)
    if not Storage(spark, target_dir).exists(target_dir):
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return spark.read.schema(ALERTS_SCHEMA).parquet(target_dir).drop("batch")


def append_deduplicated_records(
    records: DataFrame, target_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append the first occurrence of each record key and revision, with all its columns.

    Deduplication state never expires, so the RocksDB state store is recommended.
    """
    keyed_records = records.dropna(subset="record_key")
    deduplicated = deduplicate_stream(keyed_records, ["record_key", "latest_revision"])
    return append_to_folder(deduplicated, target_dir, checkpoint_dir)
