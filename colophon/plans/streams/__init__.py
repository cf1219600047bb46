"""Sandboxed runs of the streaming jobs over all landed data, starting from an empty checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.sketches import estimate_weekly_distinct
from colophon.plans.trial import stage_dump_files, build_drop_summaries
from colophon.sources.catalogue import Catalogue
from colophon.sources.workspace import create_work_dir
from colophon.streaming import feeds, totals
from colophon.streaming.files import stream_records


def _create_target_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    work_dir = create_work_dir(spark, "stream")
    return f"{work_dir}/target", f"{work_dir}/checkpoint"


def _read_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_records(spark, Catalogue(spark, folder).records_path)


def ingest_new_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest dump files as they land and return the loaded books."""
    landing_dir = stage_dump_files(Catalogue(spark, folder))
    return feeds.ingest_new_drops(
        spark, landing_dir, *_create_target_and_checkpoint_paths(spark)
    )


def stream_title_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each watched phrase found in an incoming book's title."""
    records = _read_record_stream(spark, folder)
    phrases = Catalogue(spark, folder).phrases()
    return feeds.append_title_alerts(
        records, phrases, *_create_target_and_checkpoint_paths(spark)
    )


def stream_first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the record stream by record key and revision."""
    records = _read_record_stream(spark, folder)
    deduplicated_df = feeds.append_deduplicated_records(
        records, *_create_target_and_checkpoint_paths(spark)
    )
    return deduplicated_df.select("record_key", "latest_revision", "record_id", "title")


def stream_author_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's running book count and latest publish year."""
    target, checkpoint = _create_target_and_checkpoint_paths(spark)
    totals.update_author_counts(_read_record_stream(spark, folder), target, checkpoint)
    return totals.author_counts(spark, target)


def stream_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running book, author and page aggregates per year."""
    target, checkpoint = _create_target_and_checkpoint_paths(spark)
    totals.update_yearly_report(_read_record_stream(spark, folder), target, checkpoint)
    return totals.yearly_report(spark, target)


def stream_edit_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count source edits and late arrivals per 12-hour window."""
    target, checkpoint = _create_target_and_checkpoint_paths(spark)
    drops = Catalogue(spark, folder).drops()
    totals.update_edit_windows(
        _read_record_stream(spark, folder), drops, target, checkpoint
    )
    return totals.edit_windows(spark, target)


def stream_drop_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct key, title and author counts for each drop and its trailing week."""
    return estimate_weekly_distinct(build_drop_summaries(Catalogue(spark, folder)))
