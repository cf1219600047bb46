"""Small, incrementally updated drop summaries that answer queries without the source records."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.sketches import merge_summaries, summarise_drops
from colophon.sources.snapshots import SnapshotTable
from colophon.streaming.files import run_available_now
from colophon.streaming.totals import MAX_PARTS

DROP_SUMMARIES_SCHEMA = "drop_id bigint, field string, record_count bigint, value_count bigint, sketch binary"


def update_drop_summaries(
    records: DataFrame, target_dir: str, checkpoint_dir: str, max_parts: int = MAX_PARTS
) -> None:
    """Update the drop summaries with the files that have arrived since the last run.

    A drop may arrive in any number of parts, at any time. Each batch ID is committed together with
    its data, so a batch replayed after a restart is not counted twice.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _open_summary_table(batch_df.sparkSession, target_dir)
        if str(batch_id) not in table.snapshot.changes:
            table.append(summarise_drops(batch_df), change=str(batch_id))
        if len(table.snapshot.parts) >= max_parts:
            table.replace(merge_summaries(table.read()))

    run_available_now(records.writeStream.foreachBatch(write_batch), checkpoint_dir)


def read_drop_summaries(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the output of ``update_drop_summaries``: one row per drop and field."""
    return merge_summaries(_open_summary_table(spark, target_dir).read())


def _open_summary_table(spark: SparkSession, target_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, target_dir, DROP_SUMMARIES_SCHEMA, remembered=1)
