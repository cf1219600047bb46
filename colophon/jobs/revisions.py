"""A merge-on-read table with the current version of every catalogue record.

Each drop changes a small fraction of a large table, so upserts avoid a full rewrite. Changes are
stored alongside the base data and take precedence on read. Once they exceed a configured fraction
of the base, they are compacted into it.
"""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.repeats import get_latest_revisions, get_newer_revisions
from colophon.schema import RECORDS_SCHEMA
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.workspace import materialize_work_table

MAX_PENDING_SHARE = 0.1


def upsert_revisions(
    records: DataFrame, folder: str, max_pending_share: float = MAX_PENDING_SHARE
) -> None:
    """Upsert records into the table, inserting new keys and replacing outdated versions.

    The result does not depend on how records are ordered or batched. The upsert is idempotent,
    and a failed upsert leaves the table unchanged and is safe to retry.
    """
    table = SnapshotTable(records.sparkSession, folder, RECORDS_SCHEMA)
    records = records.select(*RECORDS_SCHEMA.names)
    if not table.snapshot.parts:
        # Set kind so maintenance can tell this from a history table, which has the same schema.
        table.replace(get_latest_revisions(records), kind="current_records")
        return

    base, pending = _read_base_and_pending(table)
    current = _upsert_by_key(base, get_latest_revisions(pending))
    changes = materialize_work_table(get_newer_revisions(records, current), "revisions")
    change_count = changes.count()
    if change_count == 0:
        return
    if change_count + pending.count() <= max_pending_share * base.count():
        table.append(changes)
    else:
        table.replace(_upsert_by_key(current, changes))


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``upsert_revisions``, with one full record per key."""
    base, pending = _read_base_and_pending(SnapshotTable(spark, folder, RECORDS_SCHEMA))
    return _upsert_by_key(base, get_latest_revisions(pending))


def _read_base_and_pending(table: SnapshotTable) -> tuple[DataFrame, DataFrame]:
    parts = table.snapshot.parts
    return table.read(parts[:1]), table.read(parts[1:])


def _upsert_by_key(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``record_key``, which must be unique in each input."""
    return updates.unionByName(
        target.join(updates.select("record_key"), "record_key", "left_anti")
    )
