"""Version history (SCD Type 2) of catalogue records, with validity ranges given as drop IDs.

As of a given drop, a key's current record is the one with the highest revision (nulls lowest)
across that drop and all earlier ones, with ties broken by the highest ``record_id``. The table
stores the full row of every record that becomes current. Late-arriving data cannot make an
outranked record current, so merges can run in any order. Consecutive current records with
identical content form one version.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import bloom_prefilter
from colophon.operators.repeats import get_latest_revisions
from colophon.schema import RAW_RECORD_SCHEMA, RECORDS_SCHEMA
from colophon.sources.snapshots import SnapshotTable
from colophon.sources.workspace import ScratchSpace

# Part count that triggers compaction of small parts into one. Large parts are not rewritten.
MAX_PARTS = 16

_RANKING_COLUMNS = ("record_key", "drop_id", "latest_revision", "record_id")


def merge_history(records: DataFrame, folder: str, max_parts: int = MAX_PARTS) -> None:
    """Append records that are current as of their drop. Shuffle and writes scale with ``records``.

    Records with a null key are skipped. The merge is idempotent, and a failed merge leaves the
    table unchanged and is safe to retry.
    """
    table = SnapshotTable(records.sparkSession, folder, RECORDS_SCHEMA)
    with ScratchSpace(records.sparkSession, "history") as scratch:
        new_records = scratch.table(new_leaders(records, table.read()))
        if not new_records.isEmpty():
            table.append(new_records)
    if len(table.snapshot.parts) >= max_parts:
        table.fold_small_parts(leaders, min_parts=max_parts)


def new_leaders(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records that are current as of their drop and not yet stored.

    Only the key, drop and ranking columns of ``stored`` are scanned, and its rows are prefiltered
    on the incoming keys before the shuffle.
    """
    keyed_records = records.dropna(subset="record_key")
    # Deduplicate to one row per key and drop.
    incoming = (
        keyed_records.groupBy("record_key", "drop_id")
        .agg(
            F.max_by(F.struct(*RECORDS_SCHEMA.names), _revision_sort_key()).alias(
                "record"
            )
        )
        .select("record.*", F.lit(True).alias("is_new"))
    )
    existing = bloom_prefilter(
        stored.select(*_RANKING_COLUMNS), keyed_records, ["record_key"]
    )
    combined = incoming.unionByName(
        existing.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    return leaders(combined, "is_new").filter("is_new").drop("is_new")


def read_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record of each version, with ``from_drop_id`` and ``to_drop_id``.

    Versions are numbered from 1 per key, and a change in any raw field starts a new one. Each
    version ends where the next begins, and the latest has a null ``to_drop_id``.
    """
    key_window = Window.partitionBy("record_key").orderBy("drop_id")
    content = F.struct(*RAW_RECORD_SCHEMA.names)
    return (
        leaders(SnapshotTable(spark, folder, RECORDS_SCHEMA).read())
        .withColumn("is_change", ~content.eqNullSafe(F.lag(content).over(key_window)))
        .filter("is_change")
        .select(
            "record_key",
            F.row_number().over(key_window).alias("version"),
            F.col("drop_id").alias("from_drop_id"),
            F.lead("drop_id").over(key_window).alias("to_drop_id"),
            "record_id",
            "last_modified",
            *RAW_RECORD_SCHEMA.names,
        )
    )


def read_records_as_of(spark: SparkSession, folder: str, drop_id: int) -> DataFrame:
    """Return the full current record for each key as of ``drop_id``, inclusive."""
    history = (
        SnapshotTable(spark, folder, RECORDS_SCHEMA)
        .read()
        .filter(F.col("drop_id") <= drop_id)
    )
    return get_latest_revisions(history)


def leaders(records: DataFrame, *tie_breaks: str) -> DataFrame:
    """Return the records that are the latest revision of their key as of their own drop."""
    ordering = (F.col("drop_id"), _revision_sort_key().desc(), *tie_breaks)
    preceding = (
        Window.partitionBy("record_key")
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_latest = F.coalesce(
        _revision_sort_key() > F.max(_revision_sort_key()).over(preceding), F.lit(True)
    )
    return records.withColumn("leads", is_latest).filter("leads").drop("leads")


def _revision_sort_key() -> Column:
    return F.struct("latest_revision", "record_id")
