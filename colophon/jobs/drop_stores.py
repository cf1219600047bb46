"""Auxiliary stores for the books table, updated incrementally once per drop.

Each run derives a new part for each store from new drops only, and parts are merged on read. A
part and its drop IDs are committed atomically, so reprocessing a drop is a no-op. If a run fails
between two stores, the next run updates the remaining ones.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.distributed.joins import bloom_prefilter
from colophon.functions.keys import main_author_id
from colophon.jobs.history import leaders, new_leaders, read_record_versions
from colophon.operators.sketches import merge_summaries, summarise_drops
from colophon.schema import RECORDS_SCHEMA
from colophon.sources.snapshots import SnapshotTable
from colophon.streaming.summaries import DROP_SUMMARIES_SCHEMA


@dataclass(frozen=True)
class DropStore:
    """A store where ``derive`` builds a part from new and stored rows; ``merge`` combines parts."""

    schema: StructType | str
    derive: Callable[[DataFrame, DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def update(
        self, records: DataFrame, folder: str, incoming_ids: Collection[int]
    ) -> None:
        """Ingest the unprocessed drops in ``incoming_ids``. No other records are read."""
        table = SnapshotTable(records.sparkSession, folder, self.schema)
        processed_ids = set(table.snapshot.notes.get("drops", []))
        if new_ids := sorted(set(incoming_ids) - processed_ids):
            part = self.derive(
                records.filter(F.col("drop_id").isin(new_ids)), table.read()
            )
            table.append(part, drops=sorted(processed_ids.union(new_ids)))

    def read(
        self, spark: SparkSession, folder: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read merged rows, optionally Bloom-filtered on ``keys`` (may include false positives)."""
        df = SnapshotTable(spark, folder, self.schema).read()
        return self.merge(
            df if keys is None else bloom_prefilter(df, keys, keys.columns)
        )


def _get_first_drops(records: DataFrame, *_: DataFrame) -> DataFrame:
    keyed_records = records.dropna(subset="record_key")
    return keyed_records.groupBy("record_key").agg(F.min("drop_id").alias("drop_id"))


def _count_records_per_author(records: DataFrame, _: DataFrame) -> DataFrame:
    by_author = records.groupBy(main_author_id(F.col("authors")).alias("author_id"))
    return by_author.agg(F.count("*").alias("record_count"))


def _merge_author_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("author_id").agg(F.sum("record_count").alias("record_count"))


FIRST_DROPS = DropStore(
    "record_key string, drop_id bigint", _get_first_drops, _get_first_drops
)
HISTORY = DropStore(RECORDS_SCHEMA, new_leaders, leaders)
SUMMARIES = DropStore(
    DROP_SUMMARIES_SCHEMA, lambda df, _: summarise_drops(df), merge_summaries
)
TOTALS = DropStore(
    "author_id string, record_count bigint",
    _count_records_per_author,
    _merge_author_counts,
)

# Stores keyed by subfolder name.
STORES = {
    "first_drops": FIRST_DROPS,
    "history": HISTORY,
    "summaries": SUMMARIES,
    "totals": TOTALS,
}


def drop_ids(records: DataFrame) -> list[int]:
    """Collect the distinct drop IDs in ascending order. There are few, regardless of drop size."""
    return sorted(
        row.drop_id for row in records.select("drop_id").dropna().distinct().collect()
    )


def update_stores(records: DataFrame, folder: str) -> None:
    """Add the new drops in ``records`` to all four stores. Each drop must be complete.

    Earlier drops need not be included again, and drops can be ordered and batched in any way.
    """
    incoming_ids = drop_ids(records)
    for name, store in STORES.items():
        store.update(records, f"{folder}/{name}", incoming_ids)


def read_store_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for all stores as ``store``, ``label`` and ``amount`` columns.

    The metrics are each key's first drop and version count, and record counts per drop and author.
    """

    def to_metrics(
        store_name: str, df: DataFrame, label_col: str, amount_col: str
    ) -> DataFrame:
        metrics = df.select(
            F.lit(store_name), F.col(label_col).cast("string"), amount_col
        )
        return metrics.toDF("store", "label", "amount")

    first_drops = FIRST_DROPS.read(spark, f"{folder}/first_drops")
    version_counts = (
        read_record_versions(spark, f"{folder}/history").groupBy("record_key").count()
    )
    summaries = SUMMARIES.read(spark, f"{folder}/summaries").filter(
        F.col("field") == "record_key"
    )
    author_counts = TOTALS.read(spark, f"{folder}/totals")
    return (
        to_metrics("first_drops", first_drops, "record_key", "drop_id")
        .union(to_metrics("history", version_counts, "record_key", "count"))
        .union(to_metrics("summaries", summaries, "drop_id", "record_count"))
        .union(to_metrics("totals", author_counts, "author_id", "record_count"))
    )
