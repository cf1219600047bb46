"""Run data quality checks on each drop before loading it, and quarantine the drops that fail."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.functions.rules import Rules, book_rules
from colophon.jobs.drop_stores import FIRST_DROPS, drop_ids
from colophon.jobs.ledgered_table import (
    LOADED,
    WITHDRAWN,
    LedgeredTable,
    open_ledger,
    filter_records_by_drops,
)
from colophon.operators.cleansing import passes_all, with_publish_year
from colophon.sources.workspace import ensure_checkpointed

MAX_RESENT_SHARE = 0.5
MIN_YIELD_RATIO = 0.5


def screen_and_load_drops(
    table: LedgeredTable,
    records: DataFrame,
    quarantine_folder: str,
    max_resent_share: float = MAX_RESENT_SHARE,
    min_yield_ratio: float = MIN_YIELD_RATIO,
    rules: Rules | None = None,
) -> None:
    """Screen each drop in ``records`` that is not yet in the ledger, then load or quarantine it.

    A drop is flagged ``resent`` if more than ``max_resent_share`` of its records have a key seen
    in an earlier drop (one with a smaller id). It is flagged ``few_books`` if its yield (books per
    record) is below ``min_yield_ratio`` times the combined yield of all earlier drops. Records of
    flagged drops are written unchanged to ``quarantine_folder``, with an added ``verdict`` column.
    Books from all other drops are loaded.

    Each input drop must be complete. Earlier drops need not be passed again: their counts are in
    the ledger, and each key's first drop is stored alongside it.
    """
    rules = book_rules() if rules is None else rules
    screened_drops = table.ledger.read().filter(F.col("verdict") != WITHDRAWN)
    input_drops = ensure_checkpointed(records.select("drop_id").distinct())
    FIRST_DROPS.update(records, table.first_drops, drop_ids(input_drops))
    new_drops = ensure_checkpointed(
        input_drops.join(screened_drops, "drop_id", "left_anti")
    )
    if new_drops.isEmpty():
        return
    new_records = filter_records_by_drops(records, new_drops)
    counts = (
        with_publish_year(new_records)
        .groupBy("drop_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(passes_all(rules.values())).alias("book_count"),
        )
    )
    verdicts = ensure_checkpointed(
        counts.unionByName(screened_drops.select(*counts.columns))
        .join(_count_resent_records(new_records, table.first_drops), "drop_id", "left")
        .fillna(0)
        .withColumn("verdict", _verdict(max_resent_share, min_yield_ratio))
        .join(new_drops, "drop_id", "left_semi")
    )

    staging = table.new_staging()
    is_accepted = F.col("verdict") == LOADED
    table.stage_drops(
        staging, filter_records_by_drops(records, verdicts.filter(is_accepted)), rules
    )
    flagged = verdicts.filter(~is_accepted).select("drop_id", "verdict")
    flagged_records = join_lookup(
        filter_records_by_drops(records, flagged), flagged, ["drop_id"]
    )
    flagged_records.select(*records.columns, "verdict").write.parquet(f"{staging}/held")
    table.commit(
        staging, table.with_filled(verdicts, records), holding_folder=quarantine_folder
    )


def read_drop_verdicts(spark: SparkSession, state_folder: str) -> DataFrame:
    """Read each drop's counts, verdict and number of loaded books from the ledger."""
    loaded_count = F.when(F.col("verdict") == LOADED, F.col("book_count")).otherwise(0)
    return (
        open_ledger(spark, state_folder)
        .read()
        .filter(F.col("verdict") != WITHDRAWN)
        .select("drop_id", "record_count", "book_count", "resent_count", "verdict")
        .withColumn("loaded_count", loaded_count)
    )


def _count_resent_records(records: DataFrame, first_drops_folder: str) -> DataFrame:
    """Count the records in each drop whose key first appeared in an earlier drop.

    Records are pre-aggregated by key and drop, so even a hot key joins with one row per drop.
    """
    keyed = records.dropna(subset="record_key")
    first_drops = FIRST_DROPS.read(
        records.sparkSession, first_drops_folder, keyed.select("record_key")
    )
    return (
        keyed.groupBy("record_key", "drop_id")
        .count()
        .join(first_drops.withColumnRenamed("drop_id", "first_drop"), "record_key")
        .filter(F.col("drop_id") > F.col("first_drop"))
        .groupBy("drop_id")
        .agg(F.sum("count").alias("resent_count"))
    )


def _verdict(max_resent_share: float, min_yield_ratio: float) -> Column:
    """Build the column expression that assigns each drop its verdict.

    Ratios are cross-multiplied to avoid rounding, so a drop exactly at a threshold is loaded.
    """
    prior_drops = Window.orderBy("drop_id").rowsBetween(Window.unboundedPreceding, -1)
    records, books, resent = (
        F.col(name).cast("decimal(18)")
        for name in ("record_count", "book_count", "resent_count")
    )
    baseline = F.sum(books).over(prior_drops) * records
    actual = books * F.sum(records).over(prior_drops)
    max_share = Fraction(str(max_resent_share))
    min_ratio = Fraction(str(min_yield_ratio))
    return (
        F.when(resent * max_share.denominator > records * max_share.numerator, "resent")
        .when(
            actual * min_ratio.denominator < baseline * min_ratio.numerator, "few_books"
        )
        .otherwise(LOADED)
    )
