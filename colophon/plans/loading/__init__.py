"""Sandboxed runs of the table load and maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.jobs import (
    backfill,
    compaction,
    drop_stores,
    history,
    load,
    revisions,
    scheduled,
    screening,
    summaries,
    upkeep,
    withdrawal,
)
from colophon.jobs.ledgered_table import LedgeredTable
from colophon.operators.cleansing import flatten_key_arrays
from colophon.plans.trial import Sandbox, stage_dump_files, trial_database
from colophon.schema import BOOKS_SCHEMA
from colophon.sources import books_table, dump
from colophon.sources.catalogue import Catalogue
from colophon.sources.workspace import create_work_dir

# IDs of the drops that the withdrawal plan rolls back.
FAULTY_DROPS = (14, 23)

# New thresholds for the backfill plan, and new fields for the schema evolution plan.
CHANGED_LIMITS = backfill.Limits(page_threshold=48, first_year=1900, last_year=2023)
ADDITIONAL_FIELDS = "record_key string, subjects array<string>, in_print boolean"


def _copy_stored_books(catalogue: Catalogue, sandbox: Sandbox) -> None:
    books_table.create_books_table(catalogue.spark, sandbox.table, sandbox.location)
    books_table.append_books(catalogue.books(), sandbox.table)


def _get_ledgered_table(spark: SparkSession, sandbox: Sandbox) -> LedgeredTable:
    return LedgeredTable(spark, sandbox.table, sandbox.location, sandbox.state)


def _split_into_batches(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the records into ``num_batches`` batches of consecutive drops."""
    ids = drop_stores.drop_ids(records)
    id_batches = (
        ids[i * len(ids) // num_batches : (i + 1) * len(ids) // num_batches]
        for i in range(num_batches)
    )
    return [records.filter(F.col("drop_id").isin(id_batch)) for id_batch in id_batches]


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the dump files, flattening authors and languages to key strings."""
    return flatten_key_arrays(
        dump.read_dump(spark, stage_dump_files(Catalogue(spark, folder)))
    )


def create_books_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register an external table over the stored books' files and return its rows."""
    with trial_database(spark) as sandbox:
        books_table.attach_books_table(
            spark, sandbox.table, Catalogue(spark, folder).books_path
        )
        return spark.table(sandbox.table)


def append_books(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored books to a new table and return its rows."""
    with trial_database(spark) as sandbox:
        _copy_stored_books(Catalogue(spark, folder), sandbox)
        return spark.table(sandbox.table)


def load_dump_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump files into a new table and return its rows."""
    with trial_database(spark) as sandbox:
        load.load_dump(
            spark,
            stage_dump_files(Catalogue(spark, folder)),
            sandbox.table,
            sandbox.location,
        )
        return spark.table(sandbox.table)


def append_dump_to_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incoming books to a copy of the books table and return its rows."""
    catalogue = Catalogue(spark, folder)
    with trial_database(spark) as sandbox:
        _copy_stored_books(catalogue, sandbox)
        load.load_records(catalogue.records(), sandbox.table, sandbox.location)
        return spark.table(sandbox.table)


def merge_new_books(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming books into a copy of the books table and return the newly inserted rows."""
    catalogue = Catalogue(spark, folder)
    with trial_database(spark) as sandbox:
        _copy_stored_books(catalogue, sandbox)
        return load.merge_records(catalogue.records(), sandbox.table, sandbox.location)


def scheduled_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load all listed drops into a new table and report what each 12-hourly run adds."""
    catalogue = Catalogue(spark, folder)
    with trial_database(spark) as sandbox:
        scheduled.load_due_drops(
            catalogue.records(),
            catalogue.drops(),
            sandbox.table,
            sandbox.location,
            sandbox.state,
        )
        return scheduled.build_run_report(spark, sandbox.state)


def hold_suspect_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Report which drops are loaded into a new table and which are quarantined, with reasons.

    The load runs twice, and the second run receives none of the first run's records.
    """
    with trial_database(spark) as sandbox:
        for batch_df in _split_into_batches(Catalogue(spark, folder).records(), 2):
            screening.screen_and_load_drops(
                _get_ledgered_table(spark, sandbox), batch_df, f"{sandbox.folder}/held"
            )
        return screening.read_drop_verdicts(spark, sandbox.state)


def maintain_loaded_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger and table row count after two loads with maintenance and a no-op rerun."""
    catalogue = Catalogue(spark, folder)
    records = catalogue.records()
    drops = catalogue.drops()
    median_landed_at = drops.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    with trial_database(spark) as sandbox:
        _copy_stored_books(catalogue, sandbox)
        target_args = (sandbox.table, sandbox.location, sandbox.state)
        for run_time in (median_landed_at, None):
            scheduled.load_due_drops(records, drops, *target_args, run_time)
            upkeep.maintain_table(_get_ledgered_table(spark, sandbox))
        scheduled.load_due_drops(records, drops, *target_args)
        table_rows = (
            F.lit(spark.table(sandbox.table).count()).cast("long").alias("table_rows")
        )
        loaded_drops = scheduled.read_loaded_drops(spark, sandbox.state)
        return loaded_drops.select(
            "drop_id", "file_name", "record_count", "book_count", table_rows
        )


def withdraw_loaded_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books table after loading all drops and rolling back the faulty ones."""
    catalogue = Catalogue(spark, folder)
    records = catalogue.records()
    with trial_database(spark) as sandbox:
        _copy_stored_books(catalogue, sandbox)
        table = _get_ledgered_table(spark, sandbox)
        scheduled.load_drops(table, records, records.select("drop_id").distinct())
        withdrawal.withdraw_drops(table, records, FAULTY_DROPS)
        return spark.table(sandbox.table)


def backfill_changed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books table after loading incoming books and backfilling with new thresholds."""
    catalogue = Catalogue(spark, folder)
    records = catalogue.records()
    with trial_database(spark) as sandbox:
        _copy_stored_books(catalogue, sandbox)
        load.load_records(records, sandbox.table, sandbox.location)
        table = _get_ledgered_table(spark, sandbox)
        quarantine_dir = f"{sandbox.folder}/set-aside"
        backfill.backfill_table(
            table, records, backfill.Limits(), CHANGED_LIMITS, quarantine_dir
        )
        return spark.table(sandbox.table)


def widen_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the books table after adding three dump fields to its schema and loading the dump."""
    catalogue = Catalogue(spark, folder)
    with trial_database(spark) as sandbox:
        _copy_stored_books(catalogue, sandbox)
        books_table.add_columns(spark, sandbox.table, ADDITIONAL_FIELDS)
        load.load_dump(
            spark, stage_dump_files(catalogue), sandbox.table, sandbox.location
        )
        return spark.table(sandbox.table)


def maintain_derived_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four stores' metrics after three out-of-order runs, maintenance and a full replay."""
    records = Catalogue(spark, folder).records()
    stores_dir = create_work_dir(spark, "stores")
    early_df, middle_df, late_df = _split_into_batches(records, 3)
    for batch_df in (middle_df, early_df, late_df):
        drop_stores.update_stores(batch_df, stores_dir)
        upkeep.maintain_stores(spark, stores_dir)
    drop_stores.update_stores(records, stores_dir)
    return drop_stores.read_store_metrics(spark, stores_dir)


def record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's version history, merging the first drop last as late-arriving data."""
    records = Catalogue(spark, folder).records()
    table_path = create_work_dir(spark, "history")
    first_drop_id = F.lit(records.agg(F.min("drop_id")).first()[0])
    history.merge_history(records.filter(F.col("drop_id") > first_drop_id), table_path)
    history.merge_history(records.filter(F.col("drop_id") == first_drop_id), table_path)
    return history.read_record_versions(spark, table_path).select(
        "record_key",
        "version",
        "from_drop_id",
        "to_drop_id",
        "record_id",
        "latest_revision",
        "title",
        "number_of_pages",
        "publish_date",
    )


def compact_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return a compacted, deduplicated copy of the books table."""
    with trial_database(spark) as sandbox:
        compacted_table = f"{sandbox.table}_compacted"
        books_table.attach_books_table(
            spark, sandbox.table, Catalogue(spark, folder).books_path
        )
        compaction.compact_books_table(
            spark, sandbox.table, compacted_table, sandbox.location
        )
        # Read by path: a partitioned table needs its catalog entry, which is dropped before evaluation.
        return spark.read.schema(BOOKS_SCHEMA).parquet(
            books_table.get_table_location(spark, compacted_table)
        )


def upsert_latest_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first drop, upsert the later drops and return the current version of each record."""
    records = Catalogue(spark, folder).records()
    table_path = create_work_dir(spark, "current-records")
    first_drop_id = F.lit(records.agg(F.min("drop_id")).first()[0])
    revisions.upsert_revisions(
        records.filter(F.col("drop_id") == first_drop_id), table_path
    )
    revisions.upsert_revisions(
        records.filter(F.col("drop_id") > first_drop_id), table_path
    )
    return revisions.current_records(spark, table_path).select(
        "record_key",
        "record_id",
        "drop_id",
        "latest_revision",
        "title",
        "number_of_pages",
        "publish_date",
    )


def refresh_author_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-author summary of stored books after refreshing it with the incoming books."""
    catalogue = Catalogue(spark, folder)
    summary_path = create_work_dir(spark, "author-summary")
    summaries.create_author_summary(catalogue.books(), summary_path)
    summaries.refresh_author_summary(
        catalogue.records(), summary_path, catalogue.records_path
    )
    return summaries.author_summary(spark, summary_path)
