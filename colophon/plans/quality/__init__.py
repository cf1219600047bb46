"""Data quality checks and metrics for the dump and the books table."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs import quarantine
from colophon.operators import isbns, lines, pages, profiling, repeats
from colophon.sources.catalogue import Catalogue
from colophon.sources.workspace import create_work_dir


def fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records with a person's name, to assess whether names could replace author IDs."""
    return profiling.count_populated_fields(Catalogue(spark, folder).records())


def field_fill_by_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw field's fill rate per drop, to detect fields that stop being populated."""
    return profiling.compute_fill_rates_by_drop(Catalogue(spark, folder).records())


def rule_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records each cleansing rule rejects, both independently and in sequence."""
    return profiling.count_rule_rejections(Catalogue(spark, folder).records())


def unparsed_date_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the patterns of publish dates whose year cannot be parsed."""
    return profiling.profile_unparsed_dates(Catalogue(spark, folder).records())


def recoverable_books(spark: SparkSession, folder: str) -> DataFrame:
    """Find rejected records recoverable with additional date formats or their copyright year."""
    return profiling.find_recoverable_books(Catalogue(spark, folder).records())


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 20 records per drop."""
    sample_df = profiling.review_sample(Catalogue(spark, folder).records())
    return sample_df.select("record_id", "drop_id", "title", "publish_date")


def quarantine_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid records and return them with their rejection reasons."""
    output_path = f"{create_work_dir(spark, 'quarantine')}/records"
    rejected_df = quarantine.quarantine_records(
        Catalogue(spark, folder).records(), output_path
    )
    return rejected_df.select("record_id", "drop_id", "reasons")


def drop_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank, malformed and mistyped lines per drop while quarantining them."""
    catalogue = Catalogue(spark, folder)
    bad_lines_path = f"{create_work_dir(spark, 'quarantine')}/lines"
    return quarantine.audit_lines(catalogue.lines(), catalogue.drops(), bad_lines_path)


def dump_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types observed in the dump lines."""
    return lines.profile_field_types(Catalogue(spark, folder).lines())


def redelivered_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find drops that fully or partially duplicate the lines of an earlier drop."""
    return lines.redelivered_drops(Catalogue(spark, folder).lines())


def additions_only_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find record keys delivered more than once, whether unchanged or updated."""
    return repeats.find_duplicate_keys(Catalogue(spark, folder).records())


def revised_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often later versions of a record populate, clear or modify each field."""
    return repeats.count_field_changes(Catalogue(spark, folder).records())


def load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the books in each drop that are new, duplicated or already in the books table."""
    catalogue = Catalogue(spark, folder)
    return repeats.preview_load(catalogue.records(), catalogue.books())


def isbn_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find ISBNs in the records that are empty, are malformed or have an invalid check digit."""
    return isbns.find_invalid_isbns(Catalogue(spark, folder).records())


def stored_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored books that violate the load rules and those that are duplicates."""
    return repeats.audit_stored_table(Catalogue(spark, folder).books())


def page_count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored books with implausibly high page counts for their publish year."""
    return pages.page_count_outliers(Catalogue(spark, folder).books())
