"""Plans for each cleansing step and for the full raw-record-to-book pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions import keys, rules
from colophon.functions.dates import ADDITIONAL_FORMATS
from colophon.operators import cleansing, profiling
from colophon.sources.catalogue import Catalogue


def _filter_records_by_rule(
    spark: SparkSession, folder: str, rule: Column
) -> DataFrame:
    return cleansing.with_publish_year(Catalogue(spark, folder).records()).filter(rule)


def has_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that pass the title rule."""
    return _filter_records_by_rule(spark, folder, rules.has_title()).select(
        "record_id", "title"
    )


def has_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that pass the authors rule, with their author counts."""
    valid_df = _filter_records_by_rule(spark, folder, rules.has_authors())
    return valid_df.select("record_id", F.size("authors").alias("author_count"))


def has_publish_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that pass the publish date rule."""
    return _filter_records_by_rule(spark, folder, rules.has_publish_date()).select(
        "record_id", "publish_date"
    )


def pages_above(spark: SparkSession, folder: str) -> DataFrame:
    """Return records with more than 20 pages."""
    return _filter_records_by_rule(spark, folder, rules.has_pages_above()).select(
        "record_id", "number_of_pages"
    )


def published_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return records published from 1950 to 2022."""
    return _filter_records_by_rule(spark, folder, rules.published_between()).select(
        "record_id", "publish_year"
    )


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that pass all four row-level rules."""
    valid_df = cleansing.apply_rules(Catalogue(spark, folder).records())
    return valid_df.select(
        "record_id", "drop_id", "title", "publish_date", "number_of_pages"
    )


def select_book_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Select the record ID and the 14 book fields from each record."""
    return cleansing.select_book_fields(
        Catalogue(spark, folder).records(), keep=["record_id"]
    )


def keys_of(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each record's authors and languages into arrays of key strings."""
    flattened_df = cleansing.flatten_key_arrays(Catalogue(spark, folder).records())
    return flattened_df.select("record_id", "authors", "languages")


def first_author(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's first author key."""
    author_key = keys.first_author(keys.extract_keys(F.col("authors")))
    return (
        Catalogue(spark, folder)
        .records()
        .select("record_id", author_key.alias("author_key"))
    )


def strip_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's first author key and the ID derived by stripping its prefix."""
    author_id = keys.strip_key_prefix(F.col("author_key"))
    return first_author(spark, folder).withColumn("author_id", author_id)


def parse_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct publish date with its parsed year and record count."""
    return profiling.build_year_lookup(Catalogue(spark, folder).records())


def year_from_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the year from each distinct publish date using the additional date formats."""
    return profiling.build_format_lookup(
        Catalogue(spark, folder).records(), ADDITIONAL_FORMATS
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return records that pass the row-level rules, keeping all authors and the raw date string."""
    return cleansing.clean_records(
        Catalogue(spark, folder).records(), keep=["record_id"]
    )


def build_books(spark: SparkSession, folder: str) -> DataFrame:
    """Transform valid records into rows matching the books table schema."""
    return cleansing.build_books(Catalogue(spark, folder).records())


def build_books_own_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Build books with custom rules: years 1900 to 1999, more than 48 pages, authors optional."""
    custom_rules = rules.book_rules(
        ["title", "pages", "year"], page_threshold=48, first_year=1900, last_year=1999
    )
    books = cleansing.build_books(
        Catalogue(spark, folder).records(), custom_rules, keep=["record_id"]
    )
    return books.select(
        "record_id", "title", "number_of_pages", "author_id", "publish_year"
    )
