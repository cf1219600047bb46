"""Duplicate detection, deduplication and revision tracking for records and books."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.ranking import top_k_per_group
from colophon.functions.rules import Rules, book_rules, fails
from colophon.functions.values import is_non_empty, row_digest
from colophon.operators.cleansing import build_books
from colophon.schema import BOOKS_SCHEMA, RAW_RECORD_SCHEMA


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find duplicate record keys and classify each as ``repeat`` or ``update`` in ``verdict``.

    The plain load assumes that drops are append-only. Every returned row violates that assumption.
    """
    key_stats = (
        records.dropna(subset="record_key")
        .groupBy("record_key")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_distinct(row_digest(RAW_RECORD_SCHEMA.names)).alias(
                "version_count"
            ),
            F.min("drop_id").alias("first_drop_id"),
            F.max("drop_id").alias("last_drop_id"),
        )
    )
    duplicate_type = F.when(F.col("version_count") == 1, "repeat").otherwise("update")
    return key_stats.filter(F.col("delivery_count") > 1).withColumn(
        "verdict", duplicate_type
    )


def _version_sort_key() -> Column:
    """Return the sort key for record versions: revision (nulls lowest), then record id."""
    return F.struct("latest_revision", "record_id")


def get_latest_revisions(records: DataFrame) -> DataFrame:
    """Return the full row of the latest version for each non-null record key."""
    keyed_records = records.dropna(subset="record_key")
    return top_k_per_group(
        keyed_records, ["record_key"], [_version_sort_key().desc()], 1
    ).drop("place")


def get_newer_revisions(records: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest revisions whose key is missing or has an older version in ``current``."""
    current_versions = current.select("record_key", _version_sort_key().alias("known"))
    return (
        get_latest_revisions(records)
        .join(current_versions, "record_key", "left")
        .filter(F.col("known").isNull() | (_version_sort_key() > F.col("known")))
        .select(*records.columns)
    )


def count_field_changes(records: DataFrame) -> DataFrame:
    """Count, per raw field, the records where a later version populated, cleared or changed it.

    Compares each record's earliest and latest versions, showing what goes stale in an append-only
    table. Fields are shuffled as hashes, with null for unpopulated fields.
    """
    field_hashes = F.array(
        *(
            F.when(is_non_empty(field), F.xxhash64(F.to_json(F.array(field.name))))
            for field in RAW_RECORD_SCHEMA
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_records = (
        records.dropna(subset="record_key")
        .withColumn("hashes", field_hashes)
        .groupBy("record_key")
        .agg(
            F.min_by("hashes", _version_sort_key()).alias("old"),
            F.max_by("hashes", _version_sort_key()).alias("new"),
        )
        .filter(old != new)
    )
    return (
        changed_records.select(
            F.inline(
                F.arrays_zip(F.lit(RAW_RECORD_SCHEMA.names).alias("field"), old, new)
            )
        )
        .filter(~old.eqNullSafe(new))
        .groupBy("field")
        .agg(
            F.count_if(old.isNull()).alias("filled_count"),
            F.count_if(new.isNull()).alias("emptied_count"),
            F.count_if(old != new).alias("altered_count"),
        )
    )


def preview_load(
    records: DataFrame, stored: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Count the already stored, duplicate and new books in each drop.

    A book missing from the table counts as new once, in its first drop, and then as a duplicate.
    A plain load would append all ``book_count`` rows; a merge inserts ``new_count``.
    """
    digest = row_digest(BOOKS_SCHEMA.names).alias("digest")
    incoming_counts = (
        build_books(records, rules, keep=["drop_id"])
        .groupBy(digest, "drop_id")
        .agg(F.count("*").alias("copies"))
        .withColumn("first_drop", F.min("drop_id").over(Window.partitionBy("digest")))
    )
    stored_digests = stored.select(digest, F.lit(True).alias("is_stored")).distinct()
    is_stored = F.col("is_stored").isNotNull()
    book_count = F.sum("copies")
    stored_count = F.sum(F.when(is_stored, F.col("copies")).otherwise(0))
    new_count = F.count_if(~is_stored & (F.col("drop_id") == F.col("first_drop")))
    return (
        incoming_counts.join(stored_digests, "digest", "left")
        .groupBy("drop_id")
        .agg(
            book_count.alias("book_count"),
            stored_count.alias("stored_count"),
            (book_count - stored_count - new_count).alias("repeat_count"),
            new_count.alias("new_count"),
        )
    )


def find_missing_books(books: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct books that match no stored row. The stored side shuffles only digests."""
    digest = row_digest(BOOKS_SCHEMA.names).alias("digest")
    candidates = books.select(digest, *books.columns).dropDuplicates(["digest"])
    return candidates.join(
        stored.select(digest).distinct(), "digest", "left_anti"
    ).drop("digest")


def audit_stored_table(books: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return one row counting load rule violations and duplicate rows in the stored books.

    ``rules`` must contain ``title``, ``pages`` and ``year``.
    """
    rules = book_rules() if rules is None else rules
    bad_title, bad_pages, bad_year = (
        fails(rules[name]) for name in ("title", "pages", "year")
    )
    author_id = F.coalesce("author_id", F.lit(""))
    return books.agg(
        F.count("*").alias("row_count"),
        F.count_if(bad_title).alias("bad_titles"),
        F.count_if(bad_pages).alias("bad_pages"),
        F.count_if(bad_year).alias("bad_years"),
        F.count_if(bad_title | bad_pages | bad_year).alias("bad_rows"),
        F.count_if(author_id == "").alias("no_author"),
        F.count_if(author_id.contains("/")).alias("prefixed_authors"),
        (F.count("*") - F.count_distinct(row_digest(BOOKS_SCHEMA.names))).alias(
            "surplus_copies"
        ),
    )
