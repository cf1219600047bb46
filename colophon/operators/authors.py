"""Author reports. Pre-aggregating by author and year limits skew from prolific authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.ranking import top_k_per_group, top_with_ties
from colophon.functions.keys import AUTHOR_PREFIX, credited_author_ids, main_author_id
from colophon.functions.rules import Rules
from colophon.operators.cleansing import get_accepted_records
from colophon.operators.questions import TOP_K, count_books_per_author
from colophon.sources.workspace import ensure_checkpointed


def filter_author_records(records: DataFrame) -> DataFrame:
    """Return the author records, with ``author_id`` extracted from the record key."""
    key = F.col("record_key")
    return records.filter(key.startswith(AUTHOR_PREFIX)).withColumn(
        "author_id", F.substr(key, F.lit(len(AUTHOR_PREFIX) + 1))
    )


def get_latest_author_names(records: DataFrame) -> DataFrame:
    """Return each author's ``name`` (or ``personal_name``) from the latest record that has one."""
    author_name = F.coalesce(
        F.nullif("name", F.lit("")), F.nullif("personal_name", F.lit(""))
    )
    return (
        filter_author_records(records)
        .filter(author_name.isNotNull())
        .groupBy("author_id")
        .agg(
            F.max_by(author_name, F.struct("latest_revision", "record_id")).alias(
                "author_name"
            )
        )
    )


def build_author_directory(books: DataFrame, records: DataFrame) -> DataFrame:
    """Return every author in ``books`` with their book count and name, if the dump has one."""
    counts = count_books_per_author(books.dropna(subset="author_id"))
    with_names = counts.join(get_latest_author_names(records), "author_id", "left")
    return with_names.select("author_id", "author_name", "book_count")


def top_authors_all_credits(
    records: DataFrame, k: int = TOP_K, rules: Rules | None = None
) -> DataFrame:
    """Return the authors with the ``k`` highest book counts, including co-author credits and ties.

    ``lead_count`` is the number of those books on which the author is listed first.
    """
    credits = get_accepted_records(records, rules).select(
        main_author_id(F.col("authors")).alias("lead"),
        F.explode(credited_author_ids(F.col("authors"))).alias("author_id"),
    )
    counts = credits.groupBy("author_id").agg(
        F.count("*").alias("book_count"),
        F.count_if(F.col("author_id") == F.col("lead")).alias("lead_count"),
    )
    return top_with_ties(ensure_checkpointed(counts), "book_count", k)


def _count_books_per_author_and_year(books: DataFrame) -> DataFrame:
    valid_books = books.dropna(subset=["author_id", "publish_year"])
    return valid_books.groupBy("author_id", "publish_year").agg(
        F.count("*").alias("book_count")
    )


def top_authors_per_year(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` authors by book count for each year, breaking ties by author id."""
    order_by = [F.desc("book_count"), F.col("author_id")]
    ranked = top_k_per_group(
        _count_books_per_author_and_year(books), ["publish_year"], order_by, k
    )
    return ranked.select("publish_year", "place", "author_id", "book_count")


def summarise_author_careers(books: DataFrame) -> DataFrame:
    """Return each author's book count, first and last year, active years and longest streak."""
    # Gaps and islands: year minus row number is constant across consecutive years.
    row_number = F.row_number().over(
        Window.partitionBy("author_id").orderBy("publish_year")
    )
    streaks = (
        _count_books_per_author_and_year(books)
        .withColumn("streak", F.col("publish_year").cast("long") - row_number)
        .groupBy("author_id", "streak")
        .agg(
            F.sum("book_count").alias("book_count"),
            F.min("publish_year").alias("first_year"),
            F.max("publish_year").alias("last_year"),
            F.count("*").alias("years"),
        )
    )
    return streaks.groupBy("author_id").agg(
        F.sum("book_count").alias("book_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum("years").cast("int").alias("active_years"),
        F.max("years").cast("int").alias("longest_streak"),
    )


def count_new_and_returning_authors(books: DataFrame) -> DataFrame:
    """Count active, new, returning (from the previous year) and cumulative authors per year."""
    author_window = Window.partitionBy("author_id").orderBy("publish_year")
    gap = F.col("publish_year").cast("long") - F.lag("publish_year").over(author_window)
    yearly_counts = (
        _count_books_per_author_and_year(books)
        .withColumn("gap", gap)
        .groupBy("publish_year")
        .agg(
            F.count("*").alias("author_count"),
            F.count_if(F.col("gap").isNull()).alias("new_count"),
            F.count_if(F.col("gap") == 1).alias("returning_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    running_total = F.sum("new_count").over(Window.orderBy("publish_year"))
    return yearly_counts.withColumn("authors_so_far", running_total)


def compute_author_totals(books: DataFrame) -> DataFrame:
    """Return each author's book count and first and last year. These aggregates are mergeable."""
    return books.groupBy("author_id").agg(
        F.count("*").alias("book_count"),
        F.min("publish_year").alias("first_year"),
        F.max("publish_year").alias("last_year"),
    )
