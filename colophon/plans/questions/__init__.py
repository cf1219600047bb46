"""Plans for the six catalogue queries over raw records, dump files and the books table."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs.load import answer_from_dump, answer_from_table
from colophon.operators import questions
from colophon.operators.cleansing import build_books
from colophon.plans.trial import stage_dump_files, trial_database
from colophon.sources import books_table
from colophon.sources.catalogue import Catalogue

RECENT_BOOKS_BY_COUNTRY = """
    SELECT publish_country,
           count(*) AS book_count,
           count(DISTINCT author_id) AS author_count,
           max(number_of_pages) AS max_pages
    FROM books
    WHERE publish_year >= 2000
    GROUP BY publish_country
"""


def _build_delivered_books(spark: SparkSession, folder: str) -> DataFrame:
    return build_books(Catalogue(spark, folder).records())


def search_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming books with "harry potter" in their title."""
    return questions.search_titles(_build_delivered_books(spark, folder))


def longest_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single incoming book with the highest page count."""
    return questions.longest_book(_build_delivered_books(spark, folder))


def longest_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return all incoming books tied for the highest page count."""
    return questions.longest_books(_build_delivered_books(spark, folder))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five authors by incoming book count."""
    return questions.top_authors(_build_delivered_books(spark, folder))


def top_authors_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return authors with one of the five highest incoming book counts, including ties."""
    return questions.top_authors_ranked(_build_delivered_books(spark, folder))


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five genres by incoming book count."""
    return questions.top_genres(_build_delivered_books(spark, folder))


def top_genres_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return genres with one of the five highest incoming book counts, including ties."""
    return questions.top_genres_ranked(_build_delivered_books(spark, folder))


def average_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean page count of the incoming books."""
    return questions.average_pages(_build_delivered_books(spark, folder))


def yearly_author_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct authors of incoming books per year, sorted by year descending."""
    return questions.build_yearly_author_report(_build_delivered_books(spark, folder))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored book and genre, for tools that do not support arrays."""
    exploded_df = questions.explode_genres(Catalogue(spark, folder).books())
    return exploded_df.select("title", "author_id", "publish_year", "genre")


def books_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored books per author."""
    return questions.count_books_per_author(Catalogue(spark, folder).books())


def books_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored books per genre, without normalizing spellings."""
    return questions.books_per_genre(Catalogue(spark, folder).books())


def authors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distinct author count per year in the books table."""
    return questions.count_authors_per_year(Catalogue(spark, folder).books())


def query_books(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored books published since 2000 by country using Spark SQL."""
    return books_table.query_books(
        Catalogue(spark, folder).books(), RECENT_BOOKS_BY_COUNTRY
    )


def load_and_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Run all six queries against the dump files."""
    return answer_from_dump(spark, stage_dump_files(Catalogue(spark, folder)))


def stored_table_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Run all six queries against the books table."""
    with trial_database(spark) as sandbox:
        books_table.attach_books_table(
            spark, sandbox.table, Catalogue(spark, folder).books_path
        )
        return answer_from_table(spark, sandbox.table)
