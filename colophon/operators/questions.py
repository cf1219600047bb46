"""Queries that answer the six catalogue questions for any DataFrame of books.

1. Which books have a phrase in their title?
2. Which book has the most pages?
3. Which authors have the most books?
4. Which genres have the most books?
5. How many pages does a book have on average?
6. How many authors published in each year?

Questions 2 to 4 have two variants: one breaks ties deterministically, the other keeps all ties.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.ranking import top_rows, top_with_ties
from colophon.functions.text import contains_phrase

DEFAULT_PHRASE = "harry potter"
TOP_K = 5
QUESTIONS = (1, 2, 3, 4, 5, 6)

# All book columns read by these queries.
QUESTION_COLUMNS = ("title", "number_of_pages", "author_id", "genres", "publish_year")


def search_titles(books: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Return books whose title contains the phrase, using a literal, case-insensitive match."""
    return books.filter(contains_phrase(F.col("title"), phrase))


def longest_book(books: DataFrame) -> DataFrame:
    """Return the book with the most pages, breaking ties by ascending title."""
    page_counts = books.select("title", "number_of_pages").dropna(
        subset="number_of_pages"
    )
    return top_rows(page_counts, "number_of_pages", "title", 1)


def longest_books(books: DataFrame) -> DataFrame:
    """Return all books tied for the highest page count."""
    max_pages = books.agg(F.max("number_of_pages")).scalar()
    return books.filter(F.col("number_of_pages") == max_pages).select(
        "title", "number_of_pages"
    )


def count_books_per_author(books: DataFrame) -> DataFrame:
    """Count books per main author. Books without an author are grouped under null."""
    return books.groupBy("author_id").agg(F.count("*").alias("book_count"))


def top_authors(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` authors by descending book count, breaking ties by id."""
    return top_rows(count_books_per_author(books), "book_count", "author_id", k)


def top_authors_ranked(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return all authors with one of the ``k`` highest book counts, including ties."""
    return top_with_ties(count_books_per_author(books), "book_count", k)


def explode_genres(books: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per element, added as the ``genre`` column."""
    return books.withColumn("genre", F.explode("genres"))


def books_per_genre(books: DataFrame) -> DataFrame:
    """Count occurrences of each genre by exact spelling, including duplicates and nulls."""
    return explode_genres(books).groupBy("genre").agg(F.count("*").alias("book_count"))


def top_genres(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` genres by descending book count, breaking ties by name."""
    return top_rows(books_per_genre(books), "book_count", "genre", k)


def top_genres_ranked(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return all genres with one of the ``k`` highest book counts, including ties."""
    return top_with_ties(books_per_genre(books), "book_count", k)


def integer_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` truncated toward zero. Integer division is exact at any size."""
    return F.call_function("div", total, count).cast("int")


def average_pages(books: DataFrame) -> DataFrame:
    """Return one row with the truncated mean page count, or null if no book has a page count."""
    mean = integer_mean(F.sum("number_of_pages"), F.count("number_of_pages"))
    return books.agg(mean.alias("average_pages"))


def count_authors_per_year(books: DataFrame) -> DataFrame:
    """Return the exact number of distinct main authors per publish year."""
    return books.groupBy("publish_year").agg(
        F.count_distinct("author_id").alias("author_count")
    )


def build_yearly_author_report(books: DataFrame, years: int | None = None) -> DataFrame:
    """Return ``count_authors_per_year``, latest year first, limited to ``years`` rows if given."""
    report = count_authors_per_year(books).orderBy(F.desc("publish_year"))
    return report if years is None else report.limit(years)


def validate_question_numbers(numbers: Sequence[int]) -> None:
    """Raise ``ValueError`` if ``numbers`` is empty or contains an unknown question number."""
    if not numbers or any(number not in QUESTIONS for number in numbers):
        raise ValueError(f"questions are numbered 1 to 6, but got {list(numbers)}")


def answer_questions(
    books: DataFrame,
    numbers: Sequence[int] = QUESTIONS,
    phrase: str = DEFAULT_PHRASE,
    keep_ties: bool = True,
) -> DataFrame:
    """Union the selected answers into one report of ``question``, ``label`` and ``amount``."""
    validate_question_numbers(numbers)
    queries = {
        1: lambda: search_titles(books, phrase).select("title", "number_of_pages"),
        2: lambda: longest_books(books) if keep_ties else longest_book(books),
        3: lambda: top_authors_ranked(books) if keep_ties else top_authors(books),
        4: lambda: top_genres_ranked(books) if keep_ties else top_genres(books),
        5: lambda: average_pages(books).select(F.lit(None), "average_pages"),
        6: lambda: count_authors_per_year(books),
    }
    sections = (
        _to_report_section(number, queries[number]()) for number in sorted(set(numbers))
    )
    return reduce(DataFrame.unionByName, sections)


def sort_answers(answers: DataFrame) -> DataFrame:
    """Sort the report by question, then by descending amount (descending year for question 6)."""
    year = F.when(F.col("question") == 6, F.col("label").try_cast("int"))
    return answers.orderBy(
        "question", year.desc(), F.desc("amount"), F.asc_nulls_last("label")
    )


def _to_report_section(number: int, answer: DataFrame) -> DataFrame:
    return answer.toDF("label", "amount").select(
        F.lit(number).alias("question"),
        F.col("label").cast("string"),
        F.col("amount").cast("long"),
    )
