"""Genre reports. A book counts once per genre, even if it lists that genre more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.distributed.pairs import count_pairs
from colophon.distributed.ranking import top_with_ties
from colophon.functions.dates import decade_of
from colophon.functions.text import folded
from colophon.functions.values import distinct_elements
from colophon.operators.questions import TOP_K
from colophon.sources.workspace import ensure_checkpointed


def _count_books_per_genre_list(books: DataFrame, *group_cols: Column) -> DataFrame:
    """Pre-aggregate ``book_count`` by genre list, as there are far fewer lists than books."""
    return (
        books.groupBy(*group_cols, "genres")
        .agg(F.count("*").alias("book_count"))
        .withColumn("genres", distinct_elements(F.col("genres")))
        .filter(F.size("genres") > 0)
    )


def _count_books_per_genre(genre_lists: DataFrame, *group_cols: str) -> DataFrame:
    return (
        genre_lists.withColumn("genre", F.explode("genres"))
        .groupBy(*group_cols, "genre")
        .agg(F.sum("book_count").alias("book_count"))
    )


def get_top_normalized_genres(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the normalized genres with the ``k`` highest book counts, including ties.

    Normalization merges spellings that differ only in case, spacing or punctuation.
    """
    genre_lists = _count_books_per_genre_list(books)
    normalized = genre_lists.withColumn(
        "genres", F.array_distinct(F.transform("genres", folded))
    )
    genre_counts = _count_books_per_genre(normalized).filter(F.col("genre") != "")
    spelling_counts = (
        _count_books_per_genre(genre_lists)
        .groupBy(folded(F.col("genre")).alias("genre"))
        .agg(F.count("*").alias("spelling_count"))
    )
    return top_with_ties(genre_counts, "book_count", k).join(spelling_counts, "genre")


def genre_share_by_decade(books: DataFrame) -> DataFrame:
    """Return each genre's share of books per decade, along with its share in the previous decade.

    The previous share is 0 if the genre was absent then, and null if that decade has no books.
    """
    dated_books = books.dropna(subset="publish_year")
    genre_lists = ensure_checkpointed(
        _count_books_per_genre_list(
            dated_books, decade_of(F.col("publish_year")).alias("decade")
        )
    )

    def lag_one_decade(value_col: str, *partition_cols: str) -> Column:
        decade_window = Window.partitionBy(*partition_cols).orderBy(
            F.col("decade").cast("long")
        )
        return F.max(value_col).over(decade_window.rangeBetween(-10, -10))

    decade_totals = (
        genre_lists.groupBy("decade")
        .agg(F.sum("book_count").alias("total"))
        .withColumn("previous_total", lag_one_decade("total"))
    )
    genre_counts = _count_books_per_genre(genre_lists, "decade").withColumn(
        "previous_count", F.coalesce(lag_one_decade("book_count", "genre"), F.lit(0))
    )
    return join_lookup(genre_counts, decade_totals, ["decade"]).select(
        "decade",
        "genre",
        "book_count",
        (F.col("book_count") / F.col("total")).alias("book_share"),
        (F.col("previous_count") / F.col("previous_total")).alias("previous_share"),
    )


def longest_books_per_genre(books: DataFrame) -> DataFrame:
    """Return the books with the most pages in each genre, including ties.

    Joins on the maximum because a ranking window would send all of a genre's ties to one task.
    """
    book_genres = books.dropna(subset="number_of_pages").select(
        F.explode(distinct_elements(F.col("genres"))).alias("genre"),
        "title",
        "author_id",
        "number_of_pages",
    )
    max_pages = book_genres.groupBy("genre").agg(
        F.max("number_of_pages").alias("number_of_pages")
    )
    longest_books = join_lookup(
        book_genres, max_pages, ["genre", "number_of_pages"], "left_semi"
    )
    return longest_books.select(*book_genres.columns)


def genre_pairs(books: DataFrame) -> DataFrame:
    """Return co-occurring genre pairs with their ``lift``, which is 1 for independent genres."""
    genre_lists = ensure_checkpointed(_count_books_per_genre_list(books))
    total = genre_lists.agg(F.sum("book_count")).scalar().cast("double")
    genre_counts = _count_books_per_genre(genre_lists)
    pairs = count_pairs(genre_lists, F.col("genres"), weight=F.col("book_count"))
    pairs = pairs.toDF("genre_a", "genre_b", "book_count")
    pairs = join_lookup(pairs, genre_counts.toDF("genre_a", "count_a"), ["genre_a"])
    pairs = join_lookup(pairs, genre_counts.toDF("genre_b", "count_b"), ["genre_b"])
    lift = (
        F.col("book_count")
        * total
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return pairs.select("genre_a", "genre_b", "book_count", lift.alias("lift"))
