"""Exact statistics on page counts.

Statistics are computed from a histogram. A year has billions of books but only thousands of
distinct page counts, so no task has to hold or sort all of a year's books.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup

# A book is an outlier beyond this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 3


def _build_page_histogram(books: DataFrame) -> DataFrame:
    """Count ``books`` by year and page count, with running (``up_to``) and yearly totals."""
    year_window = Window.partitionBy("publish_year")
    return (
        books.dropna(subset="number_of_pages")
        .groupBy("publish_year", F.col("number_of_pages").alias("pages"))
        .agg(F.count("*").alias("books"))
        .withColumn("up_to", F.sum("books").over(year_window.orderBy("pages")))
        .withColumn("total", F.sum("books").over(year_window))
    )


def _min_pages_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("pages"))).cast("long")


def compute_page_stats_per_year(books: DataFrame) -> DataFrame:
    """Return the book count and the min, max, mean and exact median page count per year."""
    median_low = _min_pages_where(F.col("up_to") * 2 >= F.col("total"))
    median_high = _min_pages_where(F.col("up_to") * 2 > F.col("total"))
    total_pages = F.sum(F.col("pages").cast("double") * F.col("books"))
    return (
        _build_page_histogram(books)
        .groupBy("publish_year")
        .agg(
            F.sum("books").alias("book_count"),
            F.min("pages").alias("min_pages"),
            F.max("pages").alias("max_pages"),
            (total_pages / F.sum("books")).alias("mean_pages"),
            ((median_low + median_high) / 2).alias("median_pages"),
        )
    )


def page_count_outliers(
    books: DataFrame, iqr_multiplier: int = IQR_MULTIPLIER
) -> DataFrame:
    """Return books whose page count exceeds their year's upper IQR fence, with that ``fence``."""
    dated_books = books.select(
        "title", "author_id", "publish_year", "number_of_pages"
    ).dropna(subset=["publish_year", "number_of_pages"])
    q1 = _min_pages_where(F.col("up_to") * 4 >= F.col("total"))
    q3 = _min_pages_where(F.col("up_to") * 4 >= F.col("total") * 3)
    fence = q3 + iqr_multiplier * (q3 - q1)
    fences = (
        _build_page_histogram(dated_books)
        .groupBy("publish_year")
        .agg(fence.alias("fence"))
    )
    joined = join_lookup(dated_books, fences, ["publish_year"])
    return joined.filter(F.col("number_of_pages") > F.col("fence")).select(
        *dated_books.columns, "fence"
    )
