"""Plans for aggregating stored books by genre, page count, country and language."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import genres, markets, pages
from colophon.sources.catalogue import Catalogue


def top_genres_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top genres by book count after normalizing their spellings."""
    return genres.get_top_normalized_genres(Catalogue(spark, folder).books())


def genre_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's share of books per decade."""
    return genres.genre_share_by_decade(Catalogue(spark, folder).books())


def longest_books_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest books in each genre, including ties."""
    return genres.longest_books_per_genre(Catalogue(spark, folder).books())


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring genre pairs and their lift."""
    return genres.genre_pairs(Catalogue(spark, folder).books())


def page_stats_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, maximum, mean and exact median page count per year."""
    return pages.compute_page_stats_per_year(Catalogue(spark, folder).books())


def top_publishers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five publishers by book count in each country."""
    return markets.top_publishers_per_country(Catalogue(spark, folder).books())


def country_language_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count books and authors by country and language, without double-counting books in totals."""
    return markets.compute_country_language_totals(Catalogue(spark, folder).books())
