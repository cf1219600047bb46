"""Plans for matching editions of a book by ISBN, title tokens or near-duplicate titles."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import editions, isbns
from colophon.sources.catalogue import Catalogue


def isbn_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index stored books by valid ISBN, with the number of titles sharing each ISBN."""
    return isbns.build_isbn_index(Catalogue(spark, folder).books())


def isbn_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster records linked directly or transitively by shared ISBNs."""
    return isbns.isbn_clusters(Catalogue(spark, folder).records())


def works_from_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each author's stored books into works and count the editions per work."""
    return editions.group_editions_into_works(Catalogue(spark, folder).books())


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored titles by the same author that differ by a single typo."""
    return editions.find_near_duplicate_titles(Catalogue(spark, folder).books())
