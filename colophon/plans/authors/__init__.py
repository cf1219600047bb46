"""Reports on author identity, publishing history and co-authorship."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import authors, coauthors, identities, segments
from colophon.sources.catalogue import Catalogue


def author_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List the authors of stored books, with names from the dump where available."""
    catalogue = Catalogue(spark, folder)
    return authors.build_author_directory(catalogue.books(), catalogue.records())


def top_authors_all_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the authors with the most books in the raw records, including co-author credits."""
    return authors.top_authors_all_credits(Catalogue(spark, folder).records())


def top_authors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five authors per year by stored book count."""
    return authors.top_authors_per_year(Catalogue(spark, folder).books())


def author_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each author's career span, active years and longest streak of consecutive years."""
    return authors.summarise_author_careers(Catalogue(spark, folder).books())


def new_and_returning_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Count each year's new authors and those who also published in the previous year."""
    return authors.count_new_and_returning_authors(Catalogue(spark, folder).books())


def author_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster authors into eight segments by book count, mean page count and mean publish year."""
    return segments.cluster_authors(Catalogue(spark, folder).books())


def coauthor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count collaborations for each pair of co-authors."""
    return coauthors.count_coauthor_pairs(Catalogue(spark, folder).records())


def coauthor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return coauthors.coauthor_groups(Catalogue(spark, folder).records())


def coauthor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's PageRank in the co-authorship graph."""
    return coauthors.compute_coauthor_pagerank(Catalogue(spark, folder).records())


def merge_split_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each author id to a canonical identity with a combined book count."""
    catalogue = Catalogue(spark, folder)
    return identities.merge_split_authors(catalogue.records(), catalogue.books())
