"""Plans for matching all user search phrases against the stored titles."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import ranked_search, search
from colophon.sources.catalogue import Catalogue


def phrase_search_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count books and authors per search phrase using literal title matching."""
    catalogue = Catalogue(spark, folder)
    return search.phrase_search_counts(catalogue.books(), catalogue.phrases())


def ranked_title_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten titles most relevant to the terms in each search phrase."""
    catalogue = Catalogue(spark, folder)
    return ranked_search.ranked_title_search(catalogue.books(), catalogue.phrases())
