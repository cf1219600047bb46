"""Plans for sketch-based aggregates and missing-value imputation, with error estimates."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import predictions, sketches
from colophon.plans.trial import build_drop_summaries
from colophon.sources.catalogue import Catalogue


def approx_authors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct author count per year in the books table."""
    return sketches.approx_authors_per_year(Catalogue(spark, folder).books())


def approx_author_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative distinct authors after each drop from one stored sketch per drop."""
    return sketches.estimate_author_growth(
        build_drop_summaries(Catalogue(spark, folder))
    )


def approx_page_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and upper tail of page counts per decade."""
    return sketches.approx_page_quantiles(Catalogue(spark, folder).books())


def approx_frequent_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find authors who account for at least 0.5% of the stored books."""
    return sketches.approx_frequent_authors(Catalogue(spark, folder).books())


def predict_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre for each record that has none."""
    return predictions.predict_missing_genres(Catalogue(spark, folder).records())


def predict_missing_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a language for each record that has none."""
    return predictions.predict_missing_language(Catalogue(spark, folder).records())


def predict_missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a page count for each record where it is missing or invalid."""
    return predictions.predict_missing_pages(Catalogue(spark, folder).records())


def estimate_missing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a year for each record whose date is missing, unparseable or in the future."""
    return predictions.estimate_missing_year(Catalogue(spark, folder).records())
