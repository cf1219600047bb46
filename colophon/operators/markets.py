"""Reports by country, publisher and language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.ranking import top_k_per_group
from colophon.functions.values import distinct_elements
from colophon.operators.questions import TOP_K


def top_publishers_per_country(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each country's top ``k`` publishers by book count, with their share of its books."""
    books_with_country = books.dropna(subset="publish_country")
    counts = (
        books_with_country.withColumn(
            "publisher", F.explode(distinct_elements(F.col("publishers")))
        )
        .groupBy("publish_country", "publisher")
        .agg(F.count("*").alias("book_count"))
    )
    order_by = [F.desc("book_count"), F.col("publisher")]
    top_publishers = top_k_per_group(counts, ["publish_country"], order_by, k)
    totals = books_with_country.groupBy("publish_country").agg(
        F.count("*").alias("total")
    )
    return top_publishers.join(totals, "publish_country").select(
        "publish_country",
        "place",
        "publisher",
        "book_count",
        (F.col("book_count") / F.col("total")).alias("book_share"),
    )


def compute_country_language_totals(books: DataFrame) -> DataFrame:
    """Count books and distinct authors over a cube of country and language.

    ``grain`` is ``both``, ``country``, ``language`` or ``all``. A book counts for each of its
    languages, but only once in totals that are not grouped by language.
    """
    country = F.col("publish_country")
    null_string = F.lit(None).cast("string")

    def build_key(
        grain: str, country: Column = null_string, language: Column = null_string
    ) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            country.alias("publish_country"),
            language.alias("language"),
        )

    # An author's books tend to share a country and languages, so pre-aggregating leaves few rows.
    books_per_author = books.groupBy("publish_country", "languages", "author_id").agg(
        F.count("*").alias("books")
    )
    distinct_langs = distinct_elements(F.col("languages"))
    languages = F.when(F.size(distinct_langs) > 0, distinct_langs).otherwise(
        F.array(null_string)
    )
    grouping_keys = F.concat(
        F.array(build_key("all"), build_key("country", country)),
        F.transform(
            languages, lambda language: build_key("language", language=language)
        ),
        F.transform(languages, lambda language: build_key("both", country, language)),
    )
    exploded = books_per_author.select(F.inline(grouping_keys), "author_id", "books")
    # Ensure the grand total row exists even when the input is empty.
    zero_row = books.sparkSession.range(1).select(
        F.inline(F.array(build_key("all"))),
        null_string.alias("author_id"),
        F.lit(0).alias("books"),
    )
    return (
        exploded.unionByName(zero_row)
        .groupBy("grain", "publish_country", "language")
        .agg(
            F.sum("books").alias("book_count"),
            F.count_distinct("author_id").alias("author_count"),
        )
    )
