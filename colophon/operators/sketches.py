"""Approximate aggregations using small, mergeable sketches, for when exact ones cost too much."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import get_shuffle_partitions
from colophon.functions.dates import decade_of
from colophon.functions.keys import main_author_id

# 2^14 HyperLogLog buckets give a 0.8% standard error in 8 KB and are near-exact at low cardinality.
HLL_LOG_BUCKETS = 14

# Two drops per day for seven days.
DROPS_PER_WEEK = 14

PERCENTILES = (25, 50, 75, 90, 99)

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _hll_sketch(value: Column) -> Column:
    # The sketch ignores empty strings, so prefix every value to have them counted.
    return F.hll_sketch_agg(F.concat(F.lit("#"), value), HLL_LOG_BUCKETS)


def approx_authors_per_year(books: DataFrame) -> DataFrame:
    """Count books exactly and estimate distinct authors per year, without shuffling author ids."""
    return books.groupBy("publish_year").agg(
        F.count("*").alias("book_count"),
        F.hll_sketch_estimate(_hll_sketch(F.col("author_id"))).alias("author_estimate"),
    )


def summarise_drops(records: DataFrame) -> DataFrame:
    """Compute the record count, non-null count and HLL ``sketch`` per drop and ``field``."""
    fields = {
        "record_key": F.col("record_key"),
        "title": F.col("title"),
        "author_id": main_author_id(F.col("authors")),
    }
    summaries = (
        F.struct(
            F.lit(name).alias("field"),
            F.count(value).alias("value_count"),
            _hll_sketch(value).alias("sketch"),
        )
        for name, value in fields.items()
    )
    drop_stats = records.groupBy("drop_id").agg(
        F.count("*").alias("record_count"), F.array(*summaries).alias("fields")
    )
    return drop_stats.select("drop_id", "record_count", F.inline("fields"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial drop summaries into one row per drop and field."""
    return summaries.groupBy("drop_id", "field").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("value_count").alias("value_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_author_growth(summaries: DataFrame) -> DataFrame:
    """Estimate per-drop and cumulative distinct author counts using only the summaries.

    The cumulative union runs in a single task, which receives 8 KB per drop.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("drop_id"))
    return summaries.filter(F.col("field") == "author_id").select(
        "drop_id",
        "record_count",
        F.hll_sketch_estimate("sketch").alias("drop_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_authors"),
    )


def estimate_weekly_distinct(
    summaries: DataFrame, window_size: int = DROPS_PER_WEEK
) -> DataFrame:
    """Estimate each field's distinct count per drop and over the last ``window_size`` drop ids."""
    window = (
        Window.partitionBy("field").orderBy("drop_id").rangeBetween(1 - window_size, 0)
    )
    return summaries.select(
        "drop_id",
        "field",
        "value_count",
        F.hll_sketch_estimate("sketch").alias("drop_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "week_distinct"
        ),
    )


def estimate_distinct_between(
    summaries: DataFrame, first_drop: int, last_drop: int
) -> DataFrame:
    """Return each field's non-null and estimated distinct counts over an inclusive drop range."""
    summaries_in_range = summaries.filter(
        F.col("drop_id").between(first_drop, last_drop)
    )
    return summaries_in_range.groupBy("field").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )


def approx_page_quantiles(
    books: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate page count percentiles per decade, with a rank error of at most 0.1%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    decade_stats = (
        books.dropna(subset=["publish_year", "number_of_pages"])
        .groupBy(decade_of(F.col("publish_year")).alias("decade"))
        .agg(
            F.count("*").alias("book_count"),
            F.percentile_approx(
                "number_of_pages", quantiles, PERCENTILE_ACCURACY
            ).alias("pages"),
        )
    )
    ranks = F.lit(list(percentiles)).alias("percentile_rank")
    exploded = decade_stats.select(
        "decade", "book_count", F.inline(F.arrays_zip(ranks, "pages"))
    )
    return exploded.select("decade", "percentile_rank", "book_count", "pages")


def approx_frequent_authors(
    books: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find authors with at least ``share`` of the books and estimate their book counts.

    Books with a null author are excluded. Regardless of row order, estimates never undercount, and
    overcount by at most ``error`` times the total. There are therefore no false negatives, and no
    author below ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A frequent-items sketch has an error bound of 3.5 / num_counters times the row count.
    num_counters = math.ceil(3.5 / error)
    max_authors = min(num_counters, math.ceil(1 / (share - error)))

    # Merge sketches in two stages so that no single task receives one from every scan task.
    bucket_id = F.spark_partition_id() % get_shuffle_partitions(books.sparkSession)
    partial_sketches = (
        books.select("author_id")
        .dropna()
        .withColumn("lane", bucket_id)
        .groupBy("lane")
        .agg(
            F.count("*").alias("books"),
            F.expr(f"approx_top_k_accumulate(author_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Spark fails to combine sketches on empty input. Grouping by a constant yields no rows instead.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("books").alias("books"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.select(
            "books", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_authors})"))
        )
        .filter(F.col("count") / F.col("books") >= share)
        .select(F.col("item").alias("author_id"), F.col("count").alias("book_estimate"))
    )
