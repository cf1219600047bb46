"""K-means clustering of authors by book count, book length and publish year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.sources.workspace import ensure_checkpointed

NUM_SEGMENTS = 8

# K-means converges once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def cluster_authors(
    books: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each author's book count, mean page count, mean year and k-means ``segment``.

    Book and page counts are long-tailed, so they are log-transformed. All three features are
    standardised to give them equal weight.
    """
    author_stats = ensure_checkpointed(
        books.dropna(subset=["author_id", "publish_year"])
        .filter(F.col("number_of_pages") > 0)
        .groupBy("author_id")
        .agg(
            F.count("*").alias("book_count"),
            F.avg("number_of_pages").alias("mean_pages"),
            F.avg("publish_year").alias("mean_year"),
        )
    )
    features = [F.log("book_count"), F.log("mean_pages"), F.col("mean_year")]
    means, stddevs = author_stats.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    if not any(stddevs):
        return author_stats.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    author_vectors = author_stats.withColumn(
        "point", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments,
        featuresCol="point",
        predictionCol="segment",
        seed=seed,
        tol=CENTRE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    ).fit(author_vectors)
    return model.transform(author_vectors).drop("point")
