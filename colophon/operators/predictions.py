"""Impute a record's missing genre, language, page count or year.

Each record has *features* (the ``clue`` column), such as its author and title words. Training
aggregates the labels of the records that have each feature, so the model is a table with one row
per feature. It grows with the catalogue and stays distributed, and inference is a join against it.

One in five labelled records is held out of training and also predicted, so that prediction
quality can be evaluated on every run.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.functions.dates import extract_max_year
from colophon.functions.keys import extract_keys, main_author_id
from colophon.functions.rules import LAST_YEAR, has_title, has_storable_pages_above
from colophon.functions.text import character_ngrams, folded, words
from colophon.functions.values import evaluate_once
from colophon.operators.cleansing import with_publish_year
from colophon.sources.workspace import ensure_checkpointed

HOLDOUT_MODULUS = 5

# Weight is reliability raised to this power, so one strong feature outweighs many weak ones.
WEIGHT_EXPONENT = 3

# Pseudo-count for shrinking a feature's variance towards the pooled variance of its kind.
PRIOR_RECORDS = 3

# Feature kinds are indexed by position. The first is a single baseline feature on every record.
_BASELINE_FEATURE_KIND = 0

Features = Mapping[str, Column]


def predict_missing_genres(records: DataFrame) -> DataFrame:
    """Predict the first genre for records without one, using title words and the author."""
    first_genre = F.btrim(F.lower(F.get("genres", 0)), F.lit(" ."))
    features = {"word": _title_words(), "author": _main_author(), "work": _work_key()}
    predictions = predict_label(records, F.nullif(first_genre, F.lit("")), features)
    return predictions.withColumnRenamed("prediction", "predicted_genre")


def predict_missing_language(records: DataFrame) -> DataFrame:
    """Predict the language for records without one, using the title's character trigrams."""
    first_language = F.get(extract_keys(F.col("languages")), 0)
    padded_title = F.concat(F.lit(" "), folded(F.col("title")), F.lit(" "))
    features = {"characters": F.array_distinct(character_ngrams(padded_title, 3))}
    predictions = predict_label(records, F.nullif(first_language, F.lit("")), features)
    return predictions.withColumnRenamed("prediction", "predicted_language")


def predict_missing_pages(records: DataFrame) -> DataFrame:
    """Predict missing or invalid page counts from the work, genre, author and title.

    Averaging in log space keeps placeholder values such as 9999 from inflating the estimate.
    """
    log_pages = F.when(has_storable_pages_above(), F.log("number_of_pages"))
    features = {
        "word": _title_words(),
        "author": _main_author(),
        "work": _work_key(),
        "genre": F.array(folded(F.get("genres", 0))),
    }
    return predict_number(records, log_pages, features).select(
        "record_id",
        "held_out",
        F.round(F.exp("prediction"), 1).alias("predicted_pages"),
    )


def estimate_missing_year(records: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Estimate the year for records whose date is missing, unparseable or after ``last_year``.

    Uses the copyright year, the work's other editions, the authors' publication years, and the
    ISBN formats present, which were introduced at different times.
    """
    year = F.col("publish_year")
    authors = extract_keys(F.col("authors"))
    isbn_formats = F.concat_ws(
        "+", *(F.when(F.size(field) > 0, field) for field in ("isbn_10", "isbn_13"))
    )
    features = {
        "copyright": F.array(extract_max_year(F.col("copyright_date")).cast("string")),
        "work": _work_key(),
        "author": _main_author(),
        "coauthor": F.when(
            F.size(authors) > 1, F.array_except(authors, F.slice(authors, 1, 1))
        ),
        "isbn": F.array(isbn_formats),
    }
    # Round to six decimals first so that summation order cannot change how an exact .5 rounds.
    estimate = F.round(F.round("prediction", 6)).cast("int")
    records_with_year = with_publish_year(records)
    return predict_number(
        records_with_year, F.when(year <= last_year, year), features
    ).select("record_id", "held_out", estimate.alias("estimated_year"))


def _title_words() -> Column:
    return F.array_distinct(words(F.col("title")))


def _main_author() -> Column:
    return F.array(main_author_id(F.col("authors")))


def _work_key() -> Column:
    return F.array(
        F.concat_ws(": ", main_author_id(F.col("authors")), folded(F.col("title")))
    )


def predict_label(records: DataFrame, label: Column, features: Features) -> DataFrame:
    """Classify by weighted vote, returning ``record_id``, ``held_out`` and ``prediction``.

    Each feature votes for its most frequent training label, weighted by how often that label is
    correct. ``features`` maps the name of each feature kind to an array of distinct strings.
    """
    training_rows, inference_rows = _build_feature_rows(records, label, features)
    top_label = F.max(F.struct("records", "label"))
    reliability = top_label.getField("records") / (F.sum("records") + 1)
    # Integer weights make sums order-independent, so equal features give equal predictions.
    weight = F.when(F.col("kind") == _BASELINE_FEATURE_KIND, 0).otherwise(
        F.ceil(F.pow(reliability, WEIGHT_EXPONENT) * 1e9)
    )
    model = (
        training_rows.groupBy("kind", "clue", "label")
        .agg(F.count("*").alias("records"))
        .groupBy("kind", "clue")
        .agg(top_label.getField("label").alias("label"), weight.alias("weight"))
        .drop("kind")
    )
    return (
        join_lookup(inference_rows, model, ["clue"], "left")
        .groupBy("record_id", "held_out", "label")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("record_id", "held_out")
        .agg(F.max(F.struct("votes", "label")).getField("label").alias("prediction"))
    )


def predict_number(records: DataFrame, label: Column, features: Features) -> DataFrame:
    """Predict a numeric label, returning ``record_id``, ``held_out`` and ``prediction``.

    The prediction is a weighted average of per-feature label means, so it stays within the range
    of the labels. Features with lower label variance get more weight. The variance of a rare
    feature is shrunk towards the pooled variance of its kind.
    """
    training_rows, inference_rows = _build_feature_rows(records, label, features)
    count = F.col("records")
    feature_stats = ensure_checkpointed(
        training_rows.groupBy("kind", "clue").agg(
            F.count("*").alias("records"),
            F.avg("label").alias("mean"),
            (F.var_pop("label") * F.count("*")).alias("squares"),
        )
    )
    kind_stats = (
        feature_stats.groupBy("kind")
        .agg(F.sum("squares"), F.sum(count - 1) + 1)
        .collect()
    )
    # The baseline feature gives the global label variance, which is the prior for every kind.
    variances = {kind: sum_squares / dof for kind, sum_squares, dof in kind_stats}
    global_var = variances.get(_BASELINE_FEATURE_KIND) or 1.0
    pooled_vars = {
        kind: (sum_squares + global_var) / dof for kind, sum_squares, dof in kind_stats
    }
    prior = F.get(
        F.lit([pooled_vars.get(kind, global_var) for kind in range(len(features) + 1)]),
        "kind",
    )

    variance = (F.col("squares") + PRIOR_RECORDS * prior) / (count - 1 + PRIOR_RECORDS)
    weight = F.pow(global_var / (variance * (1 + 1 / count)), WEIGHT_EXPONENT)
    model = feature_stats.select("clue", "mean", weight.alias("weight"))
    return (
        join_lookup(inference_rows, model, ["clue"], "left")
        .groupBy("record_id", "held_out")
        .agg(
            (F.sum(F.col("mean") * F.col("weight")) / F.sum("weight")).alias(
                "prediction"
            )
        )
    )


def _build_feature_rows(
    records: DataFrame, label: Column, features: Features
) -> tuple[DataFrame, DataFrame]:
    """Split records into training and inference sets, with one row per record and feature.

    Every record also gets a shared baseline feature. It captures the overall label distribution
    and is the fallback when no other feature matches. Inference rows have no label column.
    """
    titled_records = records.filter(has_title()).withColumn(
        "label", evaluate_once(label)
    )
    has_label = F.col("label").isNotNull()
    is_training = has_label & (F.col("record_id") % HOLDOUT_MODULUS != 0)

    def explode_features(df: DataFrame, *passthrough_cols: Column) -> DataFrame:
        kinds = F.posexplode(F.array(F.array(F.lit("")), *features.values())).alias(
            "kind", "texts"
        )
        return (
            df.select(*passthrough_cols, kinds)
            .withColumn("text", F.explode("texts"))
            .dropna(subset="text")
            .withColumn("clue", F.xxhash64("kind", "text"))
            .drop("texts", "text")
        )

    training_rows = explode_features(titled_records.filter(is_training), F.col("label"))
    inference_rows = explode_features(
        titled_records.filter(~is_training),
        F.col("record_id"),
        has_label.alias("held_out"),
    )
    return training_rows, inference_rows.drop("kind")
