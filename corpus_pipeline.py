"""A five-stage pipeline that converts raw documents to token IDs for training.

The stages are quality filtering, near-duplicate removal, benchmark decontamination, secret
redaction and tokenization. Each stage reads the previous stage's full output from Parquet in
shared storage, so losing an executor only reruns that executor's tasks.

All stages except the last preserve their input columns. Null text is evaluated as an empty string
and stays null. Exact duplicates count as near duplicates, and ties on the smallest ID are broken
by text and then by the remaining columns. Empty input produces an empty result.

Unless the caller has configured a size, the stages limit the session's Arrow batches to 4 MB.
Spark's default batch size uses about 100 MB of off-heap memory per running task.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.values import unique_column_name
from colophon.llm.byte_pairs import encode_documents
from colophon.llm.columns import to_valid_unicode
from colophon.llm.contamination import drop_contaminated
from colophon.llm.jaccard import drop_near_duplicates
from colophon.llm.quality import score_quality
from colophon.llm.queries import (
    RANKS_FILE,
    train_quality_classifier,
    read_table,
    read_texts,
)
from colophon.llm.secret_scan import redact_secrets
from colophon.llm.tokenizing import vocabulary_path
from colophon.sources.workspace import ScratchSpace, materialize_work_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to set a small Arrow batch size unless one is already configured.

    The setting is not restored after the call, because the stage's output is evaluated lazily.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the labels in ``sf_dir``."""
    row_column = unique_column_name(docs, "row")
    packed = docs.select("text", F.struct("*").alias(row_column))
    scored = score_quality(packed, train_quality_classifier(spark, docs, sf_dir))
    return scored.filter(F.col("predicted") == 1).select(f"{row_column}.*")


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@in_small_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with less than 5% overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and recompute ``n_chars``, if present, for changed text."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_column = unique_column_name(docs, "original")
    redacted = redact_secrets(docs.withColumn(original_column, F.col("text")))
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col(original_column), text_length).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_column)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add BPE ``ids`` and ``n_tokens`` columns. Fails if the IDs do not decode back to the text."""
    encoded = encode_documents(docs, vocabulary_path(RANKS_FILE), and_decode=True)
    is_lossless = F.col("decoded") == to_valid_unicode("text").cast("binary")
    validated_ids = F.when(is_lossless, F.col("ids")).otherwise(
        F.raise_error("ids do not decode to their text")
    )
    return encoded.withColumn("ids", validated_ids).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", blank_secrets),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate table is deleted once the next stage has been materialized.
    """
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_texts(spark, sf_dir)
    with ScratchSpace(spark, "stage") as scratch:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize_work_table(final_stage(spark, docs, sf_dir), final_name)
