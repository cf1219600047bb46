"""Predefined reports over a corpus directory, each a function of ``(spark, corpus_dir)``.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text). Each report runs one operator over a full table and
returns digests in place of large values so that runs can be compared.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.byte_pairs import encode_documents
from colophon.llm.collocations import mine_collocations
from colophon.llm.columns import to_utf8_bytes
from colophon.llm.contamination import compute_benchmark_overlap
from colophon.llm.jaccard import jaccard_join
from colophon.llm.main_text import extract_main_text
from colophon.llm.quality import ByteNetwork, score_quality, train_classifier
from colophon.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from colophon.llm.repeated_spans import remove_repeated_spans
from colophon.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from colophon.llm.token_files import read_token_files, write_token_files
from colophon.llm.tokenizing import tokenize, vocabulary_path
from colophon.sources.workspace import create_work_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2

_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning single-file input so that all cores are used."""
    df = read_table(spark, corpus_dir, name)
    if len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == 0


def train_quality_classifier(
    spark: SparkSession, documents: DataFrame, corpus_dir: str
) -> ByteNetwork:
    """Train the classifier on the corpus labels, excluding the holdout set."""
    return train_classifier(
        documents, read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    network = train_quality_classifier(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    scored = score_quality(read_texts(spark, corpus_dir), network)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize the duplicate spans of at least 100 bytes removed from each document."""
    deduplicated = remove_repeated_spans(read_texts(spark, corpus_dir))
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write Huffman-coded token files and read back each document's offset, length and checksum."""
    output_path = f"{create_work_dir(spark, 'token-files')}/tokens"
    encoded = tokenize(
        read_texts(spark, corpus_dir), vocabulary_path(TOKENIZER_FILE), END_ID
    )
    write_token_files(encoded, output_path)
    stored = read_token_files(spark, output_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_texts(spark, corpus_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def byte_pair_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        read_texts(spark, corpus_dir), vocabulary_path(RANKS_FILE), and_decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join(read_texts(spark, corpus_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts for the kinds detected by pattern alone.

    Spans of those kinds cover the whole match, so an assignment runs from its keyword to the end of
    its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_texts(spark, corpus_dir), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_hits(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    overlap = compute_benchmark_overlap(
        read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return overlap.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return top collocations per language, with phrase count ``a`` and part counts ``l``, ``r``."""
    return mine_collocations(read_texts(spark, corpus_dir)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n",
        "score",
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and the quality rules it fails."""
    base_rules = F.lit([threshold.name for threshold in BASE_THRESHOLDS])
    return apply_quality_rules(read_texts(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )
