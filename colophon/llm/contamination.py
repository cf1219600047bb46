"""Detect documents that contain benchmark passages, using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup
from colophon.functions.values import unique_column_name
from colophon.llm.columns import document_key, join_results
from colophon.llm.phrase_index import build_index, search_index
from colophon.sources.workspace import ScratchSpace, materialize_work_table

WINDOW_WORDS = 13

# A document is contaminated if matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20


def compute_index_overlap(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Compute benchmark overlap for each document in a materialized index.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. Returns the document's ``id``,
    ``doc``, ``variant``, ``n_words``, ``n_hit`` (the number of words covered by any
    ``search_index`` match), the sorted matching ``item_ids`` and a ``contaminated`` flag.
    """
    matches_df = search_index(index_df, benchmark_df, window_words, slop)
    hits_df = matches_df.groupBy("doc", "variant").agg(
        _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias(
            "n_hit"
        ),
        F.array_sort(F.collect_set("item")).alias("item_ids"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        index_df.select(F.inline("documents"))
        .join(hits_df, ["doc", "variant"], "left")
        .withColumns({"n_hit": n_hit, "item_ids": F.coalesce("item_ids", F.array())})
        .withColumn(
            "contaminated", (n_hit > 0) & (words_per_hit * n_hit >= F.col("n_words"))
        )
    )


def compute_benchmark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    words_per_hit: int = WORDS_PER_HIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Index the documents and run ``compute_index_overlap``, returning one row per input row.

    Null text has no words, and a benchmark item with no words matches nothing. Duplicate rows and
    rows with a null id are each evaluated on their own text. Items that share an id count as one.
    Empty input produces no rows, and an empty benchmark produces no matches.
    """
    with ScratchSpace(documents_df.sparkSession, "index") as scratch:
        index_df = scratch.table(build_index(documents_df, id_column, text_column))
        overlap_df = compute_index_overlap(
            index_df, benchmark_df, window_words, slop, words_per_hit
        )
        return materialize_work_table(overlap_df, "overlap")


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    words_per_hit: int = WORDS_PER_HIT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``compute_benchmark_overlap`` and return the rest unchanged."""
    overlap_df = compute_benchmark_overlap(
        documents_df,
        benchmark_df,
        window_words,
        slop,
        words_per_hit,
        id_column,
        text_column,
    )
    flag_column = unique_column_name(documents_df, "contaminated")
    contaminated_df = (
        overlap_df.filter("contaminated")
        .select("doc", "variant", F.lit(True).alias(flag_column))
        .distinct()
    )
    flagged_df = join_results(
        documents_df, document_key(id_column, text_column), contaminated_df, join_lookup
    )
    return flagged_df.filter(F.col(flag_column).isNull()).drop(flag_column)


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        count = acc["count"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), count.alias("count"))

    initial = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("reach", "count"))
    )
    return F.aggregate(F.array_sort(spans), initial, merge_span)["count"]
