"""Mine collocations: frequent phrases whose parts co-occur far more than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import join_lookup, salted_join
from colophon.distributed.numbering import add_global_row_number
from colophon.llm.phrase_counts import CountingConfig, PhraseCounts, count_phrases
from colophon.sources.workspace import ScratchSpace, materialize_work_table

TOP_K_PER_LANG = 2000
CONTAINED_PERCENT = 100


def mine_collocations(
    documents_df: DataFrame,
    counting: CountingConfig = CountingConfig(),
    top_k: int = TOP_K_PER_LANG,
    contained_percent: int = CONTAINED_PERCENT,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return the ``top_k`` rows of ``score_collocations`` per language, with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in byte order. As in
    ``count_phrases``, texts are read in full, nulls are treated as empty and duplicate rows are
    counted. A language with no frequent phrases produces no rows, as does empty input.
    """
    scored_df = score_collocations(
        count_phrases(documents_df, counting, text_column, lang_column),
        contained_percent,
    )
    descending_keys = {"minus_score": -F.col("score"), "minus_count": -F.col("count")}
    with ScratchSpace(documents_df.sparkSession, "collocations") as scratch:
        # Avoid a window function, which would rank each language in a single task.
        scored_df = scratch.table(scored_df.withColumns(descending_keys))
        numbered_df = add_global_row_number(
            scored_df, ["lang", *descending_keys, "phrase"], "number", scratch
        )
        lang_offsets_df = numbered_df.groupBy("lang").agg(
            F.min("number").alias("first")
        )
        ranked_df = (
            join_lookup(numbered_df, lang_offsets_df, ["lang"])
            .withColumn("rank", F.col("number") - F.col("first") + 1)
            .filter(F.col("rank") <= top_k)
        )
        return materialize_work_table(
            ranked_df.drop("number", "first", *descending_keys), "collocations"
        )


def score_collocations(
    counts: PhraseCounts, contained_percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """Return each frequent multi-word ``phrase`` with its ``count`` and lowest-scoring ``cut``.

    Splitting a phrase after ``cut`` words gives two parts that occur ``left_count`` and
    ``right_count`` times among the ``n`` words of its ``lang``. ``score`` is the exact floor of
    1000 times the ratio of the observed count to the count expected if the parts were independent.
    Ties go to the earliest split point.

    A phrase is excluded if a longer frequent phrase that contains it has at least
    ``contained_percent`` percent of its count.
    """
    phrases_df = counts.phrases
    words = F.split("phrase", " ")
    candidates_df = phrases_df.withColumn("words", words).filter(F.size("words") > 1)

    # Checking one-word extensions is enough: any longer phrase containing a candidate also
    # contains a one-word extension of it that is at least as frequent.
    subphrases = F.array(*(_subphrase(start, F.size("words") - 1) for start in (1, 2)))
    extension_counts_df = (
        candidates_df.select("lang", F.explode(subphrases).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    is_contained = 100 * F.col("longer_count") >= contained_percent * F.col("count")
    splits_df = (
        candidates_df.join(extension_counts_df, ["lang", "phrase"], "left")
        .filter(~F.coalesce(is_contained, F.lit(False)))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    )

    # Salt the join because short parts such as "the" are hot keys.
    parts = F.array(
        _subphrase(1, F.col("cut")), _subphrase(F.col("cut") + 1, F.size("words"))
    )
    parts_df = splits_df.select(
        "lang", "phrase", "count", "cut", F.posexplode(parts).alias("side", "part")
    )
    part_counts_df = phrases_df.selectExpr(
        "lang", "phrase AS part", "count AS part_count"
    )
    left, right = (
        F.max(F.when(F.col("side") == side, F.col("part_count"))) for side in (0, 1)
    )
    split_counts_df = (
        salted_join(parts_df, part_counts_df, ["lang", "part"])
        .groupBy("lang", "phrase", "count", "cut")
        .agg(left.alias("left_count"), right.alias("right_count"))
    )
    min_score_split = F.min(
        F.struct(exact_score().alias("score"), "cut", "left_count", "right_count")
    )
    return (
        join_lookup(split_counts_df, counts.totals, ["lang"])
        .groupBy("lang", "phrase", "count", "n")
        .agg(min_score_split.alias("weakest"))
        .select("lang", "phrase", "count", "n", "weakest.*")
    )


def exact_score() -> Column:
    """Compute ``floor(1000 * count * n / (left_count * right_count))``.

    Supports counts of up to 16 digits.
    """
    count, n, left, right = (
        F.col(name).cast("decimal(16)")
        for name in ("count", "n", "left_count", "right_count")
    )
    return F.call_function("div", count * n * 1000, left * right)


def _subphrase(start: int | Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")
