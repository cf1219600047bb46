"""Exact top-k BM25 title search, with pruning so that only a small fraction of titles is scored.

A phrase's terms are sorted by ascending document frequency, and each suffix of that list is a
``tail``. A title scores the same on the phrase as on the suffix starting at its rarest matching
term, and never scores lower on the phrase than on a suffix. The phrase's top results are therefore
among those of its suffixes. Common suffixes are shared across phrases, and each is joined only to
the titles containing its first term.

Each phrase has a score threshold (``floor``) that k titles are known to reach. Suffixes that cannot
reach it are pruned. A title is scored only if its upper bound reaches the threshold. The bound uses
its length and its ``signature``, a 64-bit Bloom filter that rules out most absent terms.

The initial threshold is derived from the lengths of the titles containing each term. Scoring titles
that contain all of a phrase's terms gives a tighter one, but needs another scan of all titles. That
scan runs only when there are enough candidate suffixes per title to justify the cost. Results are
identical with either threshold.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import fits_broadcast, salted_join
from colophon.distributed.ranking import top_k_per_group
from colophon.functions.text import words
from colophon.sources.workspace import materialize_work_table, ensure_checkpointed

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Scores equal to this many decimal places are tied, so thresholds are lowered by a small tolerance.
_DECIMALS = 9
_SCORE_TOLERANCE = 2 * 10**-_DECIMALS

# Number of terms per suffix checked against the Bloom filter. The rest are assumed to be present.
_TESTED_WORDS = 6

# One scan of the titles costs about as much as scoring each title against this many suffixes.
_TAILS_PER_PASS = 4


def ranked_title_search(books: DataFrame, phrases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` distinct titles per phrase by BM25 score, ignoring word order.

    Scores are compared to nine decimal places, with ties broken by title.
    """
    return TitleSearch(books, phrases, k).best_titles()


class TitleSearch:
    """BM25 search that materialises distinct titles and phrase suffixes once, then joins them."""

    def __init__(self, books: DataFrame, phrases: DataFrame, k: int = 10) -> None:
        self._k = k
        titles = materialize_work_table(_build_title_signatures(books), "titles")
        title_count, mean_length = titles.agg(F.count("*"), F.avg("length")).first()
        relative_length = F.try_divide("length", F.lit(mean_length).cast("double"))
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        self._titles = titles.withColumn("damping", length_norm)
        self._tails = ensure_checkpointed(self._phrase_tails(phrases, title_count))
        # One size check suffices: later lookups are subsets with at most one extra numeric column.
        self._are_few = fits_broadcast(self._tails)
        candidate_counts = self._tails.select(
            "tail", F.col("terms")[0]["holders"].alias("titles")
        ).distinct()
        pair_count = candidate_counts.agg(F.sum("titles")).first()[0] or 0
        self.raises_floors = pair_count > _TAILS_PER_PASS * title_count

    def best_titles(self) -> DataFrame:
        top_per_suffix = self._first(self.score_promising(), "tail").drop("place")
        suffixes = self._tails.select("phrase_id", "tail")
        if self._are_few:
            matches = top_per_suffix.join(F.broadcast(suffixes), "tail")
        else:
            matches = salted_join(suffixes, top_per_suffix, ["tail"])
        # A phrase has at most k rows per term, so aggregation and ranking can share one shuffle.
        by_phrase = matches.repartition("phrase_id")
        scores = by_phrase.groupBy("phrase_id", "title").agg(
            F.max("score").alias("score")
        )
        return self._first(scores, "phrase_id").select(
            "phrase_id", "place", "title", "score"
        )

    def score_complete(self) -> DataFrame:
        """Score titles whose Bloom filter matches every term of a multi-term phrase."""
        full_phrases = self._tails.filter(F.col("is_whole") & (F.size("terms") > 1))
        query_mask = F.col("wanted")
        with_masks = full_phrases.select(
            "tail", "terms", _bloom_signature(F.col("terms.word")).alias("wanted")
        )
        return self._score(
            with_masks.distinct(),
            F.col("signature").bitwiseAND(query_mask) == query_mask,
        )

    def score_promising(self) -> DataFrame:
        """Score titles that may reach the lowest threshold among the phrases sharing a suffix."""
        suffixes = self._with_raised_floors() if self.raises_floors else self._tails
        untested_idfs = F.slice("terms.rarity", _TESTED_WORDS + 1, F.size("terms"))
        thresholds = (
            suffixes.groupBy("tail", "terms")
            .agg((F.min("floor") - _SCORE_TOLERANCE).alias("floor"))
            .filter(_array_sum(F.col("terms.most")) >= F.col("floor"))
            .withColumn("untested", _array_sum(untested_idfs))
        )
        return self._score(thresholds, _score_upper_bound() >= F.col("floor"))

    def _with_raised_floors(self) -> DataFrame:
        """Raise each suffix's threshold to its full phrase's k-th best score, if that is higher."""
        kth_scores = self._first(self.score_complete(), "tail").filter(
            F.col("place") == self._k
        )
        kth_scores = kth_scores.select(F.col("tail").alias("whole"), "score")
        joined = self._join(self._tails, kth_scores, ["whole"], "left")
        return joined.withColumn("floor", F.greatest("floor", "score"))

    def _score(self, suffixes: DataFrame, is_candidate: Column) -> DataFrame:
        postings = self._titles.withColumn("word", F.explode(F.array_distinct("words")))
        suffixes = suffixes.withColumn("word", F.col("terms")[0]["word"])
        if self._are_few:
            pairs = self._join(postings, suffixes, ["word"]).filter(is_candidate)
        else:
            # Join the title text back afterwards to avoid shuffling it once per term.
            pairs = self._join(
                postings.drop("title", "words"), suffixes, ["word"]
            ).filter(is_candidate)
            pairs = pairs.join(
                self._titles.select("number", "title", "words"), "number"
            )

        def score_term(term: Column) -> Column:
            term_freq = F.size("words") - F.size(F.array_remove("words", term["word"]))
            return term["rarity"] * _bm25_tf_weight(term_freq)

        return pairs.select(
            "tail", "title", _array_sum(F.transform("terms", score_term)).alias("score")
        )

    def _phrase_tails(self, phrases: DataFrame, title_count: int) -> DataFrame:
        """Build each phrase's suffixes with their ``terms`` and best single-term threshold."""
        query_terms = phrases.select(
            "phrase_id",
            F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"),
        )
        postings = self._titles.withColumn("word", F.explode(F.array_distinct("words")))
        if fits_broadcast(query_terms):
            postings = postings.join(F.broadcast(query_terms), "word", "left_semi")
        else:
            postings = salted_join(
                postings, query_terms.select("word").distinct(), ["word"], "left_semi"
            )
        stats_by_length = postings.groupBy("word", "damping").agg(
            F.count("*").alias("count"),
            F.max(_bm25_tf_weight(F.col("repeats") + 1)).alias("most"),
        )
        term_stats = stats_by_length.groupBy("word").agg(
            F.sum("count").alias("holders"),
            F.max("most").alias("most"),
            F.sort_array(F.collect_list(F.struct("damping", "count"))).alias("lengths"),
        )

        doc_freq = F.col("holders")
        idf = F.log(1 + (title_count - doc_freq + 0.5) / (doc_freq + 0.5))
        term = F.struct(
            "holders",
            "word",
            idf.alias("rarity"),
            (idf * F.col("most")).alias("most"),
            _word_bitmask(F.col("word")).alias("bits"),
        )
        threshold = F.coalesce(
            idf * _bm25_tf_weight(1, _kth_length_norm(self._k)), F.lit(0.0)
        )
        phrase_terms = (
            query_terms.join(
                term_stats.select("word", term.alias("term"), threshold.alias("floor")),
                "word",
            )
            .groupBy("phrase_id")
            .agg(
                F.sort_array(F.collect_list("term")).alias("all"),
                F.max("floor").alias("floor"),
            )
        )
        suffixes = F.transform("all", lambda _, i: F.slice("all", i + 1, F.size("all")))
        return phrase_terms.withColumn("terms", F.explode(suffixes)).select(
            "phrase_id",
            "floor",
            "terms",
            F.array_join("terms.word", " ").alias("tail"),
            F.array_join("all.word", " ").alias("whole"),
            (F.size("terms") == F.size("all")).alias("is_whole"),
        )

    def _join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self._are_few:
            return df.join(F.broadcast(lookup), list(keys), how)
        return salted_join(df, lookup, keys, how)

    def _first(self, scores: DataFrame, group_key: str) -> DataFrame:
        sort_keys = [F.round("score", _DECIMALS).desc(), F.col("title")]
        return top_k_per_group(scores, [group_key], sort_keys, self._k)


def _build_title_signatures(books: DataFrame) -> DataFrame:
    titles = (
        books.select("title")
        .dropna()
        .distinct()
        .withColumn("words", words(F.col("title")))
    )
    return titles.withColumns(
        {
            "number": F.monotonically_increasing_id(),
            "length": F.size("words"),
            "repeats": F.size("words") - F.size(F.array_distinct("words")),
            "signature": _bloom_signature(F.col("words")),
        }
    )


def _word_bitmask(word: Column) -> Column:
    """Return a word's two Bloom filter bits. ``shiftleft`` uses the low six bits of its count."""
    one = F.lit(1).cast("long")
    word_hash = F.hash(word)
    low, high = (
        F.call_function("shiftleft", one, F.shiftright(word_hash, offset))
        for offset in (0, 6)
    )
    return low.bitwiseOR(high)


def _bloom_signature(tokens: Column) -> Column:
    return F.aggregate(
        tokens,
        F.lit(0).cast("long"),
        lambda acc, word: acc.bitwiseOR(_word_bitmask(word)),
    )


def _bm25_tf_weight(
    term_freq: Column | int, length_norm: Column | None = None
) -> Column:
    """Compute the BM25 term frequency weight, which is multiplied by IDF to score a term."""
    length_norm = F.col("damping") if length_norm is None else length_norm
    return (BM25_K1 + 1) * term_freq / (term_freq + length_norm)


def _score_upper_bound() -> Column:
    """Return an upper bound on a title's score for a suffix.

    No repeated term adds more than the second occurrence of the rarest term would.
    """
    terms = [F.get("terms", i) for i in range(_TESTED_WORDS)]
    matched_idfs = (
        F.when(
            F.col("signature").bitwiseAND(t["bits"]) == t["bits"], t["rarity"]
        ).otherwise(0.0)
        for t in terms
    )
    base_score = reduce(add, matched_idfs, F.col("untested")) * _bm25_tf_weight(1)
    return base_score + F.col("repeats") * terms[0]["rarity"] * (
        _bm25_tf_weight(2) - _bm25_tf_weight(1)
    )


def _kth_length_norm(k: int) -> Column:
    """Return the length norm of a term's k-th shortest title, or null if it has fewer than k."""
    shortest_bins = F.slice("lengths", 1, k)
    repeated_norms = F.transform(
        shortest_bins,
        lambda x: F.array_repeat(
            x["damping"], F.least(x["count"], F.lit(k)).cast("int")
        ),
    )
    return F.get(F.flatten(repeated_norms), k - 1)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
