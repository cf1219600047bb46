"""Batch substring search of titles against a table of phrases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import fits_broadcast, join_lookup
from colophon.functions.text import character_ngrams
from colophon.sources.workspace import materialize_work_table, ensure_checkpointed

# Up to this many phrases, brute-force matching against every title is cheapest.
SMALL_PHRASE_LIST_THRESHOLD = 256

# Larger lists index each phrase by one character n-gram (anchor), using the first length that fits.
ANCHOR_LENGTHS = (16, 8, 4, 2, 1)


def find_title_matches(books: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per book and phrase found in its title, with the matching ``phrase_id``.

    Matching is literal and case-insensitive. Null and empty phrases match nothing.
    """
    searchable_books = books.withColumn("haystack", F.lower("title"))
    return _join_phrases(searchable_books, _normalize_phrases(phrases)).drop(
        "haystack", "needle"
    )


def phrase_search_counts(books: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's matching book count, distinct author count and latest publish year."""
    patterns = _normalize_phrases(phrases)
    searchable_books = books.select(
        F.lower("title").alias("haystack"), "author_id", "publish_year"
    )
    match_stats = (
        _join_phrases(searchable_books, patterns.select("needle").distinct())
        .groupBy("needle")
        .agg(
            F.count("*").alias("book_count"),
            F.count_distinct("author_id").alias("author_count"),
            F.max("publish_year").alias("newest_year"),
        )
    )
    counts = patterns.join(match_stats, "needle", "left").drop("needle")
    return counts.fillna(0, ["book_count", "author_count"])


def _normalize_phrases(phrases: DataFrame) -> DataFrame:
    return phrases.select("phrase_id", F.lower("phrase").alias("needle"))


def _join_phrases(books: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join ``books`` to ``patterns`` where ``needle`` is a substring of ``haystack``."""
    patterns = ensure_checkpointed(patterns.filter(F.col("needle") != ""))
    if fits_broadcast(patterns, max_rows=SMALL_PHRASE_LIST_THRESHOLD):
        return _join_by_brute_force(books, patterns)
    return _join_on_anchors(books, patterns)


def _join_by_brute_force(books: DataFrame, patterns: DataFrame) -> DataFrame:
    pattern_array = F.lit(sorted({row.needle for row in patterns.collect()})).cast(
        "array<string>"
    )
    matched_patterns = F.filter(
        pattern_array, lambda pattern: F.col("haystack").contains(pattern)
    )
    return books.withColumn("needle", F.explode(matched_patterns)).join(
        F.broadcast(patterns), "needle"
    )


def _join_on_anchors(books: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join title n-gram hashes to pattern anchors, then verify the candidate matches.

    Each hash is shuffled with only its book id, so shuffle size is linear in title length.
    """
    anchors = ensure_checkpointed(_select_anchors(patterns))
    lengths = [row.length for row in anchors.select("length").distinct().collect()] or [
        1
    ]
    books_with_id = materialize_work_table(
        books.withColumn("book", F.monotonically_increasing_id()), "titles"
    )
    ngram_hashes = F.concat(
        *(_hash_ngrams(F.col("haystack"), length) for length in lengths)
    )
    probes = books_with_id.select("book", F.explode(ngram_hashes).alias("anchor"))
    candidates = (
        join_lookup(probes, anchors.drop("length"), ["anchor"])
        .groupBy("book")
        .agg(F.collect_list("needle").alias("candidates"))
    )
    matched_patterns = F.filter(
        "candidates", lambda pattern: F.col("haystack").contains(pattern)
    )
    matches = books_with_id.join(candidates, "book").select(
        *books.columns, F.explode(matched_patterns).alias("needle")
    )
    return (
        matches
        if patterns.columns == ["needle"]
        else join_lookup(matches, patterns, ["needle"])
    )


def _hash_ngrams(text: Column, length: int) -> Column:
    return F.array_distinct(
        F.transform(character_ngrams(text, length), lambda ngram: F.xxhash64(ngram))
    )


def _select_anchors(patterns: DataFrame) -> DataFrame:
    """Select each distinct pattern's ``anchor``: the n-gram hash shared with the fewest others."""
    length_checks = [(size, F.length("needle") >= size) for size in ANCHOR_LENGTHS]
    length = F.coalesce(*(F.when(fits, size) for size, fits in length_checks))
    ngram_hashes = F.coalesce(
        *(
            F.when(fits, _hash_ngrams(F.col("needle"), size))
            for size, fits in length_checks
        )
    )
    distinct_patterns = ensure_checkpointed(
        patterns.select("needle")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    ngrams = distinct_patterns.select("number", F.explode(ngram_hashes).alias("anchor"))
    shared_ngrams = ngrams.groupBy("anchor").count().filter(F.col("count") > 1)
    rarest_ngrams = (
        join_lookup(ngrams, shared_ngrams, ["anchor"], "left")
        .groupBy("number")
        .agg(
            F.min_by("anchor", F.struct(F.coalesce("count", F.lit(1)), "anchor")).alias(
                "anchor"
            )
        )
    )
    return distinct_patterns.join(rarest_ngrams, "number").select(
        "needle", length.alias("length"), "anchor"
    )
