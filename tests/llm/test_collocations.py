"""Test phrase counts and collocations against a brute-force reference, using synthetic texts."""

import random

import pytest

from colophon.llm.collocations import exact_score, mine_collocations
from colophon.llm.phrase_counts import CountingConfig, count_phrases
from tests.llm.by_hand import reference_collocations, reference_phrase_counts
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import rows_of, make_df_from_tuples


def table(spark, rows):
    return make_df_from_tuples(spark, rows, "lang string, text string")


def generate_corpus(seed):
    rng = random.Random(seed)
    words = [
        "a ",
        "A\t",
        "b ",
        "c  ",
        "É ",
        "📖 ",
        "\x00 ",
        "x-y ",
        ". ",
        "\r",
        "one fine old day ",
    ]
    langs = ["en", "en", "en", None, "und", "", "a\nb"]
    weights = [9, 3, 5, 3, 2, 2, 1, 1, 1, 1, 1]
    rows = [
        (rng.choice(langs), "".join(rng.choices(words, weights, k=rng.randint(0, 60))))
        for _ in range(150)
    ]
    return [
        *rows,
        *rows[:9],
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("fr", "la " * 50_000),
    ]


@pytest.mark.parametrize(
    "counting",
    [
        CountingConfig(4, shards=3, segment_bytes=400),
        CountingConfig(2, shards=2, schedule_bytes=4),
    ],
    ids=["many segments", "a schedule that overflows"],
)
def test_frequent_phrase_counts_are_exact(spark, counting):
    rows = generate_corpus(1)
    counts, totals = reference_phrase_counts(rows, counting.min_count)
    result = count_phrases(table(spark, rows).repartition(2), counting)
    assert rows_of(result.totals) == sorted(totals.items())
    assert rows_of(result.phrases) == sorted(
        (lang, " ".join(words), count) for (lang, *words), count in counts.items()
    )


@pytest.mark.parametrize(("min_count", "scans"), [(2, 2 + 2), (4, 3 * 2)])
def test_phrase_lengths_share_scans_unless_min_count_is_reached_last(
    spark, min_count, scans
):
    df = table(spark, [("en", "a b c")] * 4).coalesce(1)
    result = count_phrases(
        df, CountingConfig(min_count, max_words=3, shards=2, segment_bytes=1)
    )
    assert rows_of(result.phrases, "count") == [(4,)] * 6
    assert result.scans == scans


@pytest.mark.parametrize(("percent", "large"), [(100, False), (80, True)])
def test_collocations_match_reference(spark, request, percent, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = generate_corpus(percent)
    input_df = with_clashing_columns(table(spark, rows))
    result_df = mine_collocations(input_df, CountingConfig(5, shards=1), 60, percent)
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "n",
        "score",
    )
    assert rows_of(result_df, *columns) == reference_collocations(rows, 5, 60, percent)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10**15
    rows = [
        (big, 9 * big - 1, 3 * big, 3 * big),
        (101, big + 7, 103, 107),
        (big, big, big, big),
    ]
    counts_df = make_df_from_tuples(
        spark, rows, "count long, n long, left_count long, right_count long"
    )
    assert rows_of(counts_df.withColumn("score", exact_score())) == sorted(
        (count, n, left, right, 1000 * count * n // (left * right))
        for count, n, left, right in rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "no words"])
def test_empty_or_null_input_yields_no_collocations(spark, rows):
    assert (
        mine_collocations(table(spark, rows), CountingConfig(shards=1)).collect() == []
    )


def test_rejects_non_positive_min_count():
    with pytest.raises(ValueError, match="positive"):
        CountingConfig(min_count=0)
