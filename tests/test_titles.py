"""Tests for title search and near-duplicate detection against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from colophon.operators.editions import find_near_duplicate_titles
from colophon.operators.ranked_search import TitleSearch, ranked_title_search
from colophon.operators.search import SMALL_PHRASE_LIST_THRESHOLD, find_title_matches
from tests.support import books, sort_rows, phrases, rows_of, shuffled_bytes

ALPHABET = "abAÉé 📖\n%"


def random_text(rng, min_length, max_length):
    return "".join(rng.choices(ALPHABET, k=rng.randint(min_length, max_length)))


@pytest.mark.parametrize("phrase_count", [30, SMALL_PHRASE_LIST_THRESHOLD * 2])
def test_finds_all_matches_for_small_and_large_phrase_lists(spark, phrase_count):
    rng = random.Random(phrase_count)
    titles = [random_text(rng, 0, 40) for _ in range(200)]
    texts = [
        rng.choice(titles)[3 : rng.randint(3, 30)].upper() for _ in range(phrase_count)
    ]
    texts += [text + "x" for text in texts[:10]]
    matches_df = find_title_matches(
        books(spark, [{"title": t} for t in [*titles, None]]), phrases(spark, texts)
    )
    assert rows_of(matches_df, "title", "phrase_id") == sort_rows(
        (title, phrase_id)
        for title in titles
        for phrase_id, text in enumerate(texts, 1)
        if text and text.lower() in title.lower()
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_phrase_list_shuffle_scales_linearly_with_title_length(spark):
    phrases_df = phrases(
        spark, [f"the complete history of {i}." for i in range(1, 3001)]
    )

    def measure_shuffle_bytes(length):
        rng = random.Random(length)
        titles = [
            f"{rng.randbytes(length).hex()} The Complete History of {n}."
            for n in range(1, 9)
        ]
        with shuffled_bytes(spark) as get_shuffle_bytes:
            matches_df = find_title_matches(
                books(spark, [{"title": title} for title in titles]), phrases_df
            )
            assert rows_of(matches_df, "title", "phrase_id") == sort_rows(
                zip(titles, range(1, 9))
            )
        return get_shuffle_bytes()

    assert measure_shuffle_bytes(8000) < 5 * measure_shuffle_bytes(2000)


def test_term_shared_by_all_phrases_is_scored_once(spark):
    books_df = books(spark, [{"title": f"the tale w{i}"} for i in range(2000)])
    search = TitleSearch(
        books_df, phrases(spark, [f"the tale w{i}" for i in range(300)])
    )
    assert search.score_complete().count() == 300
    assert search.score_promising().count() == 2 * 2000 + 300


def test_score_bounds_prune_most_candidates_when_all_terms_are_common(spark):
    rng = random.Random(4)
    common_terms = [f"w{i}" for i in range(30)]
    titles = [rng.choices(common_terms, k=8) for _ in range(2000)]
    queries = [rng.sample(common_terms, 3) for _ in range(300)]
    books_df = books(spark, [{"title": " ".join(title)} for title in titles])
    search = TitleSearch(books_df, phrases(spark, map(" ".join, queries)))
    candidate_count = sum(
        not {*query}.isdisjoint(title) for query in queries for title in titles
    )
    assert (
        search.score_complete().count() + search.score_promising().count()
        < candidate_count / 15
    )


@pytest.mark.parametrize(
    ("phrase_count", "longest_phrase", "large"),
    [(3, 5, False), (40, 5, False), (40, 25, True)],
)
def test_ranking_matches_brute_force_bm25(
    spark, request, phrase_count, longest_phrase, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)

    def sample_terms(max_terms):
        return rng.choices(
            "abcdefghij",
            [1 / rank for rank in range(1, 11)],
            k=rng.randint(1, max_terms),
        )

    titles = sorted({" ".join(sample_terms(6)) for _ in range(300)})
    queries = [sample_terms(longest_phrase) for _ in range(phrase_count)]
    doc_freq = Counter(term for title in titles for term in set(title.split()))
    mean_length = sum(len(title.split()) for title in titles) / len(titles)

    def compute_bm25(query, title):
        terms = title.split()
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / mean_length)
        idfs = {
            t: math.log(1 + (len(titles) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in query
        }
        return round(
            sum(
                idf * 2.2 * terms.count(t) / (terms.count(t) + length_norm)
                for t, idf in idfs.items()
            ),
            9,
        )

    books_df = books(spark, [{"title": title} for title in titles])
    search = TitleSearch(books_df, phrases(spark, map(" ".join, queries)))
    assert search.raises_floors == (phrase_count > 3)
    assert rows_of(search.best_titles(), "phrase_id", "place", "title") == [
        (phrase_id, rank, title)
        for phrase_id, query in enumerate(queries, 1)
        for rank, title in enumerate(
            sorted(titles, key=lambda t: -compute_bm25(query, t))[:10], 1
        )
    ]


def test_ranking_prefers_rare_terms_and_short_titles(spark):
    titles = [
        "Sea maps",
        "Maps, sea",
        "Old maps",
        "Maps",
        "Old maps of the deep sea",
        "Maps",
        "Tides",
    ]
    books_df = books(spark, [{"title": title} for title in titles])
    ranked_df = ranked_title_search(
        books_df, phrases(spark, ["MAPS sea sea", "?!", None]), k=4
    )
    assert rows_of(ranked_df, "phrase_id", "place", "title") == [
        (1, 1, "Maps, sea"),
        (1, 2, "Sea maps"),
        (1, 3, "Old maps of the deep sea"),
        (1, 4, "Maps"),
    ]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def add_random_typo(rng, title):
    index = rng.choice([0, len(title) - 1, len(title), len(title) // 2, 63, 64, 128])
    index = min(rng.choice([index, rng.randrange(len(title))]), len(title))
    return (
        title[:index] + rng.choice(["", *ALPHABET]) + title[index + rng.randint(0, 1) :]
    )


def test_near_duplicates_are_exactly_the_pairs_at_edit_distance_one(spark):
    rng = random.Random(3)
    titles = [
        random_text(rng, length, length)
        for length in (9, 10, 11, 64, 127, 128, 129, 900)
    ]
    titles += [
        "a" * 10,
        "a" * 200,
        *(f"annual report {year}" for year in range(1990, 2005)),
    ]
    for _ in range(500):
        titles.append(add_random_typo(rng, rng.choice(titles)))
    rows = [{"author_id": "A1", "title": title} for title in titles]
    rows += [
        {"author_id": author, "title": titles[2] + author[-1]}
        for author in ("A2", "A3")
    ]
    rows += [{"author_id": None, "title": title} for title in titles[:50]] + [
        {"author_id": "A1"}
    ]

    eligible_titles = sorted({title.lower() for title in titles if len(title) >= 10})
    expected = [
        ("A1", *pair)
        for pair in combinations(eligible_titles, 2)
        if is_one_edit_apart(*pair)
    ]
    assert len(expected) > 300
    assert rows_of(find_near_duplicate_titles(books(spark, rows))) == expected


def test_finds_near_duplicates_with_long_titles_and_repeated_characters(spark):
    text = random_text(random.Random(4), 30_000, 30_000).lower()
    titles = [
        text,
        text[:15_000] + "x" + text[15_001:],
        "a" * 20_000,
        "a" * 20_001,
        text[1:] + "x",
    ]
    books_df = books(spark, [{"author_id": "A1", "title": title} for title in titles])
    expected = [("A1", *sorted(titles[:2])), ("A1", *titles[2:4])]
    assert rows_of(find_near_duplicate_titles(books_df)) == sorted(expected)
