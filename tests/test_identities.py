"""Tests for author entity resolution. All authors and books are fictional."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from colophon.functions.names import tokenize_name, short_name
from colophon.operators.identities import (
    generate_candidate_pairs,
    merge_split_authors,
    find_same_person_links,
    find_shared_features,
)
from tests.support import (
    books,
    make_authors,
    evaluate_column_function,
    record,
    records,
    rows_of,
)


def make_edition(title, *author_ids, publisher=None):
    return record(
        title=title, authors=make_authors(*author_ids), publishers=[publisher]
    )


def person(author_id, name=None, personal_name=None):
    return {
        "record_key": f"/authors/{author_id}",
        "name": name,
        "personal_name": personal_name,
    }


RAW_RECORDS = [
    # Ids linked by rare titles, including a third id in the stored table, or by a variant prefix.
    make_edition("Salt on the northern road", "title1"),
    make_edition("SALT ON THE NORTHERN ROAD.", "title2"),
    make_edition("Letters from a dry harbour", "title2"),
    record(title="Odds", authors=[{"key": "/a/title1"}]),
    # Spelling variants of the same name.
    person("name1", "Jürgen Weiß Jr."),
    person("name2", "", "WEISS, JÜRGEN"),
    make_edition("One", "name1"),
    make_edition("Two", "name2"),
    # A matching initial and surname is not enough unless the publisher also matches.
    person("initial1", "A. Ross"),
    person("initial2", "Ada Ross"),
    person("initial3", "Alan Ross"),
    person("pair1", "B. Kerr"),
    person("pair2", "Bo Kerr"),
    *(
        make_edition(f"{name}!", name, publisher=name)
        for name in ("initial1", "initial2", "initial3")
    ),
    make_edition("Three", "pair1", publisher="Gull Press"),
    make_edition("Four", "pair2", publisher="GULL PRESS "),
    # A matching short title is not enough unless a co-author also matches.
    make_edition("Late tides", "short1"),
    make_edition("Late tides", "short2"),
    make_edition("Early frost", "team1", "friend"),
    make_edition("Early frost", "team2", "friend"),
    # A title shared by many authors is weak evidence.
    *(make_edition("The collected early poems", f"poet{i}") for i in range(6)),
    # Co-authors must not be merged, nor must authors with different surnames.
    make_edition("A shared book of maps", "both1", "both2"),
    make_edition("A shared book of maps", "both2", "both1"),
    make_edition("The wreck of the heron", "other1"),
    make_edition("The wreck of the heron", "other2"),
    person("other1", "Ines Vale"),
    person("other2", "Omar Tait"),
    record(authors=[None, {"key": None}, {"key": "/authors/"}]),
    record(title=None, authors=make_authors("unpublished")),
    {},
]
STORED_BOOKS = [
    {"author_id": "title3", "title": "Letters from a dry harbour"},
    {"author_id": ""},
    {},
]


@pytest.fixture(scope="module")
def people(spark):
    return rows_of(
        merge_split_authors(records(spark, RAW_RECORDS), books(spark, STORED_BOOKS))
    )


def test_merges_only_ids_with_sufficient_evidence(people):
    assert {
        author_id: canonical_id
        for author_id, canonical_id, *_ in people
        if author_id != canonical_id
    } == {
        "title1": "title2",
        "title3": "title2",
        "/a/title1": "title2",
        "name2": "name1",
        "pair2": "pair1",
        "team2": "team1",
    }


def test_merge_aggregates_book_counts_and_preserves_total(people):
    counts_by_id = {author_id: counts for author_id, _, *counts in people}
    assert len(counts_by_id) == len(people)
    assert counts_by_id["title2"] == [4, 2, 5]
    assert counts_by_id["friend"] == counts_by_id["unpublished"] == [1, 0, 0]
    totals_by_person = {canonical_id: total for _, canonical_id, _, _, total in people}
    assert sum(totals_by_person.values()) == sum(
        book_count for *_, book_count, _ in people
    )


@pytest.mark.usefixtures("as_if_large")
def test_links_include_supporting_evidence(spark):
    assert rows_of(
        find_same_person_links(records(spark, RAW_RECORDS), books(spark, STORED_BOOKS))
    ) == [
        ("name1", "name2", 1.0, ["full name", "name"]),
        ("pair1", "pair2", 1.0, ["name", "name and publisher"]),
        ("team1", "team2", 1.0, ["title", "title and coauthor"]),
        ("title1", "title2", 1.0, ["title"]),
        ("title2", "title3", 1.0, ["title"]),
    ]


def test_name_variants_normalize_to_same_short_name(spark):
    names = [
        "Ada Ross",
        "ADA ROSS",
        "Ross, Ada",
        "A. Ross",
        "Ada M. Ross, Jr.",
        " ",
        None,
    ]
    short_names = evaluate_column_function(
        spark, lambda name: short_name(tokenize_name(name)), names
    )
    assert short_names == ["a ross"] * 5 + [None, None]


def get_merged_id_groups(spark, raw_records):
    """Return the sets of author ids that are merged into one person."""
    groups = {}
    for author_id, canonical_id, *_ in rows_of(
        merge_split_authors(records(spark, raw_records), books(spark, []))
    ):
        groups.setdefault(canonical_id, set()).add(author_id)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def test_merge_is_independent_of_id_sort_order(spark):
    raw_records = [
        make_edition(f"The {pair_prefix} rare book {i}", author_id)
        for pair_prefix, unrelated_prefix in (("M", "B"), ("N", "Z"))
        for i in range(4)
        for author_id in (
            f"{pair_prefix}1",
            f"{pair_prefix}2",
            f"{unrelated_prefix}{i}",
        )
    ]
    assert get_merged_id_groups(spark, raw_records) == {
        frozenset({"M1", "M2"}),
        frozenset({"N1", "N2"}),
    }


def test_cannot_link_constraints_apply_to_whole_groups(spark):
    def make_linked_editions(left_id, right_id, title_count):
        return [
            make_edition(f"By {left_id} {right_id} {n}", a)
            for n in range(title_count)
            for a in (left_id, right_id)
        ]

    raw_records = [
        person("smith", "Ann Smith"),
        person("jones", "Bob Jones"),
        person("vale", "Ines Vale"),
    ]
    raw_records += [person("tait", "Omar Tait"), make_edition("Joint", "left", "right")]
    raw_records += make_linked_editions("smith", "nameless", 1) + make_linked_editions(
        "nameless", "jones", 1
    )
    raw_records += make_linked_editions("vale", "closer", 3) + make_linked_editions(
        "closer", "tait", 1
    )
    raw_records += make_linked_editions("left", "middle", 1) + make_linked_editions(
        "middle", "right", 2
    )
    assert get_merged_id_groups(spark, raw_records) == {
        frozenset({"vale", "closer"}),
        frozenset({"middle", "right"}),
    }


def test_high_frequency_feature_generates_no_candidate_pairs(spark):
    authors_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("author"), "id"
    )
    common_df = authors_df.select("author", F.lit(-1).cast("long").alias("trace"))
    rare_df = authors_df.filter("id < 4").select(
        "author", F.floor(F.col("id") / 2).alias("trace")
    )
    shared_df = find_shared_features(
        common_df.union(rare_df).withColumn("strength", F.lit(1.0))
    )
    assert rows_of(generate_candidate_pairs(shared_df)) == [("0", "1"), ("2", "3")]


def test_precision_and_recall_on_synthetic_split_authors(spark):
    """Every third author is split across two ids. Titles and publishers can collide by chance."""
    rng, raw_records, expected_pairs = random.Random(11), [], set()
    vocabulary = [f"w{rank}" for rank in range(400)]
    frequencies = [1 / rank for rank in range(1, 401)]
    for author_index in range(450):
        author_ids = [
            f"A{rng.getrandbits(40)}" for _ in range(1 if author_index % 3 else 2)
        ]
        name = f"Given{rng.randrange(60)} Sur{rng.randrange(200)}"
        publisher = rng.randrange(30)
        raw_records += [
            person(author_id, name) for author_id in author_ids if rng.random() < 0.3
        ]
        for _ in range(rng.randint(2, 6)):
            title = " ".join(rng.choices(vocabulary, frequencies, k=rng.randint(1, 5)))
            raw_records += [
                make_edition(title, rng.choice(author_ids), publisher=f"P{publisher}")
                for _ in range(rng.randint(1, 4))
            ]
        expected_pairs |= {frozenset(author_ids)} if len(author_ids) > 1 else set()
    actual_pairs = {
        frozenset(pair)
        for group in get_merged_id_groups(spark, raw_records)
        for pair in combinations(group, 2)
    }
    precision = len(actual_pairs & expected_pairs) / len(actual_pairs)
    recall = len(actual_pairs & expected_pairs) / len(expected_pairs)
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.9 and recall >= 0.7
