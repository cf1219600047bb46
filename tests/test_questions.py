"""Tests for cleansing and the six questions, using boundary cases for each validation rule."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colophon.functions.rules import book_rules
from colophon.operators import questions
from colophon.operators.cleansing import (
    apply_rules,
    build_books,
    clean_records,
    get_rejected_records,
)
from colophon.operators.profiling import (
    count_populated_fields,
    review_sample,
    count_rule_rejections,
)
from colophon.schema import BOOKS_SCHEMA
from tests.support import (
    books,
    make_authors,
    sort_rows,
    record,
    records,
    rows_of,
    settings,
)

VALID_RECORDS = [
    record(
        title="Harry Potter One",
        authors=make_authors("A1", "A9"),
        publish_date="June 26, 1997",
        number_of_pages=223,
        genres=["Fiction", "Juvenile"],
    ),
    record(
        title="About HARRY POTTERS",
        publish_date="July 2, 1997",
        number_of_pages=251,
        genres=["Fiction", "Fiction"],
    ),
    record(
        title="Harry  Potter gap",
        authors=make_authors("A2"),
        publish_date="March 1997",
        genres=["Fiction."],
    ),
    record(
        title="Big A",
        authors=make_authors("A3"),
        publish_date="1950",
        number_of_pages=900,
        genres=["History", None],
    ),
    record(
        title="Big B",
        authors=make_authors("/authors/A4"),
        publish_date="2022-05-01",
        number_of_pages=900,
        genres=[],
    ),
    record(
        title=" ", authors=[{"key": "/a/A5"}], publish_date="1980?", number_of_pages=21
    ),
    record(
        title="No author",
        authors=[],
        publish_date="mar 1975",
        number_of_pages=57,
        genres=["Poetry"],
    ),
    record(
        title="Twice",
        publish_date="2001",
        number_of_pages=64,
        genres=["History"],
        name="N",
        personal_name="N",
    ),
    record(
        title="Twice",
        publish_date="2001",
        number_of_pages=64,
        genres=["History"],
        name="N",
        personal_name="",
    ),
]
REJECTED_CASES = [
    (
        {"name": "Only a name", "personal_name": "Only a name"},
        "title,authors,publish_date,pages,year",
    ),
    (record(title=""), "title"),
    (record(authors=None, name=""), "authors"),
    (record(publish_date=""), "publish_date,year"),
    (record(number_of_pages=20), "pages"),
    (record(number_of_pages=None), "pages"),
    (record(number_of_pages=2**31), "pages"),
    (record(publish_date="1949", number_of_pages=9999), "year"),
    (record(publish_date="2023"), "year"),
    (record(publish_date="c1995"), "year"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return records(spark, VALID_RECORDS + [fields for fields, _ in REJECTED_CASES])


@pytest.fixture(scope="module")
def shelf(raw):
    return build_books(raw)


def test_books_match_table_schema(shelf):
    assert shelf.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BOOKS_SCHEMA
    ]
    assert rows_of(shelf, "title") == sorted(
        (fields["title"],) for fields in VALID_RECORDS
    )


def test_rejected_records_list_every_failed_rule(raw):
    rejected_rows = get_rejected_records(raw).orderBy("record_id").collect()
    assert [row.reasons for row in rejected_rows] == [
        reason for _, reason in REJECTED_CASES
    ]


def test_row_rules_ignore_year_and_page_count_upper_bound(raw):
    assert (
        apply_rules(raw).count() == clean_records(raw).count() == len(VALID_RECORDS) + 4
    )
    assert apply_rules(raw, []).count() == raw.count()


def test_rules_can_be_omitted_configured_and_added(raw):
    custom_rules = book_rules(
        ["pages", "year"], page_threshold=99, first_year=1949, last_year=1950
    )
    assert rows_of(build_books(raw, custom_rules), "number_of_pages") == [
        (900,),
        (9999,),
    ]
    custom_rules["has_genres"] = F.size("genres") > 0
    assert rows_of(build_books(raw, custom_rules), "title") == [("Big A",)]
    assert [
        row.rule_name for row in count_rule_rejections(raw, custom_rules).collect()
    ] == list(custom_rules)


def test_unknown_rule_raises(spark):
    with pytest.raises(ValueError, match="colour"):
        book_rules(["title", "colour"])


def test_counts_rejections_per_rule(raw):
    assert list(map(tuple, count_rule_rejections(raw).collect())) == [
        ("title", 2, 2, 17),
        ("authors", 2, 1, 16),
        ("publish_date", 2, 1, 15),
        ("pages", 4, 3, 12),
        ("year", 5, 3, 9),
    ]


def test_counts_populated_fields(raw):
    assert rows_of(count_populated_fields(raw)) == [(3, 2, 1)]
    assert rows_of(
        count_populated_fields(raw, {"described": ["genres", "number_of_pages"]})
    ) == [(7,)]


def test_search_is_literal_and_case_insensitive(shelf):
    assert rows_of(questions.search_titles(shelf), "title") == [
        ("About HARRY POTTERS",),
        ("Harry Potter One",),
    ]
    assert questions.search_titles(shelf, "BIG ").count() == 2
    assert questions.search_titles(shelf, "big _").count() == 0


def test_longest_book_with_and_without_ties(shelf):
    assert rows_of(questions.longest_book(shelf)) == [("Big A", 900)]
    assert rows_of(questions.longest_books(shelf)) == [("Big A", 900), ("Big B", 900)]


def test_top_authors_with_and_without_ties(shelf):
    expected_top = [("A1", 4), ("/a/A5", 1), ("A2", 1), ("A3", 1), ("A4", 1)]
    assert list(map(tuple, questions.top_authors(shelf).collect())) == expected_top
    assert set(rows_of(questions.top_authors_ranked(shelf))) == {
        *expected_top,
        (None, 1),
    }
    assert rows_of(questions.top_authors_ranked(shelf, k=1)) == [("A1", 4)]


def test_top_genres_with_and_without_ties(shelf):
    expected_top = [
        ("Fiction", 3),
        ("History", 3),
        ("Fiction.", 1),
        ("Juvenile", 1),
        ("Poetry", 1),
    ]
    assert list(map(tuple, questions.top_genres(shelf).collect())) == expected_top
    assert set(rows_of(questions.top_genres_ranked(shelf))) == {
        *expected_top,
        (None, 1),
    }


@examples(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([None, "", *"abcdefg"]), max_size=40), st.integers(1, 4)
)
def test_rankings_match_sorted_counts(spark, authors, k):
    books_df = books(spark, ({"author_id": author} for author in authors)).repartition(
        3
    )
    counts = sorted(
        Counter(authors).items(), key=lambda row: (-row[1], row[0] is None, row[0])
    )
    top_counts = sorted({count for _, count in counts})[-k:]
    assert list(map(tuple, questions.top_authors(books_df, k).collect())) == counts[:k]
    expected_with_ties = sort_rows(row for row in counts if row[1] in top_counts)
    assert rows_of(questions.top_authors_ranked(books_df, k)) == expected_with_ties


def test_average_pages_truncates_toward_zero(spark, shelf):
    assert rows_of(questions.average_pages(shelf)) == [(286,)]
    negative_pages_df = books(
        spark, [{"number_of_pages": -1}, {"number_of_pages": -2}, {}]
    )
    assert rows_of(questions.average_pages(negative_pages_df)) == [(-1,)]
    assert rows_of(questions.average_pages(books(spark, [{}]))) == [(None,)]


def test_yearly_report_is_sorted_by_year_descending(shelf):
    expected = [(2022, 1), (2001, 1), (1997, 2), (1980, 1), (1975, 0), (1950, 1)]
    assert (
        list(map(tuple, questions.build_yearly_author_report(shelf).collect()))
        == expected
    )
    assert (
        list(map(tuple, questions.build_yearly_author_report(shelf, years=2).collect()))
        == expected[:2]
    )


def test_only_selected_questions_are_answered(shelf):
    answers_df = questions.answer_questions(shelf, [5, 2, 5], keep_ties=False)
    assert rows_of(answers_df) == [(2, "Big A", 900), (5, None, 286)]


@pytest.mark.parametrize("numbers", [[0], [1, 7], []])
def test_invalid_question_numbers_raise(shelf, numbers):
    with pytest.raises(ValueError, match="1 to 6"):
        questions.answer_questions(shelf, numbers)


@pytest.fixture(scope="module")
def drops_to_sample(spark):
    drop_sizes = {drop_id: 200 for drop_id in range(50)} | {98: 20, 99: 3}
    return records(
        spark,
        (
            {"drop_id": drop_id}
            for drop_id, size in drop_sizes.items()
            for _ in range(size)
        ),
    )


def test_sample_is_uniform_and_has_expected_size(drops_to_sample):
    sample = rows_of(review_sample(drops_to_sample), "drop_id", "record_id")
    assert len(set(sample)) == len(sample) == 51 * 20 + 3
    in_first_half = [
        (record_id - 1) % 200 < 100 for drop_id, record_id in sample if drop_id < 50
    ]
    assert abs(sum(in_first_half) / 1000 - 0.5) < 2 / 1000**0.5


def test_sample_depends_on_seed_but_not_row_order(spark, drops_to_sample):
    sample = rows_of(review_sample(drops_to_sample, size=5, seed=1))
    assert (
        rows_of(review_sample(drops_to_sample.repartition(7), size=5, seed=1)) == sample
    )
    assert rows_of(review_sample(drops_to_sample, size=5, seed=2)) != sample
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert rows_of(review_sample(drops_to_sample, size=5, seed=1)) == sample
