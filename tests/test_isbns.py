"""Tests for ISBN normalization and clustering. The ISBNs are textbook examples or synthetic."""

import pytest

from colophon.functions.isbn import compact_isbn, to_isbn_13
from colophon.operators.isbns import find_invalid_isbns, isbn_clusters
from tests.support import evaluate_column_function, records, rows_of


def isbn(sequence_number):
    """Build a valid ISBN-13 from a sequence number."""
    body = f"978{sequence_number:09d}"
    weighted_sum = sum(int(digit) * weight for digit, weight in zip(body, (1, 3) * 6))
    return f"{body}{-weighted_sum % 10}"


def test_normalizes_valid_isbns_to_isbn_13(spark):
    cases = {
        "0-306-40615-2": "9780306406157",
        "978 0 306 40615 7": "9780306406157",
        "080442957x": "9780804429573",
        "979-10-90636-07-1": "9791090636071",
        "0000000000": "9780000000002",
        "0306406153": None,
        "X306406152": None,
        "0306406152\n": None,
        "٠306406152": None,
        "9770306406158": None,
        "": None,
        None: None,
    }
    normalized = evaluate_column_function(
        spark, lambda raw: to_isbn_13(compact_isbn(raw)), cases
    )
    assert normalized == list(cases.values())


def test_validates_each_isbn_field_against_its_own_format(spark):
    isbn_fields = {
        "isbn_10": ["0306406152", isbn(1), " - ", "0306406153"],
        "isbn_13": [None, "0306406152"],
    }
    assert rows_of(
        find_invalid_isbns(records(spark, [isbn_fields, {}])),
        "field",
        "place",
        "problem",
    ) == [
        ("isbn_10", 2, "malformed"),
        ("isbn_10", 3, "empty"),
        ("isbn_10", 4, "check_digit"),
        ("isbn_13", 1, "empty"),
        ("isbn_13", 2, "malformed"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_clustering_handles_long_chains_and_placeholder_isbn(spark):
    chain = [{"isbn_13": [isbn(i), isbn(i + 1)]} for i in range(160, 100, -1)]
    placeholders = [{"isbn_10": ["0000000000"]}, {"isbn_13": [isbn(0)]}] * 200
    unlinked = [{"isbn_13": [isbn(7)]}, {"isbn_13": ["junk"]}, {}]
    clusters_df = isbn_clusters(records(spark, chain + placeholders + unlinked))
    assert rows_of(clusters_df.groupBy("cluster_id", "cluster_size").count()) == [
        (1, 60, 60),
        (61, 400, 400),
        (461, 1, 1),
    ]
