"""Test repeated span removal against a brute-force reference that stores every byte window."""

import random

import pytest

from colophon.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    reference_span_removal,
    make_documents_with_ids,
    with_clashing_columns,
)
from tests.support import rows_of


def run_span_removal(spark, texts, **options):
    rows = sorted(remove_repeated_spans(documents(spark, texts), **options).collect())
    return [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]


def generate_corpus(seed):
    rng = random.Random(seed)
    line = generate_prose(rng, 12)
    passage = generate_prose(rng, 80)
    long_text = generate_prose(rng, 30_000)
    texts = [
        " ".join(
            [
                generate_prose(rng, rng.randint(0, 30)),
                shared_text,
                generate_prose(rng, rng.randint(0, 30)),
            ]
        )
        for shared_text in rng.choices(
            [line, passage, passage[rng.randint(0, 200) :], ""], k=150
        )
    ]
    texts += [
        "x" * 99,
        "x" * 100,
        "y" * 101,
        "abc" * 34,
        "é" * 5000,
        passage[:99],
        passage[:100],
    ]
    texts += [
        long_text,
        long_text[5000:150_000] + "!" + long_text[150_000:],
        passage * 3,
        *texts[:5],
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def test_removes_exactly_the_repeated_bytes(spark):
    texts = generate_corpus(1)
    assert run_span_removal(spark, texts) == reference_span_removal(texts, 100)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_preserves_result(spark):
    texts = generate_corpus(2)
    assert run_span_removal(
        spark, texts, pieces_per_anchor=2
    ) == reference_span_removal(texts, 100)


@pytest.mark.parametrize("min_bytes", [1, 7, 23])
def test_custom_min_bytes_matches_reference(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices("ab\0", [20, 5, 1], k=rng.randint(0, 300)))
        for _ in range(60)
    ]
    assert run_span_removal(
        spark, texts, min_bytes=min_bytes
    ) == reference_span_removal(texts, min_bytes)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(random.Random(3), 40)
    docs_df = make_documents_with_ids(
        spark, [(None, text), (-5, text), (-5, text), (7, None), (7, "short")]
    )
    result = remove_repeated_spans(with_clashing_columns(docs_df))
    text_bytes = text.encode()
    assert rows_of(result, "doc_id", "kept") == [
        (None, b""),
        (-5, text_bytes),
        (-5, text_bytes),
        (7, b""),
        (7, b"short"),
    ]
    assert_columns_preserved(result, "spans", "kept")


def test_handles_empty_input(spark):
    assert run_span_removal(spark, []) == []
