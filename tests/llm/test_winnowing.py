"""Test winnowing fingerprints against a pure-Python sliding-window reference."""

import random

import pytest
from pyspark.sql import functions as F

from colophon.llm.winnowing import (
    NGRAM_WORDS,
    WINDOW_SIZE,
    fingerprint_documents,
    likeness,
    rolling_hashes,
    select_minima,
    shared_positions,
    winnow,
)
from tests.llm.by_hand import (
    UINT64_MASK,
    fingerprint_by_hand,
    reference_jaccard_similarity,
    rotate_left,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import (
    evaluate_column_function,
    get_physical_plan,
    make_df_from_tuples,
)


def compare_pairs(spark, compare_fn, pairs):
    pairs_df = make_df_from_tuples(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, one string, other string",
    )
    fingerprints_df = pairs_df.select(
        "at", winnow("one").alias("one"), winnow("other").alias("other")
    )
    return [
        value
        for _, value in sorted(
            fingerprints_df.select(
                "at", compare_fn(F.col("one"), F.col("other"))
            ).collect()
        )
    ]


def test_rolling_hashes_satisfy_recurrence(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(63) for _ in range(40)]
    (hashes,) = evaluate_column_function(
        spark, lambda column: rolling_hashes(column, 5), [values], "array<long>"
    )
    assert len(hashes) == 36
    for i in range(35):
        assert (
            hashes[i + 1] & UINT64_MASK
            == rotate_left(hashes[i] & UINT64_MASK, 1)
            ^ rotate_left(values[i], 5)
            ^ values[i + 5]
        )


@pytest.mark.parametrize("window", [1, 4, 8])
def test_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    arrays = [
        [rng.randint(-2, 2) for _ in range(length)] for length in (*range(12), 200)
    ]
    selected = evaluate_column_function(
        spark, lambda column: select_minima(column, window), arrays, "array<long>"
    )
    for values, entries in zip(arrays, selected):
        starts = range(max(len(values) - window + 1, 1) if values else 0)
        positions = {
            min(range(start, len(values))[:window], key=lambda p: (values[p], -p))
            for start in starts
        }
        assert [tuple(entry) for entry in entries] == [
            (values[position], position) for position in sorted(positions)
        ]


def test_fingerprints_and_similarity_match_reference(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "ho " * 40,
        *(generate_prose(rng, count) for count in (*range(15), 900)),
    ]
    texts += [texts[-1], texts[-1][:3000] + generate_prose(rng, 300)]
    rows = fingerprint_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[*map(tuple, row.fingerprint)] for row in rows] == [
        *map(fingerprint_by_hand, texts)
    ]
    pairs = [*zip(texts, texts[1:])]
    assert compare_pairs(spark, likeness, pairs) == [
        reference_jaccard_similarity(*pair) for pair in pairs
    ]


def test_detects_shared_passages_at_guarantee_threshold(spark):
    rng = random.Random(2)
    passages = [generate_prose(rng, WINDOW_SIZE + NGRAM_WORDS - 1) for _ in range(40)]
    pairs = [
        (
            f"{generate_prose(rng, 30)} {passage} {generate_prose(rng, 9)}",
            f"{generate_prose(rng, 7)} {passage.upper()}",
        )
        for passage in passages
    ]
    for matches in compare_pairs(spark, shared_positions, pairs):
        assert matches and all(match.one - 30 == match.other - 7 for match in matches)


def test_similarity_reflects_overlap_across_entire_text(spark):
    rng = random.Random(3)
    long_text = generate_prose(rng, 60_000)
    unrelated_text = generate_prose(rng, 60_000)
    midpoint = len(long_text) // 2
    pairs = [
        (long_text, long_text),
        (long_text, unrelated_text[:midpoint] + long_text[midpoint:]),
        (long_text, unrelated_text),
        (None, "?"),
        ("a", ""),
        ("A!", "a"),
    ]
    assert compare_pairs(spark, likeness, pairs) == pytest.approx(
        [1, 1 / 3, 0, 1, 0, 1], abs=0.02
    )


def test_handles_edge_cases_without_shuffle_or_python_udf(spark):
    result = fingerprint_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    )
    assert [len(row.fingerprint) > 0 for row in result.orderBy("doc_id").collect()] == [
        False
    ] * 4 + [True] * 4
    assert_columns_preserved(result, "fingerprint")
    assert fingerprint_documents(documents(spark, [])).collect() == []
    plan = get_physical_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
