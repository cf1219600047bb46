"""Test the Merkle manifest against a pure-Python reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from colophon.llm.merkle import (
    ManifestLayout,
    build_manifest,
    find_missing_entries,
    proof_digest,
    verify_rows,
)
from tests.llm.by_hand import (
    digest,
    reference_root_from_proof,
    reference_leaf_hash,
    reference_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import sort_rows, rows_of, make_df_from_tuples

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def assert_manifest_matches_reference(rows, manifest):
    actual_df = manifest.withColumn("proof", proof_digest(F.col("siblings")))
    assert rows_of(
        actual_df, "entry", "id", "leaf", "subroot", "root", "proof", "on_left"
    ) == [
        (
            entry,
            *fields,
            digest(*map("".join, proof)),
            [bool(left) for left, _ in proof],
        )
        for entry, (*fields, proof) in enumerate(reference_manifest(rows))
    ]


def generate_corpus(counts_by_lang):
    rng = random.Random(len(counts_by_lang))
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = rng.sample(range(-50, 5000), len(langs))
    return [
        (doc_id, rng.choice(["-", "", None]), lang, rng.choice([1, None]), text)
        for doc_id, lang, text in zip(
            ids, langs, rng.choices(EDGE_CASE_TEXTS, k=len(ids))
        )
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rows = generate_corpus(
        {"en": 70, None: 3, "": 1, "😀": 2, "ｚ": 16, "de": 17, "fr": 1}
    )
    duplicate = (7000, "a", "en", 1, "twin")
    return [
        *rows,
        duplicate,
        duplicate,
        (7000, "b", "de", 2, "x" * 3_000_000),
        (None,) * 5,
    ]


@pytest.fixture(scope="module")
def manifest(spark, odd_rows):
    input_df = with_clashing_columns(
        make_df_from_tuples(spark, odd_rows, DOCUMENTS_SCHEMA)
    )
    return build_manifest(input_df, levels_per_pass=4)


def test_manifest_matches_reference_for_varied_tree_heights_and_edge_cases(
    odd_rows, manifest
):
    assert_manifest_matches_reference(odd_rows, manifest)


@pytest.mark.usefixtures("as_if_large")
def test_deep_tree_with_skewed_groups_matches_reference(spark):
    rows = generate_corpus({"hot": 1500} | {f"lang{i}": 1 + i % 3 for i in range(70)})
    assert_manifest_matches_reference(
        rows,
        build_manifest(
            make_df_from_tuples(spark, rows, DOCUMENTS_SCHEMA).repartition(5)
        ),
    )


def test_only_unchanged_rows_pass_verification(spark, odd_rows, manifest):
    modified_rows = [
        (doc_id, source, "en", 99, text)
        for doc_id, source, _, _, text in odd_rows[:-4:9]
    ]
    input_df = make_df_from_tuples(
        spark,
        [*odd_rows, *modified_rows, (9999, "a", "en", 1, "new")],
        DOCUMENTS_SCHEMA,
    )
    entries = reference_manifest(odd_rows)
    proofs = {doc_id: proof for doc_id, *_, proof in entries}
    root = entries[0][3]
    assert rows_of(
        verify_rows(input_df, manifest), "id", "copies", "folded_root", "verified"
    ) == (
        sort_rows(
            [
                *((row[0], odd_rows.count(row), root, True) for row in set(odd_rows)),
                *(
                    (
                        row[0],
                        1,
                        reference_root_from_proof(
                            reference_leaf_hash(row), proofs[row[0]]
                        ),
                        False,
                    )
                    for row in modified_rows
                ),
                (9999, 1, None, False),
            ]
        )
    )


def test_detects_missing_rows_and_rejects_wrong_root(spark, odd_rows, manifest):
    input_df = make_df_from_tuples(spark, odd_rows[2:], DOCUMENTS_SCHEMA)
    missing_df = find_missing_entries(manifest, verify_rows(input_df, manifest))
    assert rows_of(missing_df, "id") == sorted(row[:1] for row in odd_rows[:2])
    assert (
        verify_rows(input_df, manifest, root=digest("other"))
        .filter("verified")
        .isEmpty()
    )


def test_single_row_leaf_equals_root_with_custom_layout(spark):
    layout = ManifestLayout(
        ["file.name", "size"], group_column="size", id_column="file.name"
    )
    input_df = make_df_from_tuples(spark, [("é", 12)], "`file.name` string, size int")
    result_df = verify_rows(input_df, build_manifest(input_df, layout), layout)
    leaf = digest("2:é2:12")
    assert rows_of(
        result_df, "id", "leaf", "subroot", "root", "siblings", "verified"
    ) == [("é", leaf, leaf, leaf, [], True)]


def test_empty_input(spark):
    empty_df = make_df_from_tuples(spark, [], DOCUMENTS_SCHEMA)
    assert verify_rows(empty_df, build_manifest(empty_df)).collect() == []
