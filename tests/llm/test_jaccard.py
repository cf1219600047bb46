"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colophon.llm import jaccard
from colophon.llm.jaccard import (
    SimilarityConfig,
    band_hashes,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    reference_jaccard_clusters,
    generate_prose,
    make_documents_with_ids,
    with_clashing_columns,
)
from tests.support import rows_of, make_df_from_tuples


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_prose(rng, 1)
    return " ".join(words)


def generate_corpus(seed):
    """Generate large and small clusters, an edit chain, a shared passage and exact duplicates."""
    rng = random.Random(seed)
    base_text = generate_prose(rng, 150)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    texts = [edited(rng, base_text, rng.randint(0, 4)) for _ in range(120)]
    for original in (generate_prose(rng, rng.randint(5, 200)) for _ in range(25)):
        texts += [
            edited(rng, original, rng.randint(0, 3)) for _ in range(rng.randint(1, 4))
        ]
    for _ in range(20):
        texts.append(
            edited(
                rng, texts[-1] if len(texts[-1]) > 900 else generate_prose(rng, 200), 3
            )
        )
    texts += [f"{passage} {generate_prose(rng, rng.randint(1, 40))}" for _ in range(40)]
    texts += [
        long_text,
        edited(rng, long_text, 99),
        long_text[:3000] + generate_prose(rng, 9000),
        "Two words",
        "two, WORDS",
    ]
    texts += [*EDGE_CASE_TEXTS, *rng.choices(texts, k=30)]
    rng.shuffle(texts)
    return texts


def test_links_and_clusters_match_reference(spark):
    texts = generate_corpus(1)
    joined_df = jaccard_join(documents(spark, texts))
    assert rows_of(
        joined_df, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_clusters(texts)


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_counts_each_link_once(spark):
    texts = generate_corpus(2)
    joined_df = jaccard_join(documents(spark, texts), tile_bytes=30_000)
    assert rows_of(
        joined_df, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_clusters(texts)


@pytest.mark.parametrize("tile_bytes", [4096, 50_000])
def test_counts_each_link_once_in_dense_clusters_with_outliers(spark, tile_bytes):
    rng = random.Random(3)
    base_text = generate_prose(rng, 300)
    variant = edited(rng, base_text, 6)
    texts = [
        edited(rng, original, rng.choice([1, 1, 2, 3, 4, 5, 9]))
        for original in (base_text, variant, generate_prose(rng, 200))
        for _ in range(40)
    ]
    texts += rng.choices(texts, k=20)
    joined_df = jaccard_join(documents(spark, texts), tile_bytes=tile_bytes)
    assert rows_of(
        joined_df, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_clusters(texts)


def test_large_dense_cluster_skips_pairwise_comparison(spark):
    # At two texts per tile side, an all-pairs comparison would need 100 million tiles.
    count = 30_000
    base_text = generate_prose(random.Random(4), 80)
    near_duplicates_df = spark.range(count).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.lit(base_text), "id").alias("text"),
    )
    counts_df = (
        jaccard_join(near_duplicates_df, tile_bytes=4096)
        .groupBy("class_id", "n_links")
        .count()
    )
    assert rows_of(counts_df, "class_id", "n_links", "count") == [(0, count - 1, count)]


def test_links_between_templated_texts_match_reference(spark):
    rng = random.Random(7)
    template = generate_prose(rng, 124)
    texts = [
        f"{template} {generate_prose(rng, rng.randint(0, 45))}" for _ in range(200)
    ]
    texts += [edited(rng, text, rng.randint(1, 4)) for text in rng.choices(texts, k=60)]
    joined_df = jaccard_join(documents(spark, texts), tile_bytes=20_000)
    assert rows_of(
        joined_df, "doc_id", "class_id", "n_links"
    ) == reference_jaccard_clusters(texts)


def test_texts_sharing_only_a_template_are_pruned_before_verification(
    spark, monkeypatch
):
    # Pairwise similarity is 0.6 to 0.7, except for 100 texts that copy another's unique suffix.
    verified_counts = []
    original_dealt = jaccard._dealt
    monkeypatch.setattr(
        jaccard,
        "_dealt",
        lambda df: verified_counts.append(df.count()) or original_dealt(df),
    )
    template = generate_prose(random.Random(8), 64)
    texts = [
        " ".join([template, *(f"w{doc_id}x{i}" for i in range(13 + doc_id % 8))])
        for doc_id in range(20_000)
    ]
    joined_df = jaccard_join(
        documents(spark, [*texts, *(f"{text} end" for text in texts[:100])])
    )
    assert rows_of(
        joined_df.filter("n_links > 0"), "doc_id", "class_id", "n_links"
    ) == [
        (doc_id, doc_id % 20_000, 1) for doc_id in [*range(100), *range(20_000, 20_100)]
    ]
    assert verified_counts[0] <= 200 * SimilarityConfig().banding()[0]


def test_keeps_first_document_per_cluster_when_linked_through_hubs(spark):
    texts = generate_corpus(5)
    deduped_df = drop_near_duplicates(documents(spark, texts), tile_bytes=30_000)
    expected_ids = {(class_id,) for _, class_id, _ in reference_jaccard_clusters(texts)}
    assert rows_of(deduped_df, "doc_id") == sorted(expected_ids)


def test_deduplicates_large_sparse_cluster_without_pairwise_comparison(spark):
    # Each variant is similar to the original but to few other variants. An all-pairs comparison
    # would need three million tiles.
    words = generate_prose(random.Random(6), 80).split()
    variants = [
        " ".join([*words[: 4 + i % 72], f"edit{i}", *words[5 + i % 72 :]])
        for i in range(5000)
    ]
    input_df = documents(spark, [*variants, " ".join(words)])
    min_doc_id = input_df.agg(F.min("doc_id")).first()[0]
    assert rows_of(drop_near_duplicates(input_df, tile_bytes=4096), "doc_id") == [
        (min_doc_id,)
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"),
    [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (0.95, 0.999), (1, 0.9)],
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert (
        1 - (1 - threshold**rows) ** bands
        >= recall
        > 1 - (1 - threshold**rows) ** (bands - 1)
    )


def test_lsh_collision_rate_at_threshold_matches_theory():
    config = SimilarityConfig(recall=0.9)
    bands, rows = config.banding()
    # The shorter text contains the first 80 of the longer text's 100 n-grams.
    texts = [
        " ".join(f"w{pair}x{i}" for i in range(length))
        for pair in range(2000)
        for length in (104, 84)
    ]
    keys = (
        band_hashes(pa.array(texts), config).flatten().to_numpy().reshape(-1, 2, bands)
    )
    collision_rate = np.mean((keys[:, 0] == keys[:, 1]).any(axis=1))
    assert collision_rate == pytest.approx(1 - (1 - 0.8**rows) ** bands, abs=0.025)


@pytest.mark.parametrize("large", [False, True])
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 100) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a + " x"),
        (5, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    input_df = with_clashing_columns(make_documents_with_ids(spark, rows))
    joined_df = jaccard_join(input_df)
    assert rows_of(joined_df, "doc_id", "class_id", "n_links") == [
        (None, None, 1),
        (None, None, 1),
        (None, 5, 2),
        (5, 5, 0),
        (5, 5, 2),
        (5, 5, 2),
        (8, 8, 1),
        (9, 8, 1),
    ]
    assert_columns_preserved(joined_df, "class_id", "n_links")
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert {*rows_of(deduped_df, "doc_id", "text")} == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
    }
    assert deduped_df.count() == 4


def test_breaks_id_ties_by_text_then_remaining_columns(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 100) for seed in range(3)
    )
    expected = [(None, text_c, "a"), *sorted([(1, text_a, "b"), (1, text_b, "a")])]
    duplicates = [
        (1, f"{text_a} x", "a"),
        (1, text_a, "c"),
        (2, text_b, "a"),
        (None, f"{text_c} x", "a"),
    ]
    input_df = make_df_from_tuples(
        spark, [*duplicates, *expected], "doc_id long, text string, source string"
    )
    assert rows_of(drop_near_duplicates(input_df)) == expected


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
