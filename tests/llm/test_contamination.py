"""Test the positional index against a brute-force sliding-window reference."""

import random

import pytest

from colophon.llm import phrase_index
from colophon.llm.contamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    compute_index_overlap,
)
from colophon.llm.phrase_index import build_index, search_index
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    overlap,
    generate_prose,
    make_documents_with_ids,
    with_clashing_columns,
    words_of,
)
from tests.support import rows_of, make_df_from_tuples

RESULT_COLUMNS = ("id", "n_words", "n_hit", "item_ids")


def benchmark(spark, rows):
    return make_df_from_tuples(spark, rows, "item_id long, text string")


def expected_overlaps(texts, items, *options):
    item_words = {item_id: words_of(text) for item_id, text in items.items()}
    return [(i, *overlap(text, item_words, *options)) for i, text in enumerate(texts)]


def test_overlap_matches_sliding_window_reference(spark):
    rng = random.Random(1)
    items = {
        i: generate_prose(rng, length)
        for i, length in enumerate([40, 30, 14, 13, 12, 2, 0, 25, 25, 25, 25])
    }
    items |= {11: items[0], 12: None, 13: "Zoë's", 14: "la " * 20}
    texts = [
        *EDGE_CASE_TEXTS,
        items[3][:30],
        items[3][30:],
        "LA, " * 15,
        generate_prose(rng, 90_000) + " " + items[1],
    ]
    for item in rng.choices([text for text in items.values() if text], k=80):
        excerpt = " ".join(item.split()[rng.randint(0, 3) : rng.randint(10, 45)])
        texts.append(
            f"{generate_prose(rng, rng.randint(0, 50))} {excerpt}\n{rng.choice([excerpt, ''])}"
        )
    overlap_df = compute_benchmark_overlap(
        documents(spark, texts), benchmark(spark, items.items())
    )
    assert rows_of(overlap_df, *RESULT_COLUMNS) == expected_overlaps(texts, items)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_with_frequent_words_and_small_segments(spark, slop):
    rng = random.Random(slop)

    def generate_text(length):
        return " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=length))

    texts = [generate_text(rng.randint(0, 40)) for _ in range(60)]
    items = {i: generate_text(rng.randint(3, 7)) for i in range(6)}
    index = build_index(documents(spark, texts), segment_bytes=300)
    overlap_df = compute_index_overlap(index, benchmark(spark, items.items()), 5, slop)
    assert rows_of(overlap_df, *RESULT_COLUMNS) == expected_overlaps(
        texts, items, 5, slop
    )


def test_search_finds_all_matches_across_benchmark_blocks(spark):
    items = [(i, generate_prose(random.Random(i), 20)) for i in range(6)]
    index = build_index(documents(spark, [text for _, text in items]))
    matches_df = search_index(index, benchmark(spark, items), 13, block_bytes=300)
    assert rows_of(matches_df, "doc", "item", "start", "end") == [
        (i, str(i), 0, 20) for i in range(6)
    ]


@pytest.mark.parametrize(("window", "slop"), [(13, 0), (13, 2), (3, 4)])
def test_routed_search_matches_sliding_window_reference(spark, window, slop):
    rng = random.Random(slop)
    items = {i: generate_prose(rng, i) for i in range(45)} | {45: None, 46: "la " * 30}
    texts = [*EDGE_CASE_TEXTS, "la " * 14]
    for item in rng.choices([text for text in items.values() if text], k=120):
        words = item.split()[rng.randint(0, 3) : rng.randint(10, 45)]
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randint(0, len(words)), "gap")
        texts.append(" ".join(words))
    index = build_index(documents(spark, texts), segment_bytes=2000)
    matches_df = search_index(
        index, benchmark(spark, items.items()), window, slop, block_bytes=1000
    )
    matched_positions, matched_items = ([set() for _ in texts] for _ in range(2))
    for doc_id, item, start, end in rows_of(matches_df, "doc", "item", "start", "end"):
        matched_positions[doc_id].update(range(start, end))
        matched_items[doc_id].add(item)
    assert [*zip(map(len, matched_positions), map(sorted, matched_items))] == [
        row[2:] for row in expected_overlaps(texts, items, window, slop)
    ]


def test_large_benchmark_is_routed_once_and_pruned_to_candidates(spark, monkeypatch):
    routed_batches = []
    original_route = phrase_index.route_passages

    def route_spy(*args):
        routed_df = original_route(*args)
        routed_batches.append(
            routed_df.selectExpr("inline(passages)").select("item").collect()
        )
        return routed_df

    monkeypatch.setattr(phrase_index, "route_passages", route_spy)
    items = [(i, generate_prose(random.Random(i), 18)) for i in range(12_000)]
    index = build_index(
        documents(spark, [text for _, text in items[:50]]), segment_bytes=500
    )
    matches_df = search_index(index, benchmark(spark, items), 13)
    assert rows_of(matches_df, "doc", "item") == [(i, str(i)) for i in range(50)]
    assert [len(passages) for passages in routed_batches] == [50]


@pytest.mark.parametrize("large", [False, True])
def test_drops_documents_with_at_least_five_percent_overlap(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    item = generate_prose(random.Random(2), 13)
    at_threshold = item + " x" * 247
    below_threshold = item + " x" * 248
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (1, below_threshold),
        (None, item),
        (None, "clean"),
        (2, None),
    ]
    input_df = with_clashing_columns(make_documents_with_ids(spark, rows))
    clean_df = drop_contaminated(input_df, benchmark(spark, [(None, item)]))
    assert clean_df.columns == input_df.columns
    assert rows_of(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, below_threshold),
        (2, None),
    ]


def test_empty_or_null_input(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert rows_of(
        compute_benchmark_overlap(documents(spark, ["a"]), benchmark(spark, [])),
        *RESULT_COLUMNS,
    ) == [(0, 1, 0, [])]
    assert rows_of(
        compute_benchmark_overlap(
            documents(spark, [None]), benchmark(spark, [(1, "a")])
        ),
        *RESULT_COLUMNS,
    ) == [(0, 0, 0, [])]
