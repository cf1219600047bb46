"""Tests that compare the skew-resistant primitives with simple reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from colophon.distributed import components
from colophon.distributed.joins import join_lookup, bloom_prefilter, salted_join
from colophon.distributed.numbering import add_global_row_number
from colophon.distributed.pagerank import pagerank
from colophon.distributed.pairs import count_pairs
from colophon.sources.workspace import ScratchSpace
from tests.support import (
    sort_rows,
    get_physical_plan,
    rows_of,
    settings,
    make_df_from_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half the rows are identical and a few have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 101 > 0, F.col("id") % 500)
    return spark.range(0, 20_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(400).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [join_lookup, salted_join])
def test_lookup_joins_match_plain_join(skewed, lookup, join, how):
    assert rows_of(join(skewed, lookup, ["key"], how)) == rows_of(
        skewed.join(lookup, "key", how)
    )


def test_small_lookup_join_avoids_shuffle(skewed, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_lookup(skewed, lookup, ["key"])
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_join_spreads_hot_key_across_partitions(skewed, lookup):
    joined_df = join_lookup(skewed, lookup, ["key"], "left_semi")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 10_000 * 0.6


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_handles_arbitrary_column_names_and_types(skewed, lookup, how):
    left_df = skewed.selectExpr(
        "int(key) AS `the.key`",
        "map('a', key) AS tags",
        "parse_json('[1]') AS loose",
        "null AS nothing",
        "'own' AS `meta.url`",
        "'own' AS `tick``ed`",
        *(f"'own' AS {name}" for name in ("_key", "_SALT", "_salts", "count")),
    )
    right_df = lookup.selectExpr(
        "key AS `the.key`", "value AS _salt_", "map(1, value) AS _key_"
    )

    def collect_as_json(joined_df):
        return rows_of(joined_df.select(F.to_json(F.struct("*"))))

    salted_df = salted_join(left_df, right_df, ["the.key"], how)
    assert collect_as_json(salted_df) == collect_as_json(
        left_df.join(right_df, ["the.key"], how)
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("string(id) AS key", "id AS _word")
    keys_df = spark.range(0, 50_000, 25).selectExpr("string(id) AS key")
    passed_ids = {
        row_id for _, row_id in bloom_prefilter(df, keys_df, ["key"]).collect()
    }
    assert set(range(0, 50_000, 25)) <= passed_ids and len(passed_ids) < 2000 + 250
    assert bloom_prefilter(df, keys_df.limit(0), ["key"]).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_global_row_numbering_is_ordered_and_distributed(spark, skewed):
    with ScratchSpace(spark, "numbers") as scratch:
        numbered_df = add_global_row_number(skewed, ["key"], "number", scratch)
        expected = [
            (row_number, key) for row_number, (key,) in enumerate(rows_of(skewed))
        ]
        assert rows_of(numbered_df, "number", "key") == expected
        rows_per_file = numbered_df.groupBy(F.input_file_name()).count().collect()
        assert max(row["count"] for row in rows_per_file) < 20_000 / 4
        assert (
            add_global_row_number(skewed.limit(0), ["key"], "number", scratch).collect()
            == []
        )


@pytest.mark.parametrize("tile_side", [1, 3, 128])
def test_pair_counts_match_itertools_combinations(spark, tile_side):
    rng = random.Random(1)
    groups = [rng.sample(range(12), rng.randint(0, 10)) for _ in range(60)] * 2
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    df = make_df_from_tuples(
        spark, [(members,) for members in [*groups, None]], "members array<int>"
    )
    actual_df = count_pairs(df, F.col("members"), tile_side=tile_side)
    assert rows_of(actual_df) == sort_rows(
        (*pair, count) for pair, count in expected.items()
    )


def reference_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)
    return sort_rows(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def make_mixed_graph():
    rng = random.Random(2)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(700, 1000)]
    random_edges = [
        (rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)
    ]
    return [*chain, *star, *random_edges, (-5, -5), (3, 2), (2, 3)]


def test_connected_components_with_string_node_ids(spark):
    edges = [("😀", "ｚ"), ("b", "a"), ("c", "b"), ("", ""), ("a", "b")]
    actual_df = components.connected_components(
        make_df_from_tuples(spark, edges, "one string, other string")
    )
    assert rows_of(actual_df) == reference_connected_components(edges)


@pytest.mark.usefixtures("as_if_large")
def test_components_spanning_partitions_converge_in_few_passes(spark, monkeypatch):
    passes = []
    original_local_roots = components._local_roots
    monkeypatch.setattr(
        components,
        "_local_roots",
        lambda *args, **kw: passes.append(1) or original_local_roots(*args, **kw),
    )
    edges = make_mixed_graph()
    actual_df = components.connected_components(
        make_df_from_tuples(spark, edges, "one long, other long"), 1
    )
    assert rows_of(actual_df) == reference_connected_components(edges)
    assert 2 < len(passes) < 16


def test_task_retry_finds_same_roots_regardless_of_row_order(spark):
    def compute_local_roots(edges):
        edges_df = make_df_from_tuples(spark, edges, "one long, other long").coalesce(1)
        return rows_of(components._local_roots(edges_df, seed=0, edges_in_memory=50))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert compute_local_roots(make_mixed_graph()) == compute_local_roots(
            make_mixed_graph()[::-1]
        )


def reference_pagerank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        adjacency[nodes.index(src), nodes.index(dst)] = adjacency[
            nodes.index(dst), nodes.index(src)
        ] = 1
    degrees = adjacency.sum(axis=0)
    coefficients = np.eye(len(nodes)) - damping * adjacency / degrees
    return (
        nodes,
        degrees,
        np.linalg.solve(coefficients, np.full(len(nodes), 1 - damping)),
    )


@pytest.mark.parametrize(
    ("damping", "neighbours_per_row", "large"), [(0.85, 10_000, False), (0.6, 7, True)]
)
def test_pagerank_matches_reference_within_tolerance(
    spark, request, damping, neighbours_per_row, large
):
    if large:
        request.getfixturevalue("as_if_large")
    edges = {tuple(sorted(edge)) for edge in make_mixed_graph() if edge[0] != edge[1]}
    edges |= set(combinations(range(290, 320), 2))
    edges_df = make_df_from_tuples(spark, sorted(edges), "one long, other long")
    actual = rows_of(pagerank(edges_df, damping, 0.005, neighbours_per_row))
    nodes, degrees, scores = reference_pagerank(edges, damping)
    assert [(node, degree) for node, degree, _ in actual] == list(zip(nodes, degrees))
    np.testing.assert_allclose([score for _, _, score in actual], scores, rtol=0.005)


def test_pagerank_raises_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr("colophon.distributed.pagerank._error_bound", lambda *_: 0.5)
    monkeypatch.setattr("colophon.distributed.pagerank.MAX_STALLED_ROUNDS", 2)
    with pytest.raises(ArithmeticError, match="tolerance"):
        pagerank(spark.createDataFrame([(1, 2)], "one int, other int"))
