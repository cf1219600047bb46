"""Tests for the physical plan properties that let reports scale to large tables."""

import re

import pytest

from colophon.functions.json_lines import END_SENTINEL
from colophon.operators.cleansing import build_books
from colophon.plans import get_all_reports
from colophon.sources.dump import read_dump
from tests.support import get_physical_plan, settings

REPORTS = get_all_reports()


@pytest.fixture
def plan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_physical_plan(
            REPORTS[name](spark, str(data_dir / "sf0.001"))
        )


def get_scanned_columns(physical_plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan)
    return {name for schema in schemas for name in re.findall(r"(?:^|,)(\w+):", schema)}


def test_load_parses_each_line_once_and_does_not_shuffle(spark, tmp_path):
    (tmp_path / "dump.json").write_text("{}")
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        physical_plan = get_physical_plan(build_books(read_dump(spark, str(tmp_path))))
    assert physical_plan.count(f"from_json(StructField({END_SENTINEL},ArrayType") == 1
    assert "Exchange" not in physical_plan
    assert "Python" not in physical_plan


def test_questions_use_column_pruning_and_predicate_pushdown(plan):
    top_authors_plan = plan("top_authors")
    assert get_scanned_columns(top_authors_plan) == {
        "title",
        "authors",
        "number_of_pages",
        "publish_date",
    }
    assert "GreaterThan(number_of_pages,20)" in top_authors_plan
    assert get_scanned_columns(plan("books_per_genre")) == {"genres"}


@pytest.mark.parametrize("name", ["longest_book", "top_authors", "top_genres"])
def test_top_k_reports_avoid_global_sort(plan, name):
    physical_plan = plan(name)
    assert "TakeOrderedAndProject" in physical_plan
    assert "rangepartitioning" not in physical_plan


@pytest.mark.parametrize("name", ["top_authors_ranked", "top_genres_ranked"])
def test_rankings_with_ties_reuse_exchange_and_avoid_windows(plan, name):
    physical_plan = plan(name)
    assert "ReusedExchange" in physical_plan
    assert "Window" not in physical_plan


def test_all_credits_ranking_uses_materialized_counts(plan):
    physical_plan = plan("top_authors_all_credits")
    assert "FileScan" not in physical_plan
    assert "Window" not in physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "review_sample",
        "top_authors_per_year",
        "top_publishers_per_country",
        "ranked_title_search",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["longest_books", "longest_books_per_genre", "page_count_outliers"]
)
def test_books_are_filtered_without_hash_shuffle_or_nested_loop_join(plan, name):
    physical_plan = plan(name)
    assert "Exchange hashpartitioning" not in physical_plan
    assert "NestedLoop" not in physical_plan
