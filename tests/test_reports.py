"""Compare built-in reports with their reference SQL on sample, edge-case and empty catalogues."""

import re
from pathlib import Path

import pytest

from colophon.plans import get_all_reports, load_expected_sql
from tests.odd_catalogue import write_catalogue
from tests.support import assert_same_table, run_duckdb_sql

REPORTS = get_all_reports()
REPORTS_WITH_SQL = [
    name for name, report in REPORTS.items() if load_expected_sql(report)
]
REPORTS_WITHOUT_SQL = [name for name in REPORTS if name not in REPORTS_WITH_SQL]

# Reports that use a fallback strategy when a lookup table is too large to broadcast.
REPORTS_WITH_LOOKUPS = [
    "coauthor_groups",
    "genre_pairs",
    "genre_share_by_decade",
    "isbn_clusters",
    "longest_books_per_genre",
    "page_count_outliers",
    "phrase_search_counts",
    "ranked_title_search",
    "redelivered_drops",
    "scheduled_load_runs",
    "stream_edit_windows",
    "stream_title_alerts",
]


@pytest.fixture(scope="module")
def odd_catalogue(tmp_path_factory):
    return write_catalogue(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def empty_catalogue(tmp_path_factory):
    return write_catalogue(tmp_path_factory.mktemp("empty"), empty=True)


def assert_report_matches_sql(spark, name, input_dir):
    report = REPORTS[name]
    assert_same_table(
        report(spark, str(input_dir)).toArrow(),
        run_duckdb_sql(load_expected_sql(report), input_dir),
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_catalogue(spark, data_dir, name):
    assert_report_matches_sql(spark, name, data_dir / "sf0.01")


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_case_catalogue(spark, odd_catalogue, name):
    assert_report_matches_sql(spark, name, odd_catalogue)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_empty_catalogue(spark, empty_catalogue, name):
    assert_report_matches_sql(spark, name, empty_catalogue)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", REPORTS_WITH_LOOKUPS)
def test_report_matches_sql_without_broadcasts(spark, data_dir, name):
    assert_report_matches_sql(spark, name, data_dir / "sf0.001")


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_estimates_handle_edge_case_and_empty_catalogues(
    spark, odd_catalogue, empty_catalogue, name
):
    assert REPORTS[name](spark, str(odd_catalogue)).collect()
    assert not REPORTS[name](spark, str(empty_catalogue)).collect()


def test_trial_runs_clean_up_temporary_databases(spark, odd_catalogue):
    databases_before = spark.catalog.listDatabases()
    REPORTS["merge_new_books"](spark, str(odd_catalogue)).collect()
    assert spark.catalog.listDatabases() == databases_before


def test_every_report_is_documented():
    report_docs = (Path(__file__).parents[1] / "REPORTS.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", report_docs, re.MULTILINE)) == REPORTS.keys()
