"""Tests for checkpointing and cleanup of intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from colophon.distributed.pagerank import pagerank
from colophon.sources.workspace import ScratchSpace, ensure_checkpointed, get_shared_dir


def list_work_dirs(spark, prefix):
    return list(Path(urlparse(get_shared_dir(spark)).path).glob(f"{prefix}-*"))


def test_scratch_tables_are_deleted_on_release_or_exception(spark):
    input_df = spark.range(3)
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark, "passing") as scratch:
        first_df = scratch.table(input_df)
        second_df = scratch.table(input_df)
        scratch.release(first_df, input_df)
        assert len(list_work_dirs(spark, "passing")) == 1 and second_df.count() == 3
        raise ZeroDivisionError
    assert list_work_dirs(spark, "passing") == []


def test_ensure_checkpointed_is_idempotent(spark):
    checkpointed_df = ensure_checkpointed(spark.range(3))
    assert ensure_checkpointed(checkpointed_df) is checkpointed_df
    assert ensure_checkpointed(checkpointed_df.filter("id > 0")).count() == 2


def test_pagerank_cleans_up_intermediate_results(spark):
    scores_df = pagerank(spark.range(20).selectExpr("id", "id + 1"))
    assert list_work_dirs(spark, "scores") == [] and scores_df.count() == 21
