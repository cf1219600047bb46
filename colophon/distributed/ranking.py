"""Top-k queries that never shuffle all candidates, or all ties, to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.distributed.joins import get_shuffle_partitions


def top_rows(df: DataFrame, metric_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``, with ties by ``tiebreak_col``, nulls last."""
    return df.orderBy(F.desc(metric_col), F.asc_nulls_last(tiebreak_col)).limit(k)


def top_with_ties(df: DataFrame, metric_col: str, k: int) -> DataFrame:
    """Return all rows with one of the ``k`` highest distinct values of ``metric_col``.

    Equivalent to a dense rank up to ``k``, but filters on a threshold to avoid shuffling ties,
    which can be most of the rows. ``df`` is read twice, but if it is an aggregate of ``metric_col``
    alone, both reads reuse the same shuffle.
    """
    top_values = df.select(metric_col).distinct().orderBy(F.desc(metric_col)).limit(k)
    return df.filter(F.col(metric_col) >= top_values.agg(F.min(metric_col)).scalar())


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based row number in ``place``.

    Spark limits each group to ``k`` rows per partition before the shuffle, but only for ``k`` up to
    ``windowGroupLimitThreshold``. Above that, each group is salted and limited per salt first.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = _limit_by_row_number(df, [*group_by, salt], order_by, k).drop("place")
    return _limit_by_row_number(df, group_by, order_by, k)


def _limit_by_row_number(
    df: DataFrame, group_by: Sequence[str | Column], order_by: Sequence[Column], k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
