"""Streaming deduplication that tolerates key skew."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key. Deduplication state never expires.

    On a stream, ``dropDuplicates`` shuffles every row by key with no partial aggregation, so
    duplicates are first reduced on the map side.
    """
    prefiltered = df.where(is_first_in_batch(F.to_json(F.struct(*key_columns))))
    return prefiltered.dropDuplicates(list(key_columns))


def is_first_in_batch(key: Column) -> Column:
    """Flag the first occurrence of each key in an Arrow batch. Only the key is sent to Python."""

    @F.pandas_udf("boolean")
    def is_first(keys: pd.Series) -> pd.Series:
        return ~keys.duplicated()

    return is_first.asNondeterministic()(key)
