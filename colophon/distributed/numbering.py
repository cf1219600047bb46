"""Global row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.values import unique_column_name
from colophon.sources.workspace import ScratchSpace

# monotonically_increasing_id() is the partition id followed by this many bits of row index.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Add a zero-based row number as ``output_col``, ascending by ``order_by`` with nulls first.

    Tied rows get consecutive numbers and can span partitions. The driver collects only one count
    per partition. ``df`` is read twice, and the result is backed by ``scratch``.
    """
    source_partition_col = unique_column_name(df, "origin")
    sorted_df = scratch.table(
        df.withColumn(source_partition_col, F.spark_partition_id())
        .repartitionByRange(*order_by, source_partition_col)
        .sortWithinPartitions(*order_by)
        .drop(source_partition_col)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = F.from_json(
        F.lit(str([*accumulate(partition_sizes, initial=0)])), "array<long>"
    )
    return sorted_df.withColumn(
        output_col,
        offsets[partition_id] + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1),
    )
