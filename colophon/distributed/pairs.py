"""Pairwise co-occurrence counts for array elements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import get_shuffle_partitions

TILE_SIZE = 128


def count_pairs(
    df: DataFrame,
    array_col: Column,
    weight: Column | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Count the ``rows`` in which each pair of elements ``low`` < ``high`` co-occurs.

    ``array_col`` must have no null or duplicate elements, and each row counts ``weight`` times.
    Identical arrays are aggregated first, so each is exploded only once. Long arrays are split into
    square tiles and repartitioned, so no row yields more than ``tile_side`` squared pairs.
    """
    array_counts = (
        df.groupBy(F.sort_array(array_col).alias("members"))
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("rows"))
        .filter(F.size("members") > 1)
    )

    def explode_tile_starts(start_index: Column) -> Column:
        return F.explode(F.sequence(start_index, F.size("members"), F.lit(tile_side)))

    tiles = (
        array_counts.withColumn("low_start", explode_tile_starts(F.lit(1)))
        .withColumn("high_start", explode_tile_starts(F.col("low_start")))
        .select(
            F.slice("members", "low_start", tile_side).alias("lows"),
            F.slice("members", "high_start", tile_side).alias("highs"),
            "rows",
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "lows", "highs")
    )
    return (
        tiles.select(F.explode("lows").alias("low"), "highs", "rows")
        .select("low", F.explode("highs").alias("high"), "rows")
        .filter(F.col("low") < F.col("high"))
        .groupBy("low", "high")
        .agg(F.sum("rows").alias("rows"))
    )
