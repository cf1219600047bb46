"""Partition sets into blocks by prefix filtering, so that similar sets always share a block.

Values are sorted by ascending frequency. Two sets with Jaccard similarity t share at least a
fraction t of the larger set and 2t / (1 + t) of the smaller. Their first shared value therefore
falls within a short *prefix* of each, with a tighter bound for the smaller set. Sets that share
only boilerplate have prefixes of unique values, so they are separated without pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.components import connected_components
from colophon.distributed.joins import join_lookup
from colophon.sources.workspace import ScratchSpace

# Ensures floating-point rounding can only lengthen a prefix, never shorten it.
_EPSILON = 1e-6


def assign_similarity_blocks(
    sets: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Assign a block (``cell``) to each ``node`` whose distinct ``values`` may be similar to another's."""
    sets = scratch.table(sets)
    size = F.size("values").alias("size")
    entries = sets.select("node", size, F.explode("values").alias("value"))
    shared_values = entries.groupBy("value").count().filter("count > 1")
    values_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))[
        "value"
    ]
    ordered = (
        join_lookup(entries, shared_values, ["value"])
        .groupBy("node", "size")
        .agg(values_by_frequency.alias("shared"))
    )
    prefixes = scratch.table(
        ordered.select(
            "node",
            _prefix_length(2 * threshold / (1 + threshold)).alias("short"),
            F.posexplode(F.slice("shared", 1, _prefix_length(threshold))).alias(
                "place", "value"
            ),
        )
    )
    scratch.release(sets)

    blocking_keys = (
        prefixes.groupBy("value")
        .agg(
            F.min("node").alias("first"),
            (F.bool_or(F.col("place") < F.col("short")) & (F.count("*") > 1)).alias(
                "is_live"
            ),
        )
        .filter("is_live")
    )
    edges = (
        join_lookup(prefixes, blocking_keys, ["value"])
        .select("node", "first")
        .distinct()
    )
    return connected_components(edges).select("node", F.col("component").alias("cell"))


def _prefix_length(min_overlap_ratio: float) -> Column:
    """Return the number of ``shared`` values in the prefix. Values unique to a set sort first."""
    min_overlap = F.ceil(min_overlap_ratio * F.col("size") - _EPSILON).cast("int")
    return F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
