"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its local edges and picks a root for each. A
node assigned different roots by different tasks links those roots, and these links form the
contracted graph for the next iteration. Roots are picked by a reseeded hash each time, which
removes a constant fraction of the nodes even from a long chain, so it takes O(log n) iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from colophon.distributed.joins import join_lookup
from colophon.sources.workspace import ensure_checkpointed

EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest member node) and component ``size``.

    ``edges`` must have two non-null columns of the same type. Edge direction and duplicates are
    ignored. Use a self-loop to include an isolated node.
    """
    edges = edges.toDF("one", "other")
    root_mappings: list[DataFrame] = []
    while not root_mappings or not edges.isEmpty():
        roots = _local_roots(
            edges, seed=len(root_mappings), edges_in_memory=edges_in_memory
        )
        # A node has one root per chunk of edges, regardless of its degree.
        root_sets = ensure_checkpointed(
            roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        assignments = root_sets.withColumn("root", F.array_min("roots"))
        root_mappings.append(assignments.select("node", "root"))
        edges = assignments.select(
            F.col("root").alias("one"), F.explode("roots").alias("other")
        ).filter(F.col("one") != F.col("other"))

    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = labels.select(
            F.col("node").alias("root"), F.col("root").alias("final")
        )
        labels = join_lookup(mapping, final_roots, ["root"], "left").select(
            "node", F.coalesce("final", "root").alias("root")
        )
    component_stats = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, component_stats, ["root"]).select(
        "node", "component", "size"
    )


def _local_roots(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Return one (``node``, ``root``) row for each node in each chunk of edges."""
    ranked_edges = edges.select(
        "one",
        "other",
        F.xxhash64("one", F.lit(seed)).alias("one_rank"),
        F.xxhash64("other", F.lit(seed)).alias("other_rank"),
    )
    # Co-locating edges that share a node helps but is not required, so Spark may split a
    # high-degree node. Sorting keeps them in one chunk and makes chunking deterministic on retry.
    partitioned_edges = (
        ranked_edges.withColumn("meeting", F.greatest("one_rank", "other_rank"))
        .hint("rebalance", "meeting")
        .sortWithinPartitions("meeting", "one_rank", "other_rank")
        .drop("meeting")
    )

    # Nested functions are serialised with the tasks, so executors do not need this package.
    def union_find(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.chunked_array(chunk["one"].chunks + chunk["other"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate([chunk["one_rank"], chunk["other_rank"]])
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)

        # Nodes are now indexed by rank. Link each edge's higher root to its lower root and apply
        # path compression, until both endpoints of every edge have the same root.
        parent = np.arange(len(nodes))
        while not np.array_equal(parent[src], parent[dst]):
            edge_roots = np.stack([parent[src], parent[dst]])
            np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        roots = {"node": nodes.take(rank_order), "root": nodes.take(rank_order[parent])}
        return pa.table(roots).to_batches()

    def union_find_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_in_memory:
                yield from union_find(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield from union_find(pa.Table.from_batches(buffer))

    node_type = edges.schema["one"].dataType
    output_schema = StructType(
        [StructField("node", node_type), StructField("root", node_type)]
    )
    return partitioned_edges.mapInArrow(union_find_in_chunks, output_schema)
