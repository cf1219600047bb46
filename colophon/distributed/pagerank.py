"""PageRank on an undirected graph, with a guaranteed relative error bound.

A node's score is ``1 - damping`` plus ``damping`` times the sum of its neighbours' contributions.
An undirected graph allows Chebyshev acceleration (Golub and Varga, 1961), which converges in under
a third as many iterations as plain power iteration.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.distributed.joins import fits_broadcast, join_lookup
from colophon.sources.workspace import ScratchSpace, ensure_checkpointed

NEIGHBOURS_PER_ROW = 10_000
STEPS_PER_CHECKPOINT = 5

# Chebyshev convergence is not monotonic, but the error must improve within this many rounds.
MAX_STALLED_ROUNDS = 10

# Allowance for relative floating-point error when summing many doubles into a score.
_SUM_TOLERANCE = 1e-10


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
    neighbours_per_row: int = NEIGHBOURS_PER_ROW,
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``score``, within relative error ``tolerance``.

    ``edges`` must have two columns and list each edge once, with no self-loops. Scores average 1.
    Raises ``ArithmeticError`` if convergence stalls before reaching the tolerance.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    edges = ensure_checkpointed(edges.toDF("node", "neighbour"))
    directed_edges = edges.union(edges.select("neighbour", "node"))
    degrees = ensure_checkpointed(
        directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    num_slices = F.ceil(F.col("degree") / neighbours_per_row)
    adjacency = _build_adjacency_slices(
        directed_edges, degrees.select("node", num_slices.alias("slices"))
    )
    if fits_broadcast(adjacency):
        adjacency = F.broadcast(adjacency)

    step = _make_iteration_step(adjacency, num_slices, damping)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    weights = _chebyshev_weights(damping)
    state = degrees.withColumns({"score": F.lit(1.0), "previous": F.lit(1.0)})
    num_steps = STEPS_PER_CHECKPOINT
    best_error_ratio = math.inf
    stalled_rounds = 0
    with ScratchSpace(edges.sparkSession, "scores") as scratch:
        while stalled_rounds < MAX_STALLED_ROUNDS:
            previous_state = state
            for weight in islice(weights, num_steps):
                state = step(state, weight)
            state = scratch.table(state)
            scratch.release(previous_state)
            error_ratio = _error_bound(state, damping) * (1 + tolerance) / tolerance
            if error_ratio <= 1:
                return ensure_checkpointed(
                    state.select("node", "degree", F.col("previous").alias("score"))
                )
            stalled_rounds = 0 if error_ratio < best_error_ratio else stalled_rounds + 1
            best_error_ratio = min(best_error_ratio, error_ratio)
            num_steps = min(
                STEPS_PER_CHECKPOINT,
                math.ceil(-math.log(error_ratio, convergence_rate)),
            )
    raise ArithmeticError(f"the scores do not come within a tolerance of {tolerance}")


def _build_adjacency_slices(
    directed_edges: DataFrame, slice_counts: DataFrame
) -> DataFrame:
    """Build each node's ``receivers`` (itself and its neighbours), splitting hubs across rows."""
    hubs = slice_counts.filter(F.col("slices") > 1)
    slice_id = F.pmod(F.xxhash64("neighbour"), F.coalesce("slices", F.lit(1)))
    neighbour_edges = join_lookup(directed_edges, hubs, ["node"], "left").select(
        "node", slice_id, "neighbour"
    )
    self_loops = slice_counts.select("node", F.lit(0), "node")
    return ensure_checkpointed(
        neighbour_edges.union(self_loops)
        .toDF("node", "slice", "receiver")
        .groupBy("node", "slice")
        .agg(F.collect_list("receiver").alias("receivers"))
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _make_iteration_step(
    adjacency: DataFrame, num_slices: Column, damping: float
) -> Callable[[DataFrame, float], DataFrame]:
    """Return a function that runs one iteration and records the residual of each input score.

    Each node also sends its own state along a self-loop. The state is therefore read only once per
    step, so the query plan grows linearly instead of doubling with each step.
    """
    score = F.col("score")
    previous = F.col("previous")
    degree = F.col("degree")
    exploded_slices = F.explode(F.sequence(F.lit(0), num_slices - 1))
    exploded_receivers = F.explode("receivers")
    is_self_loop = F.col("receiver") == F.col("node")
    contributions = F.sum(F.when(~is_self_loop, score / degree)).alias("shares")
    state_aggs = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name)
        for name in ("degree", "score", "previous")
    ]
    target_score = 1 - damping + damping * F.col("shares")
    state_cols = [
        F.col("receiver").alias("node"),
        degree,
        score.alias("previous"),
        (F.abs(target_score - score) - _SUM_TOLERANCE * F.abs(target_score)).alias(
            "previous_miss"
        ),
    ]

    def step(state: DataFrame, weight: float) -> DataFrame:
        return (
            state.withColumn("slice", exploded_slices)
            .join(adjacency, ["node", "slice"])
            .withColumn("receiver", exploded_receivers)
            .groupBy("receiver")
            .agg(contributions, *state_aggs)
            .select(
                *state_cols,
                (previous + weight * (target_score - previous)).alias("score"),
            )
        )

    return step


def _error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on any ``previous`` score's error, relative to it or the true score.

    Errors propagate like scores. Residuals of at most ``a`` per node sum to at most
    ``a / (1 - damping)`` of each true score, and residuals of at most ``b`` per edge to at most
    ``b / (1 - damping)`` per edge. The second term allows a hub a larger residual than a leaf.
    """
    min_score_per_edge = state.agg(F.min(F.col("previous") / F.col("degree"))).scalar()
    residual_scale = 1 + F.greatest(min_score_per_edge, F.lit(0.0)) * F.col("degree")
    max_residual = state.select(
        (F.col("previous_miss") / residual_scale).alias("miss")
    ).agg(F.max("miss"))
    return 2 * (max_residual.first()[0] or 0.0) / (1 - damping)
