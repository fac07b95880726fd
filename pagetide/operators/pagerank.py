"""PageRank on a graph with weighted edges.

Each iteration computes ``score = teleport + damping * inflow``. For any constant ``teleport``, this converges
to a multiple of PageRank, so iterations need no global sum and several can run as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from pagetide.workspace import materialize

# Truncate the lineage and check for convergence after this many iterations.
_ITERATIONS_PER_JOB = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a ``score`` per ``node`` from a materialized table of ``source``, ``target`` and ``weight``.

    To include an isolated node, give it an edge of weight 0. Dangling nodes (those with no outgoing
    weight) distribute their score uniformly across all nodes. Scores sum to 1, and their L1 error
    is at most ``tolerance``.
    """
    transitions = materialize(_normalize_edge_weights(edges), "shares")
    scores = transitions.filter("is_stay").selectExpr("source AS node", "1D AS score")
    teleport = 1 - damping
    while True:
        for _ in range(_ITERATIONS_PER_JOB):
            scores = _run_iteration(scores, transitions, damping, teleport)
        scores = materialize(scores, "scores")
        num_nodes, total, previous_total, l1_delta = scores.selectExpr(
            "count(*)", "sum(score)", "sum(before)", "sum(abs(score - before))"
        ).first()
        if not num_nodes or 2 * damping * l1_delta <= (1 - damping) * tolerance * total:
            return scores.select("node", (col("score") / lit(total)).alias("score"))
        # Compensate for the mass lost per iteration. Keeping the total constant converges much faster.
        teleport += (previous_total - total) / num_nodes


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Compute each edge's ``share`` of its source's weight, adding zero-weight self-loops so no node is dropped."""
    positive_edges = edges.filter("weight > 0")
    out_weights = positive_edges.groupBy("source").agg(
        F.sum("weight").alias("outgoing")
    )
    transitions = positive_edges.join(out_weights, "source").selectExpr(
        "source", "target", "double(weight / outgoing) AS share"
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return transitions.withColumn("is_stay", lit(False)).union(
        nodes.selectExpr("node", "node", "0D", "true")
    )


def _run_iteration(
    scores: DataFrame, transitions: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one iteration. The output is already partitioned by the next join key, so only inflows are shuffled."""
    inflows = transitions.join(scores, col("source") == col("node")).groupBy(
        col("target").alias("node")
    )
    return inflows.agg(
        (teleport + damping * expr("sum(score * share)")).alias("score"),
        expr("max(score) FILTER (WHERE is_stay) AS before"),
    )
