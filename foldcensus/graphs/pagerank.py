"""Weighted PageRank computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.graphs.links import to_directed_edges
from foldcensus.skew import join_aggregates


def compute_pagerank(
    edges: DataFrame, damping: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the unnormalised PageRank, ``rate``, of each ``node`` that has an edge.

    The ranks solve ``rate = 1 + damping * inflow``, so an isolated node would have ``rate`` 1.
    Divide by their sum to get the standard PageRank. Iteration stops when the equation holds for
    every node within the relative ``tolerance``. Edges are undirected, which allows Chebyshev
    acceleration: about 40 iterations at damping 0.85 instead of 140.
    """
    directed_edges = to_directed_edges(edges)
    strengths = directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    transition_weight = (damping * col("weight") / col("strength")).alias("share")
    directed_edges = checkpoint_to_parquet(
        join_aggregates(directed_edges, strengths, "node").select(
            "node", "neighbour", transition_weight
        )
    )
    initial_rank = lit(1 / (1 - damping))
    ranks = strengths.select(
        "node", initial_rank.alias("rate"), initial_rank.alias("previous")
    )
    rank = col("rate")
    prev_rank = col("previous")
    new_rank = 1 + col("inflow")
    relaxation = 1.0
    next_relaxation = 2 / (2 - damping**2)
    while True:
        contributions = directed_edges.join(ranks, "node").select(
            "neighbour", col("share") * rank
        )
        sums = (
            ranks.unionByName(
                contributions.toDF("node", "inflow"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(*(F.sum(name).alias(name) for name in ("rate", "previous", "inflow")))
        )
        updated = sums.select(
            "node",
            (prev_rank + relaxation * (new_rank - prev_rank)).alias("rate"),
            rank.alias("previous"),
            (F.abs(new_rank - rank) > tolerance * rank).alias("is_off"),
        )
        ranks, n_unconverged = checkpoint_with_metrics(updated, count_if("is_off"))
        if not n_unconverged:
            return ranks.select("node", prev_rank.alias("rate"))
        relaxation = next_relaxation
        next_relaxation = 4 / (4 - damping**2 * next_relaxation)
