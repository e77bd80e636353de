"""Community detection in weighted graphs with a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring module (community) with the highest modularity gain. The modules
then become the nodes of a smaller graph, and this repeats until no node moves. Weights are integers
and ties are broken by id, so the result does not depend on partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    first,
    posexplode,
    struct,
    when,
)

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.graphs.links import to_directed_edges
from foldcensus.skew import join_aggregates

# A level is contracted once an iteration improves modularity by less than this.
_MIN_GAIN = 1e-3


def find_modules(edges: DataFrame) -> DataFrame:
    """Assign a ``module`` to each ``node`` that has an edge.

    Merging any two of the resulting modules cannot increase modularity.
    """
    directed_edges, n_edges, total_weight = checkpoint_with_metrics(
        to_directed_edges(edges), count("*"), F.sum("weight")
    )
    return checkpoint_to_parquet(
        _find_modules_multilevel(directed_edges, n_edges, float(total_weight or 1))
    )


def _find_modules_multilevel(
    edges: DataFrame, n_edges: int, total_weight: float
) -> DataFrame:
    assignments = _group_nodes(edges, total_weight)
    contracted = (
        edges.join(assignments, "node")
        .join(assignments.toDF("neighbour", "neighbour_module"), "neighbour")
        .groupBy("module", "neighbour_module")
        .agg(F.sum("weight"))
    )
    contracted, n_remaining = checkpoint_with_metrics(
        contracted.toDF(*edges.columns), count("*")
    )
    if n_remaining == n_edges:
        return assignments
    next_level = _find_modules_multilevel(contracted, n_remaining, total_weight).toDF(
        "module", "merged"
    )
    return assignments.join(next_level, "module").select(
        "node", col("merged").alias("module")
    )


def _group_nodes(edges: DataFrame, total_weight: float) -> DataFrame:
    """Run the local moving phase for one level, starting with each node in its own module."""
    strength = F.sum("weight").alias("strength")
    assignments = edges.groupBy("node", col("node").alias("module")).agg(strength)
    while True:
        moves = _compatible(_find_best_moves(edges, assignments, total_weight))
        updated = assignments.join(moves, "node", "left").select(
            "node", coalesce("target", "module").alias("module"), "strength", "gain"
        )
        updated, gain = checkpoint_with_metrics(
            updated, F.sum(col("gain").cast("decimal(38,0)"))
        )
        assignments = updated.drop("gain")
        if 2 * float(gain or 0) < _MIN_GAIN * total_weight**2:
            return assignments.drop("strength")


def _find_best_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's best ``target`` module, if that move alone has a positive ``gain``."""
    volumes = assignments.groupBy("module").agg(
        F.sum("strength").cast("double").alias("volume")
    )
    nodes = join_aggregates(assignments, volumes, "module")
    targets = nodes.select("node", "module", "volume").toDF(
        "neighbour", "target", "target_volume"
    )
    target_weights = (
        edges.filter(col("node") != col("neighbour"))
        .join(targets, "neighbour")
        .groupBy("node", "target", "target_volume")
        .agg((F.sum("weight") * total_weight).alias("pull"))
    )
    strength = col("strength")
    is_current = col("target") == col("module")
    candidate = struct(
        (col("pull") - strength * col("target_volume")).alias("fit"), "target"
    )
    current_score = F.sum(when(is_current, col("pull")).otherwise(0)) - strength * (
        col("volume") - strength
    )
    best = F.max(when(~is_current, candidate))
    return (
        target_weights.join(nodes, "node")
        .groupBy("node", "module", "strength", "volume")
        .agg(
            best["target"].alias("target"), (best["fit"] - current_score).alias("gain")
        )
        .filter(col("gain") > 0)
    )


def _compatible(moves: DataFrame) -> DataFrame:
    """Select moves that still increase modularity when applied simultaneously.

    Moves are prioritised by ``gain / strength``, and the top move is always selected. A module
    either loses or gains nodes, as determined by its highest-priority move. Two moves that share a
    module then reduce each other's gain by at most the product of their strengths, so a move is
    selected only if its gain exceeds that penalty summed over all higher-priority moves.
    """
    gain, strength = col("gain"), col("strength")
    endpoints = moves.select(
        "*", posexplode(array("module", "target")).alias("takes", "end")
    )
    window = Window.partitionBy("end").orderBy(desc(gain / strength), "node")
    same_direction = first("takes").over(window) == col("takes")
    running_strength = F.sum(strength).over(window)
    return (
        endpoints.withColumns(
            {"fits": same_direction, "ahead": running_strength - strength}
        )
        .groupBy("node", "target", "gain", "strength")
        .agg((bool_and("fits") & (gain / strength > F.sum("ahead"))).alias("is_safe"))
        .filter("is_safe")
        .select("node", "target", "gain")
    )
