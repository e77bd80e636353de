"""Undirected edge lists with columns ``node``, ``neighbour`` and an optional ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

# Approximate number of edges a task holds in memory.
BLOCK_LINKS = 1_000_000


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each weighted undirected edge into two directed edges, one per direction."""
    both_directions = array(
        struct("node", "neighbour"),
        struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
    )
    return edges.select(inline(both_directions), "weight")
