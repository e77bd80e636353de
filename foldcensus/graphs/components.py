"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if
from pyspark.sql.types import StructType

from foldcensus.checkpoints import checkpoint_with_metrics
from foldcensus.graphs.chains import resolve_chains
from foldcensus.graphs.links import BLOCK_LINKS


def connected_components(
    edges: DataFrame, edges_per_block: int = BLOCK_LINKS
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it (the root).

    Roots are omitted from the result. Each task replaces its edges with star graphs that preserve
    connectivity. Every node is then merged into its smallest star centre, and the process repeats
    on the contracted graph. The node count at least halves every two iterations, regardless of
    path length.
    """
    edges = edges.select("node", "neighbour")
    star_schema = StructType(list(edges.schema)).add("opens_block", "boolean")
    components = None
    while True:
        stars = edges.hint("rebalance").mapInArrow(
            lambda batches: _contract(batches, edges_per_block), star_schema
        )
        stars, n_blocks = checkpoint_with_metrics(stars, count_if("opens_block"))
        edges = stars.select("node", "neighbour")
        if n_blocks <= 1:
            return _compose(components, edges.toDF("node", "component"))
        parents = edges.groupBy("node").agg(F.min("neighbour").alias("target"))
        merges = resolve_chains(parents).select(
            "node", col("target").alias("component")
        )
        components = _compose(components, merges)
        edges = _apply_merges(_apply_merges(edges, "node", merges), "neighbour", merges)
        edges = edges.filter(col("node") != col("neighbour")).distinct()


def _apply_merges(df: DataFrame, col_name: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(col_name, "merged_into"), col_name, "left")
    return joined.withColumn(col_name, coalesce("merged_into", col_name)).select(
        df.columns
    )


def _compose(components: DataFrame | None, merges: DataFrame) -> DataFrame:
    if components is None:
        return merges
    return _apply_merges(components, "component", merges).union(merges)


def _contract(
    batches: Iterator[pa.RecordBatch], edges_per_block: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, edges_per_block):
        members, centres = contract_to_stars(
            block["node"].to_numpy(), block["neighbour"].to_numpy()
        )
        node_type = block["node"].type
        yield pa.record_batch(
            {
                "node": pa.array(members, node_type),
                "neighbour": pa.array(centres, node_type),
                "opens_block": np.arange(len(members)) == 0,
            }
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def contract_to_stars(
    nodes: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each node to the smallest node in its component."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, neighbours]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[parent[is_leaf]]
