"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each node, every child is scored by a hash of the row key and the child's path, scaled by its
weight, and the row goes to the highest-scoring child (the straw buckets of Weil et al., "CRUSH",
2006). A child's score is independent of its siblings, so adding or reweighting a node only moves
rows into or out of that node's subtree, never between two others.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    col,
    from_json,
    lit,
    ln,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from foldcensus import filesystem

Path = tuple[str, ...]


@dataclass(frozen=True)
class Tree:
    """A leaf shard or an internal node with named children. ``weight`` is relative to siblings."""

    weight: float = 1.0
    children: Mapping[str, "Tree"] = field(default_factory=dict)
    shard: int | None = None

    @classmethod
    def of(cls, shards: Sequence[tuple[Path, float]]) -> "Tree":
        """Build a tree of shards 0, 1, ... from (path, weight) pairs. Parents sum child weights."""
        tree = cls()
        for shard, (path, weight) in enumerate(shards):
            tree = tree.with_shard(path, shard, weight)
        return tree._summed()

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> "Tree":
        """Build a uniform ``regions`` x ``racks`` x ``shards`` tree with equal shard weights."""
        paths = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks)
        ]
        return cls.of([(path, 1.0) for path in paths for _ in range(shards)])

    def with_shard(self, path: Path, shard: int, weight: float = 1.0) -> "Tree":
        """Add a shard under ``path``. Existing weights are unchanged, so rows only move to it.

        Its rows come from the deepest existing node on ``path``: for example its rack, or the
        whole tree if the shard is in a new region.
        """
        if not path:
            return self._with_child(f"shard-{shard}", Tree(weight, shard=shard))
        child = self.children.get(path[0], Tree(weight))
        return self._with_child(path[0], child.with_shard(path[1:], shard, weight))

    def with_weight(self, path: Path, weight: float) -> "Tree":
        """Return a copy with the node at ``path`` reweighted. A weight of zero drains the node."""
        if not path:
            return replace(self, weight=weight)
        return self._with_child(
            path[0], self.children[path[0]].with_weight(path[1:], weight)
        )

    def reachable(self, path: Path = ()) -> Iterator[tuple[Path, "Tree"]]:
        """Yield (path, node) in pre-order for this node and descendants that can receive rows."""
        yield path, self
        for name, child in self.children.items():
            if child.weight > 0:
                yield from child.reachable((*path, name))

    def _with_child(self, name: str, child: "Tree") -> "Tree":
        return replace(self, children={**self.children, name: child})

    def _summed(self) -> "Tree":
        children = {name: child._summed() for name, child in self.children.items()}
        return (
            Tree(sum(c.weight for c in children.values()), children)
            if children
            else self
        )


def shard_for_key(key: Column, tree: Tree) -> Column:
    """Return the shard id for ``key``. Null keys are hashed like any other value."""
    nodes = dict(tree.reachable())
    candidates = {path: [] for path in nodes}
    for index, (path, node) in enumerate(nodes.items()):
        candidate = {"node": index, "path": "/".join(path), "weight": node.weight}
        if path:
            candidates[path[:-1]].append(candidate)
        if node.shard is not None:
            candidates[path].append(candidate)
    if not all(candidates.values()):
        raise ValueError(
            "Every node that can receive rows needs a child with a positive weight."
        )
    child_lookup = _array_literal(
        list(candidates.values()), "ARRAY<STRUCT<node INT, path STRING, weight DOUBLE>>"
    )

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["path"]), 11) + 1) / 2.0**53
        score = ln(uniform) / child["weight"]
        return struct(score.alias("straw"), child["node"].alias("node"))

    def select_child(node: Column, _: Column) -> Column:
        return array_max(transform(child_lookup[node], score_child))["node"]

    levels = array_repeat(lit(0), max(map(len, nodes)))
    leaf = aggregate(levels, lit(0), select_child)
    return _array_literal([node.shard for node in nodes.values()], "INT")[leaf]


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")


def assign_shards(
    df: DataFrame, tree: Tree, key: str = "doc_id", n_buckets: int = 1024
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on ``key``. Slots are ordered by a hash of ``doc_id``, giving each shard
    a deterministic pseudorandom order. Rows are numbered in ``n_buckets`` hash buckets per shard,
    so no task processes a whole shard, even with a hot key. Rows with duplicate or null ids get
    consecutive slots in arbitrary order. Text is ignored, and empty input produces empty output.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        shard_for_key(col(key), tree).alias("shard"),
        pmod(xxhash64("doc_id"), lit(n_buckets)).alias("lane"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        sharded_df.groupBy("shard", "lane").count().withColumn("start", preceding_count)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("row.doc_id")
    )
    passthrough_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return (
        sharded_df.withColumn("in_lane", row_number)
        .join(bucket_offsets, ["shard", "lane"], "left")
        .select(
            *passthrough_columns,
            "shard",
            (col("start") + col("in_lane") - 1).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet, partitioned by shard.

    Large shards are split across multiple files, each holding a sorted, contiguous range of slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(filesystem.join(folder))
