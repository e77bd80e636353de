"""Resolve pointer chains to their terminal nodes with pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when, zeroifnull

from foldcensus.checkpoints import checkpoint_with_metrics
from foldcensus.skew import join_aggregates


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain, given at most one ``target`` per node.

    A chain terminates at a target that is null or has no pointer of its own. The result has that
    ``target``, the chain length ``n_steps``, and ``ends``, which is false if it enters a cycle.
    Each iteration doubles the distance covered, so a chain of length n needs about log2(n) of them.
    """
    is_unresolved = ~col("ends")
    chains = pointers.select(
        "node",
        "target",
        lit(1).cast("long").alias("n_steps"),
        isnull("target").alias("ends"),
    )
    prev_n_unresolved = None
    while True:
        chains, n_unresolved = checkpoint_with_metrics(
            _jump_pointers(chains), count_if(is_unresolved)
        )
        # Each iteration resolves at least one chain until only cyclic chains remain.
        if n_unresolved in (0, prev_n_unresolved):
            return chains
        prev_n_unresolved = n_unresolved


def _jump_pointers(chains: DataFrame) -> DataFrame:
    next_hops = chains.toDF("target", "next_target", "next_steps", "next_ends")
    has_next = col("next_steps").isNotNull()
    return join_aggregates(chains, next_hops, "target", "left").select(
        "node",
        when(has_next, col("next_target")).otherwise(col("target")).alias("target"),
        (col("n_steps") + zeroifnull("next_steps")).alias("n_steps"),
        coalesce("next_ends", lit(True)).alias("ends"),
    )
