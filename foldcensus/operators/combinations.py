"""Family co-occurrence within proteins and analysis of the co-occurrence network."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from foldcensus.checkpoints import checkpoint, checkpoint_with_metrics
from foldcensus.functions.values import bitmap_bit, bitmap_word
from foldcensus.graphs.components import connected_components
from foldcensus.graphs.links import to_directed_edges
from foldcensus.graphs.modules import find_modules
from foldcensus.graphs.pagerank import compute_pagerank
from foldcensus.operators.families import collect_family_sets
from foldcensus.skew import join_aggregates
from foldcensus.tasks import task_count

_PAIR_KEY = ["cath_a", "cath_b"]


def _count_family_sets(hits: DataFrame, *keys: str) -> DataFrame:
    """Count structures by ``keys`` and ``families`` set, and checkpoint the result.

    Many proteins share the same family set, so this table is far smaller than ``hits``.
    """
    sets = collect_family_sets(hits).filter(size("families") > 0)
    return checkpoint(
        sets.groupBy(*keys, "families").agg(count("*").alias("n_structures"))
    )


def _explode_families(family_sets: DataFrame) -> DataFrame:
    return family_sets.select(
        "organism", explode("families").alias("cath_id"), "n_structures"
    )


def _explode_pairs(family_sets: DataFrame) -> DataFrame:
    """Explode each family set into one row per unordered pair of families.

    Every pair is needed in the output. Sets are first exploded into one row per ``cath_a`` and
    repartitioned, so that a very large protein does not skew the work onto a single task.
    """
    passthrough_cols = [*family_sets.drop("families").columns, "cath_a"]
    remaining_families = F.slice("families", col("index") + 2, size("families"))
    return (
        family_sets.select("*", posexplode("families").alias("index", "cath_a"))
        .filter(col("index") + 1 < size("families"))
        .select(*passthrough_cols, remaining_families.alias("later"))
        .repartition(*passthrough_cols, "later")
        .select(*passthrough_cols, explode("later").alias("cath_b"))
    )


def compute_cooccurrence(hits: DataFrame) -> DataFrame:
    """Compute the structure count, organism count and lift of each family pair."""
    family_sets = _count_family_sets(hits, "organism")
    family_counts = (
        _explode_families(family_sets).groupBy("cath_id").agg(F.sum("n_structures"))
    )
    total_structures = family_sets.agg(F.sum("n_structures")).scalar()
    pairs = (
        _explode_pairs(family_sets)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("n_structures").alias("n_structures"),
            count_distinct("organism").alias("n_organisms"),
        )
    )
    pairs = join_aggregates(pairs, family_counts.toDF("cath_a", "with_a"), "cath_a")
    pairs = join_aggregates(pairs, family_counts.toDF("cath_b", "with_b"), "cath_b")
    lift = col("n_structures") / col("with_a") * total_structures / col("with_b")
    return pairs.select(*_PAIR_KEY, "n_structures", "n_organisms", lift.alias("lift"))


def find_fusions(hits: DataFrame) -> DataFrame:
    """Find family pairs that share a protein in some organisms but only occur separately in others.

    Organisms containing both families are counted by intersecting bitmaps of 64 organisms per row.
    """
    family_sets = _count_family_sets(hits, "organism")
    organism_sort_key = struct(-col("n_structures"), "organism")
    fused_pairs = (
        _explode_pairs(family_sets)
        .groupBy(*_PAIR_KEY, "organism")
        .agg(F.sum("n_structures").alias("n_structures"))
        .groupBy(*_PAIR_KEY)
        .agg(
            count("*").alias("n_fused"),
            F.min(organism_sort_key)["organism"].alias("top_organism"),
        )
    )
    organism_ids = checkpoint(
        family_sets.select("organism")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    bitmaps = (
        _explode_families(family_sets)
        .join(organism_ids, "organism")
        .groupBy("cath_id", bitmap_word("number"))
        .agg(bit_or(bitmap_bit("number")))
    )
    n_with_both = F.sum(bit_count(col("bits_a").bitwiseAND(col("bits_b"))))
    with_bits_a = join_aggregates(
        fused_pairs, bitmaps.toDF("cath_a", "word", "bits_a"), "cath_a"
    )
    return (
        join_aggregates(
            with_bits_a, bitmaps.toDF("cath_b", "word", "bits_b"), ["cath_b", "word"]
        )
        .groupBy(*fused_pairs.columns)
        .agg((n_with_both - col("n_fused")).alias("n_apart"))
        .filter(col("n_apart") > 0)
        .select(*_PAIR_KEY, "n_fused", "n_apart", "top_organism")
    )


def find_frequent_sets(
    hits: DataFrame, min_structures: int, min_support: Fraction
) -> DataFrame:
    """Mine frequent itemsets of two or more families with FP-growth."""
    family_sets = (
        collect_family_sets(hits).filter(size("families") > 0).select("families")
    )
    family_sets, n_structures = checkpoint_with_metrics(family_sets, count("*"))
    min_count = max(min_structures, math.ceil(n_structures * min_support))
    if min_count > n_structures:
        itemsets = family_sets.select(
            col("families").alias("items"), lit(0).cast("long").alias("freq")
        )
    else:
        # FP-growth rounds its threshold up; subtract 0.5 to guard against floating-point error.
        fp_growth = FPGrowth(
            itemsCol="families",
            minSupport=(min_count - 0.5) / n_structures,
            numPartitions=task_count(hits.sparkSession),
        )
        itemsets = fp_growth.fit(family_sets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), ";").alias("families"),
        size("items").cast("long").alias("n_families"),
        col("freq").alias("n_structures"),
        try_divide("freq", lit(n_structures)).alias("support"),
    )


def _build_network(hits: DataFrame, min_structures: int) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (all families, with degree and strength) and the weighted edges."""
    family_sets = _count_family_sets(hits)
    edges = checkpoint(
        _explode_pairs(family_sets)
        .groupBy(col("cath_a").alias("node"), col("cath_b").alias("neighbour"))
        .agg(F.sum("n_structures").alias("weight"))
        .filter(col("weight") >= min_structures)
    )
    nodes = (
        family_sets.select(explode("families").alias("node"))
        .unionByName(to_directed_edges(edges), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count("weight").alias("degree"),
            zeroifnull(F.sum("weight")).alias("strength"),
        )
    )
    return nodes, edges


def find_network_components(hits: DataFrame, min_structures: int) -> DataFrame:
    """Find each family's connected component. An edge needs ``min_structures`` shared proteins."""
    nodes, edges = _build_network(hits, min_structures)
    return _assign_groups(nodes, connected_components(edges), "component").select(
        "cath_id", "component", "component_size", "degree"
    )


def _assign_groups(nodes: DataFrame, groups: DataFrame, group_col: str) -> DataFrame:
    """Add each family's group label (smallest CATH id) and size. Unassigned ones are singletons."""
    members = nodes.join(groups.toDF("node", "group"), "node", "left")
    members = members.withColumn("group", coalesce("group", "node"))
    group_stats = members.groupBy("group").agg(
        F.min("node").alias(group_col), count("*").alias(f"{group_col}_size")
    )
    return join_aggregates(members, group_stats, "group").withColumnRenamed(
        "node", "cath_id"
    )


def centrality(hits: DataFrame, min_structures: int, damping: float) -> DataFrame:
    """Compute each family's weighted PageRank, normalized to sum to 1."""
    nodes, edges = _build_network(hits, min_structures)
    ranks = checkpoint(
        nodes.join(compute_pagerank(edges, damping), "node", "left").fillna(1, "rate")
    )
    score = col("rate") / ranks.agg(F.sum("rate")).scalar()
    return ranks.select(
        col("node").alias("cath_id"), "strength", score.alias("centrality")
    )


def detect_modules(hits: DataFrame, min_structures: int) -> DataFrame:
    """Assign each family to a module and compute the share of its edge weight within that module.

    Modules are labelled by their smallest CATH id.
    """
    nodes, edges = _build_network(hits, min_structures)
    modules = find_modules(edges)
    internal_weights = (
        to_directed_edges(edges)
        .join(modules, "node")
        .join(modules.toDF("neighbour", "module"), ["neighbour", "module"])
        .groupBy("node")
        .agg(F.sum("weight").alias("inside"))
    )
    inside_share = try_divide(zeroifnull("inside"), "strength").alias("inside_share")
    return _assign_groups(
        nodes.join(internal_weights, "node", "left"), modules, "module"
    ).select("cath_id", "module", "module_size", "strength", inside_share)
