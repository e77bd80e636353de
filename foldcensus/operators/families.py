"""CATH family counts by organism, and comparisons between organisms.

Every operator first aggregates hits to one row per organism and family, or per structure and
family. Windows partitioned by organism or family run only on those aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from foldcensus.checkpoints import checkpoint
from foldcensus.functions import hypergeometric
from foldcensus.functions.arrays import evaluate_once
from foldcensus.functions.values import CATH_LEVELS, cath_node, is_family_code
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import (
    join_aggregates,
    partition_by_range,
    running_min,
    running_sum,
)

_MIN_P_VALUE = 1e-300

# 2^14 registers keep a sketch's standard error below 1% in about 8 kB.
_SKETCH_BITS = 14


def classified(df: DataFrame) -> DataFrame:
    """Filter to rows whose label is a CATH family code."""
    return df.filter(is_family_code())


def aggregate_by_family(
    hits: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate classified hits with ``agg_exprs``, grouped by ``keys`` and ``cath_id``.

    Nearly all labels are family codes, and validating one costs as much as aggregating its row.
    The filter is therefore applied after the aggregation, where it runs once per group.
    """
    aggregated = hits.groupBy(*keys, "cath_id").agg(*agg_exprs)
    flagged = aggregated.withColumn("is_family", evaluate_once(is_family_code()))
    return flagged.filter("is_family").drop("is_family")


def count_family_hits(hits: DataFrame) -> DataFrame:
    """Count hits per organism and family code as ``n_hits``."""
    return aggregate_by_family(hits, ["organism"], count("*").alias("n_hits"))


def collect_family_sets(hits: DataFrame) -> DataFrame:
    """Collect each structure's distinct family codes into the sorted array ``families``.

    The array may be empty. Its size is bounded by the number of CATH families, regardless of the
    number of hits.
    """
    codes = collect_list(when(is_family_code(), col("cath_id")))
    labels = hits.select(*STRUCTURE_KEY, "cath_id").distinct()
    return labels.groupBy(*STRUCTURE_KEY).agg(sort_array(codes).alias("families"))


def top_families(hits: DataFrame, limit: int) -> DataFrame:
    """Return each organism's top ``limit`` families by hits, with their share of its classified hits."""
    counts = count_family_hits(hits)
    totals = counts.groupBy("organism").agg(F.sum("n_hits").alias("total"))
    rank_window = Window.partitionBy("organism").orderBy(desc("n_hits"), "cath_id")
    top = counts.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= limit
    )
    return top.join(totals, "organism").select(
        "organism",
        col("rank").cast("long"),
        "cath_id",
        "n_hits",
        (col("n_hits") / col("total")).alias("share"),
        (F.sum("n_hits").over(rank_window) / col("total")).alias("cumulative_share"),
    )


def _explode_hierarchy_nodes() -> Column:
    """Explode a family code into one row per CATH ``level``, with its ``node`` at that level."""
    nodes = (
        struct(cath_node("cath_id", level).alias("node"), lit(level).alias("level"))
        for level in CATH_LEVELS
    )
    return inline(array(*nodes))


def roll_up_hierarchy(hits: DataFrame) -> DataFrame:
    """Count hits, structures and families per organism and CATH node.

    When sorted, a structure's codes under the same node are adjacent. Counting the structure only
    for the first of them makes the distinct count additive, so only per-family aggregates are
    exploded to the four levels.
    """
    prev_code = lag("cath_id", default="").over(
        Window.partitionBy(*STRUCTURE_KEY).orderBy("cath_id")
    )
    first_occurrence_counts = (
        count_if(cath_node("cath_id", level) != cath_node("previous", level))
        for level in CATH_LEVELS
    )
    return (
        aggregate_by_family(hits, STRUCTURE_KEY, count("*").alias("count"))
        .withColumn("previous", prev_code)
        .groupBy("organism", "cath_id")
        .agg(
            F.sum("count").alias("n_hits"),
            array(*first_occurrence_counts).alias("credited"),
        )
        .select("*", _explode_hierarchy_nodes())
        .groupBy("organism", "node", "level")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.sum(element_at("credited", col("level"))).alias("n_structures"),
            count("*").alias("n_families"),
        )
    )


def build_structure_sketches(hits: DataFrame) -> DataFrame:
    """Return each family's hit count and a fixed-size HyperLogLog sketch of its ``structures``."""
    sketch = hll_sketch_agg(xxhash64(*STRUCTURE_KEY), _SKETCH_BITS)
    return aggregate_by_family(
        hits, [], count("*").alias("n_hits"), sketch.alias("structures")
    )


def estimate_structure_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any loads into hit counts and estimated structure counts per CATH node."""
    return (
        sketches.select("*", _explode_hierarchy_nodes())
        .groupBy("node", "level")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            hll_sketch_estimate(hll_union_agg("structures")).alias("n_structures"),
        )
    )


def compare_organisms(hits: DataFrame, first: str, second: str) -> DataFrame:
    """Compare two organisms' family counts and shares in ``first_*`` and ``second_*`` columns."""
    organism = col("organism")
    counts = checkpoint(
        aggregate_by_family(
            hits.filter(organism.isin(first, second)),
            [],
            count_if(organism == first).alias("first_count"),
            count_if(organism == second).alias("second_count"),
        )
    )

    def compute_share(count_col: str) -> Column:
        return try_divide(count_col, counts.agg(F.sum(count_col)).scalar())

    in_first = col("first_count") > 0
    in_second = col("second_count") > 0
    found_in = (
        when(in_first & in_second, "both").when(in_first, first).otherwise(second)
    )
    ratio = when(in_first & in_second, try_divide("first_share", "second_share"))
    return counts.withColumns(
        {
            "found_in": found_in,
            "first_share": compute_share("first_count"),
            "second_share": compute_share("second_count"),
        }
    ).withColumn("share_ratio", ratio)


def compute_conservation(hits: DataFrame, organisms: DataFrame) -> DataFrame:
    """Flag whether each clade's families are core (in all its organisms) and exclusive to it."""
    counts = count_family_hits(hits).join(
        organisms.filter(col("clade").isNotNull()), "organism"
    )
    clade_sizes = counts.groupBy("clade").agg(
        count_distinct("organism").alias("clade_size")
    )
    organism_counts = counts.groupBy("clade", "cath_id").agg(
        count("*").alias("n_organisms")
    )
    return join_aggregates(organism_counts, clade_sizes, "clade").withColumns(
        {
            "is_core": col("n_organisms") == col("clade_size"),
            "is_exclusive": count("*").over(Window.partitionBy("cath_id")) == 1,
        }
    )


def _count_structures(family_sets: DataFrame) -> DataFrame:
    """Count structures per organism and family; a null family marks the organism's total row."""
    family_or_null = explode(array_append("families", lit(None).cast("string")))
    organism_total = F.max("n_structures").over(Window.partitionBy("organism"))
    return (
        family_sets.select("organism", family_or_null.alias("cath_id"))
        .groupBy("organism", "cath_id")
        .agg(count("*").alias("n_structures"))
        .withColumn("in_organism", organism_total)
    )


def compute_enrichment(hits: DataFrame) -> DataFrame:
    """Run a one-sided Fisher test per organism and family against all classified structures."""
    counts = checkpoint(
        _count_structures(collect_family_sets(hits).filter(size("families") > 0))
    )
    is_total = col("cath_id").isNull()
    population = counts.filter(is_total).agg(F.sum("n_structures")).scalar()
    observed = counts.filter(~is_total).withColumn("population", population)
    family_sizes = counts.groupBy("cath_id").agg(
        F.sum("n_structures").alias("in_family")
    )
    tail_prob = hypergeometric.prob_at_least(
        "n_structures", "in_family", "in_organism", "population"
    )
    p_value = when(col("chance") < _MIN_P_VALUE, 0.0).otherwise(col("chance"))
    test_results = (
        join_aggregates(observed, family_sizes, "cath_id")
        .withColumn("chance", tail_prob)
        .select(
            "organism",
            "cath_id",
            "n_structures",
            (col("in_family") / col("population") * col("in_organism")).alias(
                "expected"
            ),
            p_value.alias("p_value"),
        )
    )
    return with_q_values(checkpoint(test_results))


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of ``p_value`` over all rows, without a global sort."""
    sort_order = desc("p_value")
    p_value_counts = partition_by_range(
        test_results.groupBy("p_value").count(), [], sort_order
    )
    n_tests = p_value_counts.agg(F.sum("count")).scalar()
    rank = col("n_tests") - col("n_at_least") + col("count")
    scaled = (
        running_sum(p_value_counts, [], sort_order, "count", "n_at_least")
        .withColumn("n_tests", n_tests)
        .withColumn("scaled", col("p_value") * (col("n_tests") / rank))
    )
    adjusted = running_min(checkpoint(scaled), [], sort_order, "scaled", "q_value")
    q_values = adjusted.select("p_value", "q_value")
    return test_results.join(q_values, "p_value").select(
        *test_results.columns, "q_value"
    )


def compute_rarefaction(hits: DataFrame, percents: range) -> DataFrame:
    """Compute the expected family count in a random ``percent`` of each organism's structures.

    Families with the same structure count are equally likely to be sampled, so the probability is
    computed once per distinct count.
    """
    inclusion_prob = hypergeometric.prob_at_least_one(
        "n_structures", "n_drawn", "in_organism"
    )
    cumulative_window = Window.partitionBy("organism").orderBy("percent")
    return (
        _count_structures(collect_family_sets(hits))
        .groupBy("organism", "in_organism", "n_structures")
        .agg(count("cath_id").alias("n_families"))
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("n_drawn", expr("(in_organism * percent + 99) DIV 100"))
        .withColumn("expected", inclusion_prob * col("n_families"))
        .groupBy("organism", "percent", "n_drawn")
        .agg(F.sum("expected").alias("expected"))
        # The running maximum prevents floating-point error from making a flat curve decrease.
        .withColumn("expected_families", F.max("expected").over(cumulative_window))
        .drop("expected")
    )
