"""Protein domain analysis: best hits, domain order and residue coverage.

Hits are first aggregated to one row per domain or start residue. Window functions along a chain
then run over fixed-size buckets, so window partitions do not grow with the size of a structure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from foldcensus.checkpoints import checkpoint
from foldcensus.functions.values import (
    CATH_LEVELS,
    bitmap_bit,
    bitmap_word,
    cath_node,
    clip,
    is_finite,
    label,
)
from foldcensus.operators.families import classified
from foldcensus.schemas import STRUCTURE_KEY

_DOMAIN_KEY = [*STRUCTURE_KEY, "domain_no"]

# Number of consecutive domain or residue numbers per bucket.
_BUCKET_SIZE = 1 << 16


def _filter_scored_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(col("domain_no").isNotNull() & is_finite("score"))


def _hit_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts a domain's hits by descending score, then by position."""
    return struct((-col("score")).alias("negated_score"), "hit_pos", *extra_cols)


def get_best_hits(hits: DataFrame) -> DataFrame:
    """Return each domain's best hit and its best hit with a different label.

    Distinct hit positions are counted with bitmaps, which ignores duplicate rows without a full
    shuffle to deduplicate them.
    """
    ranked_hits = sort_array(collect_list("hit"))
    return (
        _filter_scored_hits(hits)
        .withColumn("cath_id", label())
        .groupBy(*_DOMAIN_KEY, "cath_id", bitmap_word("hit_pos"))
        .agg(
            bit_count(bit_or(bitmap_bit("hit_pos"))).alias("n_hits"),
            F.min(_hit_sort_key("cath_id", "target_id", "score")).alias("hit"),
        )
        .groupBy(*_DOMAIN_KEY, "cath_id")
        .agg(F.sum("n_hits").alias("n_hits"), F.min("hit").alias("hit"))
        .groupBy(*_DOMAIN_KEY)
        .agg(
            F.sum("n_hits").alias("n_hits"),
            get(ranked_hits, 0).alias("best"),
            get(ranked_hits, 1).alias("rival"),
        )
        .select(
            *_DOMAIN_KEY,
            "best.hit_pos",
            "best.cath_id",
            "best.target_id",
            "best.score",
            "n_hits",
            col("rival.cath_id").alias("rival_cath_id"),
            col("rival.score").alias("rival_score"),
        )
    )


def find_confused_families(hits: DataFrame) -> DataFrame:
    """Find family pairs that rank first and second for a domain, with their mean score margin."""
    best = col("cath_id")
    runner_up = col("rival_cath_id")
    shared_levels = sum(
        (cath_node("cath_a", level) == cath_node("cath_b", level)).cast("int")
        for level in CATH_LEVELS
    )
    return (
        get_best_hits(classified(hits))
        .filter(runner_up.isNotNull())
        .groupBy(*_unordered_pair(best, runner_up))
        .agg(
            count("*").alias("n_domains"),
            count_if(best < runner_up).alias("n_won_by_a"),
            avg(col("score") - col("rival_score")).alias("mean_margin"),
        )
        .withColumn("shared_levels", shared_levels)
    )


def _unordered_pair(left: Column, right: Column) -> list[Column]:
    return [least(left, right).alias("cath_a"), greatest(left, right).alias("cath_b")]


def domain_families(hits: DataFrame) -> DataFrame:
    """Assign each domain the family of its best classified hit."""
    best = F.min(_hit_sort_key("cath_id"))["cath_id"]
    return (
        _filter_scored_hits(classified(hits))
        .groupBy(*_DOMAIN_KEY)
        .agg(best.alias("cath_id"))
    )


def summarize_architectures(hits: DataFrame) -> DataFrame:
    """Count structures and organisms per domain architecture (ordered sequence of families)."""
    families = sort_array(collect_list(struct("domain_no", "cath_id")))["cath_id"]
    return (
        domain_families(hits)
        .groupBy(*STRUCTURE_KEY)
        .agg(
            array_join(families, ">").alias("architecture"),
            count("*").alias("n_domains"),
        )
        .groupBy("architecture", "n_domains")
        .agg(
            count("*").alias("n_structures"),
            count_distinct("organism").alias("n_organisms"),
        )
    )


def count_neighbour_orders(hits: DataFrame) -> DataFrame:
    """Count both orderings of each pair of distinct families in consecutively numbered domains."""
    domains = checkpoint(domain_families(hits))
    next_domains = domains.select(
        *STRUCTURE_KEY,
        (col("domain_no").cast("long") - 1).alias("domain_no"),
        col("cath_id").alias("next_cath_id"),
    )
    first = col("cath_id")
    second = col("next_cath_id")
    return (
        domains.join(next_domains, _DOMAIN_KEY)
        .filter(first != second)
        .groupBy(*_unordered_pair(first, second))
        .agg(
            count_if(first < second).alias("n_a_first"),
            count_if(first > second).alias("n_b_first"),
            count_distinct("organism").alias("n_organisms"),
        )
    )


def _bucket_id(col_name: str) -> Column:
    return floor(col(col_name) / _BUCKET_SIZE)


def tandem_repeats(hits: DataFrame) -> DataFrame:
    """Find runs of two or more consecutively numbered domains of the same family."""
    start = col("first_domain_no").cast("long")
    length = col("n_domains")
    singleton_runs = domain_families(hits).withColumns(
        {"first_domain_no": col("domain_no"), "n_domains": lit(1)}
    )
    runs = _merge_adjacent_runs(singleton_runs, _bucket_id("domain_no"))
    # Only runs at a bucket boundary can continue in another bucket, so only those need merging.
    at_boundary = (start % _BUCKET_SIZE == 0) | ((start + length) % _BUCKET_SIZE == 0)
    runs = _merge_adjacent_runs(
        runs.filter(at_boundary | (length > 1)), when(~at_boundary, start)
    )
    return runs.filter(length > 1).select(
        *STRUCTURE_KEY, "first_domain_no", "n_domains", "cath_id"
    )


def _merge_adjacent_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    """Merge adjacent runs with the same structure, family and ``group_key`` (gaps and islands)."""
    keys = [*STRUCTURE_KEY, "cath_id", "group"]
    running_total = F.sum("n_domains").over(
        Window.partitionBy(*keys).orderBy("first_domain_no")
    )
    island_id = col("first_domain_no") - running_total + col("n_domains")
    return (
        runs.withColumn("group", group_key)
        .withColumn("numbers_skipped", island_id)
        .groupBy(*keys, "numbers_skipped")
        .agg(
            F.min("first_domain_no").alias("first_domain_no"),
            F.sum("n_domains").alias("n_domains"),
        )
    )


def residue_coverage(hits: DataFrame) -> DataFrame:
    """Compute each structure's covered residues, segments and longest gap from classified hits."""
    buckets = sequence(_bucket_id("res_start"), _bucket_id("res_end"))
    start = greatest("res_start", col("stretch") * _BUCKET_SIZE)
    end = least("res_end", (col("stretch") + 1) * _BUCKET_SIZE - 1)
    intervals = (
        classified(hits.filter(col("res_start") <= col("res_end")))
        .withColumn("stretch", explode(buckets))
        .groupBy(*STRUCTURE_KEY, "stretch", start.alias("start"))
        .agg(F.max(end).alias("end"))
        .withColumn("n_covered", col("end") - col("start") + 1)
        .withColumns({"n_segments": lit(1), "longest_gap": lit(0)})
    )
    bucket_coverage = _merge_coverage(intervals, [*STRUCTURE_KEY, "stretch"])
    return _merge_coverage(bucket_coverage, STRUCTURE_KEY).drop("start", "end")


def _merge_coverage(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge interval coverage by ``keys``. Only intervals without internal gaps may overlap."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap, n_covered = col("gap"), col("n_covered")
    return (
        intervals.withColumn("gap", col("start") - F.max("end").over(preceding) - 1)
        .groupBy(*keys)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum(n_covered - clip(-gap, 0, n_covered)).alias("n_covered"),
            (F.sum("n_segments") - count_if(gap <= 0)).alias("n_segments"),
            F.max(greatest(gap, "longest_gap")).alias("longest_gap"),
        )
    )
