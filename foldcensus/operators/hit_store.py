"""Data quality checks and aggregations for the typed hit store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    isnotnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from foldcensus.functions.values import (
    MICROS_PER_DAY,
    UNASSIGNED,
    is_family_code,
    is_finite,
    label,
    micros_between,
    finite_or_null,
    utc_date,
)
from foldcensus.schemas import HIT_KEY, STRUCTURE_KEY

_SKETCH_BUCKETS = 64


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Remove duplicate hits.

    Duplicates are identical in all columns, so adding the label to the key does not change the
    result. It leaves only fixed-width non-key columns, which lets Spark use hash aggregation
    instead of sort aggregation.
    """
    return hits.dropDuplicates([*HIT_KEY, "cath_id"])


def count_quality_violations(
    hits: DataFrame, library: DataFrame, organisms: DataFrame
) -> DataFrame:
    """Count the rows that violate each data quality rule, per organism.

    Hits are pre-aggregated by target and label to avoid joining the library to individual hits.
    """
    has_valid_range = (col("res_start") <= col("res_end")).eqNullSafe(True)
    target_counts = hits.groupBy("organism", "target_id", "cath_id").agg(
        count("*").alias("n_rows"),
        count_if(~is_finite("plddt")).alias("n_plddt_missing"),
        count_if(~finite_or_null("plddt").between(0, 100)).alias(
            "n_plddt_out_of_range"
        ),
        count_if(~has_valid_range).alias("n_bad_range"),
    )
    targets = library.select(
        "target_id", col("cath_id").alias("target_label"), lit(True).alias("is_known")
    )
    is_valid_label = (is_family_code() | (col("cath_id") == UNASSIGNED)).eqNullSafe(
        True
    )
    is_mismatch = col("is_known") & ~col("cath_id").eqNullSafe(col("target_label"))

    def count_rows_where(condition):
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    counts = (
        target_counts.join(targets, "target_id", "left")
        .groupBy("organism")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_plddt_missing").alias("n_plddt_missing"),
            F.sum("n_plddt_out_of_range").alias("n_plddt_out_of_range"),
            count_rows_where(~is_valid_label).alias("n_odd_label"),
            F.sum("n_bad_range").alias("n_bad_range"),
            count_rows_where(col("is_known").isNull()).alias("n_unknown_target"),
            count_rows_where(is_mismatch).alias("n_label_mismatch"),
        )
    )
    known_organisms = organisms.select("organism", lit(True).alias("is_listed"))
    return counts.join(known_organisms, "organism", "left").select(
        "organism", isnotnull("is_listed").alias("is_listed"), *counts.columns[1:]
    )


def library_usage(hits: DataFrame, library: DataFrame) -> DataFrame:
    """Return hit, structure and organism counts and the best score for each library domain."""
    usage = (
        hits.groupBy("target_id", "organism")
        .agg(
            count("*").alias("n_hits"),
            count_distinct("structure_id").alias("n_structures"),
            F.max(finite_or_null("score")).alias("best_score"),
        )
        .groupBy("target_id")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.sum("n_structures").alias("n_structures"),
            count("*").alias("n_organisms"),
            F.max("best_score").alias("best_score"),
        )
    )
    return (
        library.select("target_id", "cath_id")
        .join(usage, "target_id", "left")
        .fillna(0, ["n_hits", "n_structures", "n_organisms"])
    )


def find_frequent_targets(hits: DataFrame, min_share: float) -> DataFrame:
    """Find targets with at least ``min_share`` of all hits, using fixed-size sketches.

    The count error is less than ``min_share / 4`` of all hits. Every target that meets the
    threshold is returned, and none below half of it. Targets are hashed into a fixed number of
    buckets so that no single task has to merge all the sketches.
    """
    n_reported = int(2 / min_share)
    n_tracked = int(16 / min_share)
    sketch = call_function("approx_top_k", "target_id", lit(n_reported), lit(n_tracked))
    return (
        hits.filter(col("target_id").isNotNull())
        .groupBy(pmod(F.hash("target_id"), lit(_SKETCH_BUCKETS)))
        .agg(count("*").alias("n_hits"), sketch.alias("top"))
        .agg(F.sum("n_hits").alias("n_all"), flatten(collect_list("top")).alias("top"))
        .select("n_all", inline("top"))
        .filter(col("count") >= col("n_all") * min_share * 0.75)
        .select(col("item").alias("target_id"), col("count").alias("n_hits"))
    )


def summarize_structures(hits: DataFrame) -> DataFrame:
    """Return the hit count, distinct label count, mean pLDDT and latest search time per structure."""
    return hits.groupBy(*STRUCTURE_KEY).agg(
        count("*").alias("n_hits"),
        count_distinct(label()).alias("n_families"),
        zeroifnull(avg(finite_or_null("plddt"))).alias("mean_plddt"),
        F.max("searched_at").alias("searched_at"),
    )


def compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare per-organism row counts of two store snapshots and count structures that lost rows."""
    combined = before.select(*STRUCTURE_KEY, lit(True).alias("is_before")).union(
        after.select(*STRUCTURE_KEY, lit(False))
    )
    return (
        combined.groupBy(*STRUCTURE_KEY)
        .agg(
            count_if("is_before").alias("before"),
            count_if(~col("is_before")).alias("after"),
        )
        .groupBy("organism")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count("*").alias("n_structures"),
            count_if(col("after") < col("before")).alias("n_structures_changed"),
        )
    )


def summarize_daily_ingestion(hits: DataFrame) -> DataFrame:
    """Count hits, structures and hits loaded over a day late, per organism and search date."""
    return hits.groupBy("organism", utc_date("searched_at").alias("search_day")).agg(
        count("*").alias("n_hits"),
        count_distinct("structure_id").alias("n_structures"),
        count_if(micros_between("searched_at", "loaded_at") > MICROS_PER_DAY).alias(
            "n_late"
        ),
    )
