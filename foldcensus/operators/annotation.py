"""Derive one search outcome and one report per structure from structures and their hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from foldcensus.functions.values import label, finite_or_null
from foldcensus.operators.summaries import fill_missing_organisms
from foldcensus.schemas import STRUCTURE_KEY

OUTCOMES = ("duplicate_id", "missing", "empty", "malformed", "ok")


def join_outcomes(structure_ids: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each structure to the ``status``, ``error`` and values of its search result.

    Structures without a result are marked 'missing'. Those whose id is shared by several files are
    marked 'duplicate_id' and get null values, because the result cannot be attributed to one file.
    """
    is_duplicate = col("n_files") > 1
    is_missing = col("status").isNull()
    status = when(is_duplicate, "duplicate_id").when(is_missing, "missing")
    error = when(is_duplicate, "several files share the id").when(
        is_missing, "no hit file"
    )
    value_cols = [
        name
        for name in results.columns
        if name not in (*STRUCTURE_KEY, "status", "error")
    ]
    return structure_ids.join(results, STRUCTURE_KEY, "left").select(
        *STRUCTURE_KEY,
        status.otherwise(col("status")).alias("status"),
        error.otherwise(col("error")).alias("error"),
        *(when(~is_duplicate, col(name)).alias(name) for name in value_cols),
    )


def count_outcomes(
    statuses: DataFrame, structure_ids: DataFrame, organisms: DataFrame
) -> DataFrame:
    """Count files, structures and structures per outcome for each organism."""
    outcome = when(col("n_files") > 1, "duplicate_id").otherwise(
        coalesce("status", lit("missing"))
    )
    counts = (
        structure_ids.join(statuses, STRUCTURE_KEY, "left")
        .groupBy("organism")
        .agg(
            F.sum("n_files").alias("n_files"),
            count("*").alias("n_structures"),
            *(count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES),
        )
    )
    return fill_missing_organisms(counts, organisms).withColumn(
        "ok_share", try_divide("n_ok", "n_structures")
    )


def collate_hits(hits: DataFrame) -> DataFrame:
    """Return the hit count, first-seen rank and structure mean pLDDT per structure and label.

    Hits are aggregated by label before the window is applied, so each window partition holds one
    row per label, however many hits the structure has.
    """
    window = Window.partitionBy(*STRUCTURE_KEY)
    mean = try_divide(F.sum("plddt_sum").over(window), F.sum("n_plddt").over(window))
    position = row_number().over(window.orderBy("first_seen", "cath_id"))
    return (
        hits.groupBy(*STRUCTURE_KEY, label().alias("cath_id"))
        .agg(
            count("*").alias("count"),
            F.min("hit_pos").alias("first_seen"),
            F.sum(finite_or_null("plddt")).alias("plddt_sum"),
            count(finite_or_null("plddt")).alias("n_plddt"),
        )
        .select(
            *STRUCTURE_KEY,
            zeroifnull(mean).alias("mean_plddt"),
            "cath_id",
            "count",
            position.cast("long").alias("position"),
        )
    )


def nest_reports(label_counts: DataFrame) -> DataFrame:
    """Nest :func:`collate_hits` rows into one report per structure, with ordered ``counts``."""
    entries = sort_array(collect_list(struct("position", "cath_id", "count")))
    return label_counts.groupBy(*STRUCTURE_KEY).agg(
        F.max("mean_plddt").alias("mean_plddt"),
        transform(entries, lambda entry: entry.dropFields("position")).alias("counts"),
    )


def explode_reports(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per structure and label. Inverse of :func:`nest_reports`."""
    position = (col("pos") + 1).cast("long").alias("position")
    exploded = reports.select(*STRUCTURE_KEY, "mean_plddt", posexplode("counts"))
    return exploded.select(*STRUCTURE_KEY, "mean_plddt", "col.*", position)
