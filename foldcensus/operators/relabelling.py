"""Migration of stored labels to the latest library release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from foldcensus.functions.values import UNASSIGNED
from foldcensus.graphs.chains import resolve_chains


def resolve_changes(family_changes: DataFrame) -> DataFrame:
    """Resolve each changed label to its final value, leaving it unchanged if its renames cycle."""
    edges = family_changes.select("old_cath_id", "new_cath_id")
    chains = resolve_chains(edges.toDF("node", "target"))
    has_cycle = ~col("ends")
    is_withdrawn = col("target").isNull()
    return chains.select(
        col("node").alias("cath_id"),
        when(has_cycle, "cycle")
        .when(is_withdrawn, "withdrawn")
        .otherwise("moved")
        .alias("outcome"),
        when(has_cycle, col("node"))
        .otherwise(coalesce("target", lit(UNASSIGNED)))
        .alias("final_cath_id"),
        when(~has_cycle, col("n_steps")).alias("n_steps"),
    )


def relabel(hits: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace each hit's label with its final label, leaving unmapped labels unchanged."""
    return (
        hits.join(label_mapping.select("cath_id", "final_cath_id"), "cath_id", "left")
        .withColumn("cath_id", coalesce("final_cath_id", "cath_id"))
        .select(hits.columns)
    )


def summarize_label_outcomes(hits: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Return the relabelling outcome and hit count for each label in use."""
    label_counts = hits.filter(col("cath_id").isNotNull()).groupBy("cath_id").count()
    return label_counts.join(label_mapping, "cath_id", "left").select(
        "cath_id",
        coalesce("outcome", lit("unchanged")).alias("outcome"),
        coalesce("final_cath_id", "cath_id").alias("final_cath_id"),
        when(col("outcome").isNull(), 0).otherwise(col("n_steps")).alias("n_steps"),
        col("count").alias("n_hits"),
    )
