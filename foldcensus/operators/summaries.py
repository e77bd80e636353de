"""Per-organism aggregations: family totals and pLDDT statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit, row_number, stddev_samp

from foldcensus.checkpoints import checkpoint
from foldcensus.functions.values import UNASSIGNED, exact_sum, is_finite, label
from foldcensus.schemas import STRUCTURE_KEY


def filter_by_organisms(df: DataFrame, organisms: DataFrame) -> DataFrame:
    """Filter to rows whose organism is in ``organisms``."""
    return df.join(organisms, "organism", "left_semi")


def fill_missing_organisms(metrics: DataFrame, organisms: DataFrame) -> DataFrame:
    """Return one row of ``metrics`` per listed organism, filling missing values with 0."""
    return organisms.select("organism").join(metrics, "organism", "left").fillna(0)


def compute_totals(counts: DataFrame, organisms: DataFrame) -> DataFrame:
    """Return :func:`compute_exact_totals` as 64-bit integers, with null on overflow."""
    totals = compute_exact_totals(counts, organisms)
    return totals.withColumns(
        {name: col(name).try_cast("long") for name in totals.columns[2:]}
    )


def compute_exact_totals(counts: DataFrame, organisms: DataFrame) -> DataFrame:
    """Sum ``counts`` by listed organism and label, giving every organism an UNASSIGNED row."""
    measures = [name for name in counts.columns if name not in ("organism", "cath_id")]
    default_rows = organisms.select(
        "organism",
        lit(UNASSIGNED).alias("cath_id"),
        *(lit(0).alias(name) for name in measures)
    )
    totals = (
        counts.unionByName(default_rows)
        .groupBy("organism", "cath_id")
        .agg(*(exact_sum(col(name)).alias(name) for name in measures))
    )
    return filter_by_organisms(totals, organisms)


def build_family_summary(counts: DataFrame, organisms: DataFrame) -> DataFrame:
    """Add a sort ``position`` to :func:`compute_totals`: UNASSIGNED first, then by label."""
    window = Window.partitionBy("organism").orderBy(
        col("cath_id") != UNASSIGNED, "cath_id"
    )
    position = row_number().over(window).cast("long")
    return compute_totals(counts, organisms).withColumn("position", position)


def count_structure_labels(hits: DataFrame) -> DataFrame:
    """Count hits per structure and label, with ``n_structures`` set to 1 for later summing."""
    return (
        hits.groupBy(*STRUCTURE_KEY, label().alias("cath_id"))
        .agg(count("*").alias("count"), lit(1).alias("n_structures"))
        .drop("structure_id")
    )


def structure_means(hits: DataFrame) -> DataFrame:
    """Average each structure's finite pLDDT values, omitting structures that have none."""
    valid_hits = hits.filter(is_finite("plddt"))
    return valid_hits.groupBy(*STRUCTURE_KEY).agg(avg("plddt").alias("mean_plddt"))


def plddt_statistics(means: DataFrame, organisms: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each organism's structure means.

    Undefined statistics are 0. Structures are weighted equally, because pooling their hits would
    bias the result towards long proteins.
    """
    return fill_missing_organisms(
        means.groupBy("organism").agg(*plddt_aggregates()), organisms
    )


def plddt_aggregates() -> list[Column]:
    return [
        count("mean_plddt").alias("n_structures"),
        avg("mean_plddt").alias("mean_plddt"),
        stddev_samp("mean_plddt").alias("plddt_std"),
    ]


def build_summaries(df: DataFrame, organisms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`build_family_summary` and :func:`plddt_statistics` in one pass over ``df``.

    Each input row has either a ``cath_id`` with its ``count``, or a structure's ``mean_plddt``.
    """
    total = exact_sum(col("count")).alias("count")
    aggregated = checkpoint(
        df.groupBy("organism", "cath_id").agg(total, *plddt_aggregates())
    )
    is_family = col("cath_id").isNotNull()
    return (
        build_family_summary(
            aggregated.filter(is_family).select("organism", "cath_id", "count"),
            organisms,
        ),
        fill_missing_organisms(
            aggregated.filter(~is_family).drop("cath_id", "count"), organisms
        ),
    )
