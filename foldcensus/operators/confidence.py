"""Prediction confidence (pLDDT) statistics by family, structure and organism."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count_if,
    inline,
    lit,
    percentile,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from foldcensus.checkpoints import checkpoint
from foldcensus.functions.values import clip, is_finite
from foldcensus.operators.families import classified
from foldcensus.operators.summaries import fill_missing_organisms, structure_means
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates, partition_by_range, running_sum
from foldcensus.tasks import task_count

# Standard pLDDT bands as half-open intervals [lower, upper).
PLDDT_BANDS = {
    "very_low": (-math.inf, 50),
    "low": (50, 70),
    "confident": (70, 90),
    "very_high": (90, math.inf),
}
CONFIDENT_PLDDT = PLDDT_BANDS["confident"][0]

# Relative tolerance below which differences between means are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12

_WEIGHTS_PER_CHUNK = 1 << 17


def family_confidence(hits: DataFrame) -> DataFrame:
    """Compute exact pLDDT statistics per family without collecting its values in one partition.

    The median is the value at which the cumulative count of sorted values crosses the midpoint.
    """
    plddt, count = col("plddt"), col("count")
    histogram = (
        classified(hits).where(is_finite("plddt")).groupBy("cath_id", "plddt").count()
    )
    partitioned = partition_by_range(histogram, ["cath_id"], plddt)
    totals = partitioned.groupBy("cath_id").agg(
        F.sum(count).alias("n_hits"),
        (F.sum(plddt * count) / F.sum(count)).alias("mean_plddt"),
    )
    cumulative_counts = running_sum(partitioned, ["cath_id"], plddt, "count", "n_up_to")
    n_hits = col("n_hits")
    n_cumulative = col("n_up_to")
    is_median = n_hits.between(2 * (n_cumulative - count), 2 * n_cumulative)
    sum_of_squares = F.sum(count * (plddt - col("mean_plddt")) ** 2)
    n_confident = F.sum(when(plddt >= CONFIDENT_PLDDT, count).otherwise(0))
    return (
        join_aggregates(cumulative_counts, totals, "cath_id")
        .groupBy("cath_id", "n_hits")
        .agg(
            F.max("mean_plddt").alias("mean_plddt"),
            zeroifnull(sqrt(try_divide(sum_of_squares, n_hits - 1))).alias("plddt_std"),
            avg(when(is_median, plddt)).alias("median_plddt"),
            (n_confident / n_hits).alias("confident_share"),
        )
    )


def confidence_bands(hits: DataFrame, organisms: DataFrame) -> DataFrame:
    """Count structures per pLDDT band for each organism in ``organisms``."""
    mean = F.round("mean_plddt", 6)
    band_aggs = (
        count_if((mean >= low) & (mean < high)).alias(band)
        for band, (low, high) in PLDDT_BANDS.items()
    )
    counts = (
        structure_means(hits)
        .groupBy("organism")
        .agg(F.count("*").alias("n_all"), *band_aggs)
    )
    return (
        fill_missing_organisms(counts, organisms)
        .unpivot(["organism", "n_all"], list(PLDDT_BANDS), "band", "n_structures")
        .withColumn("share", try_divide("n_structures", "n_all"))
        .drop("n_all")
    )


def compute_structure_z_scores(hits: DataFrame, low_below: float) -> DataFrame:
    """Compute the z-score of each structure's mean pLDDT within its organism."""
    means = structure_means(hits)
    mean = col("mean_plddt")
    has_variance = F.max(mean) - F.min(mean) > _ROUNDING_TOLERANCE * F.max(F.abs(mean))
    organism_stats = means.groupBy("organism").agg(
        avg(mean).alias("organism_mean"),
        when(has_variance, stddev_samp(mean)).alias("deviation"),
    )
    z_score = try_divide(mean - col("organism_mean"), col("deviation"))
    return join_aggregates(means, organism_stats, "organism").select(
        *STRUCTURE_KEY,
        "mean_plddt",
        "organism_mean",
        z_score.alias("z_score"),
        (z_score < low_below).eqNullSafe(True).alias("is_low"),
    )


def compute_plddt_quantiles(
    hits: DataFrame, percents: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Approximate hit pLDDT percentiles per organism, with rank error at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    return (
        hits.where(is_finite("plddt"))
        .groupBy("organism")
        .agg(
            F.count("*").alias("n_hits"),
            lit(list(percents)).alias("percent"),
            percentile_approx("plddt", fractions, accuracy).alias("plddt"),
        )
        .select("organism", "n_hits", inline(arrays_zip("percent", "plddt")))
        .select("organism", "percent", "n_hits", "plddt")
    )


def compute_bootstrap_interval(
    hits: DataFrame, n_resamples: int = 1200, level: float = 0.95
) -> DataFrame:
    """Compute a percentile bootstrap interval for each organism's mean of structure means.

    Uses the Poisson bootstrap: each structure gets a Poisson(1) weight in each resample, so tasks
    need no coordination. Weights are seeded by a hash of the structure key, making them
    deterministic across reruns and task retries. Empty resamples, which can occur for organisms
    with few structures, are ignored.
    """
    means = checkpoint(structure_means(hits))
    mean = col("mean_plddt")
    organism_stats = means.groupBy("organism").agg(
        F.count("*").alias("n_structures"),
        avg(mean).alias("mean_plddt"),
        F.min(mean).alias("lowest"),
        F.max(mean).alias("highest"),
    )
    tail_prob = (1 - level) / 2
    intervals = (
        means.select("organism", "mean_plddt", xxhash64(*STRUCTURE_KEY).alias("seed"))
        .repartitionByRange(task_count(hits.sparkSession), "organism", "seed")
        .sortWithinPartitions("organism")
        .mapInArrow(
            lambda batches: _compute_resample_sums(batches, n_resamples),
            "organism STRING, resample BIGINT, total DOUBLE, weight DOUBLE",
        )
        .groupBy("organism", "resample")
        .agg(try_divide(F.sum("total"), F.sum("weight")).alias("resample_mean"))
        .groupBy("organism")
        .agg(percentile("resample_mean", [tail_prob, 1 - tail_prob]).alias("ends"))
    )

    def get_bound(index: int):
        # Round off floating-point noise caused by nondeterministic summation order.
        return clip(F.round(col("ends")[index], 9), col("lowest"), col("highest"))

    return organism_stats.join(intervals, "organism").select(
        "organism",
        "n_structures",
        "mean_plddt",
        get_bound(0).alias("ci_low"),
        get_bound(1).alias("ci_high"),
    )


def _compute_resample_sums(
    batches: Iterator[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial weighted sum and total weight per organism and resample."""
    chunk_size = max(1, _WEIGHTS_PER_CHUNK // n_resamples)
    for batch in batches:
        for organism, rows in batch.to_pandas().groupby("organism"):
            seeds = rows["seed"].to_numpy()
            means = rows["mean_plddt"].to_numpy()
            weighted_sum, total_weight = np.zeros((2, n_resamples))
            for start in range(0, len(rows), chunk_size):
                weights = generate_poisson_weights(
                    seeds[start : start + chunk_size], n_resamples
                )
                weighted_sum += means[start : start + chunk_size] @ weights
                total_weight += weights.sum(axis=0)
            yield pa.record_batch(
                [
                    pa.repeat(organism, n_resamples),
                    np.arange(n_resamples),
                    weighted_sum,
                    total_weight,
                ],
                ["organism", "resample", "total", "weight"],
            )


# Inverse CDF lookup table mapping a uniform 16-bit integer to a Poisson(1) sample.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def generate_poisson_weights(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` Poisson(1) weights per seed, four from each SplitMix64 output."""
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = seeds.astype(np.uint64)[:, None] + steps
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return _POISSON_TABLE[bits.view(np.uint16)[:, :count]].astype(float)
