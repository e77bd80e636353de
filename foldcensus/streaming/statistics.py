"""Incremental per-organism pLDDT statistics over a stream of hits.

A structure's mean changes with every batch that contains more of its hits. Structures are hashed
into buckets, and each batch recomputes the moments of the affected buckets from their stored means.
Old values are never subtracted, so a temporarily extreme mean leaves no residual rounding error.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sqrt, try_divide, zeroifnull

from foldcensus.operators import summaries
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.streaming.job import StreamingJob, commit_once

_STATISTICS_SCHEMA = (
    "organism STRING, n_structures BIGINT, mean_plddt DOUBLE, plddt_std DOUBLE"
)
_NUM_BUCKETS = 1024


class PlddtStatisticsJob(StreamingJob):
    """Maintains ``statistics``: the count, mean and standard deviation of the structure means."""

    output_mode = "update"

    def __init__(self, hits: DataFrame, output_dir: str):
        bucket = pmod(F.hash(*STRUCTURE_KEY), lit(_NUM_BUCKETS))
        super().__init__(
            summaries.structure_means(hits).withColumn("bucket", bucket), output_dir
        )
        self._means = self._table(
            "means",
            self._stream.schema,
            key=["bucket", *STRUCTURE_KEY],
            sorted_by="bucket",
        )
        self._moments = self._table("moments", f"bucket INT, {_STATISTICS_SCHEMA}")
        self.statistics = self._table("statistics", _STATISTICS_SCHEMA)

    def store(self, batch: DataFrame, label: str) -> None:
        commit_once(self._means, batch, label)
        changed_buckets = (
            self._means.labelled(label).select("bucket").distinct().collect()
        )
        is_changed = col("bucket").isin([row.bucket for row in changed_buckets])
        grouped_means = (
            self._means.current().filter(is_changed).groupBy("bucket", "organism")
        )
        moments = grouped_means.agg(*summaries.plddt_aggregates())
        commit_once(
            self._moments,
            moments.union(self._moments.latest().filter(~is_changed)),
            label,
        )
        commit_once(self.statistics, _merge_moments(self._moments.latest()), label)
        self._means.merge_recent()

    def result(self) -> DataFrame:
        return self.statistics.latest()


def _merge_moments(moments: DataFrame) -> DataFrame:
    n = col("n_structures")
    mean = col("mean_plddt")
    window = Window.partitionBy("organism")
    sum_squares = (n - 1) * zeroifnull("plddt_std") ** 2 + n * (
        mean - col("pooled")
    ) ** 2
    return (
        moments.withColumn(
            "pooled", F.sum(n * mean).over(window) / F.sum(n).over(window)
        )
        .groupBy("organism")
        .agg(
            F.sum(n).alias("n_structures"),
            F.max("pooled").alias("mean_plddt"),
            sqrt(zeroifnull(try_divide(F.sum(sum_squares), F.sum(n) - 1))).alias(
                "plddt_std"
            ),
        )
    )
