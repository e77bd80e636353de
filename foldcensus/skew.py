"""Joins and running aggregates that preserve parallelism on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, spark_partition_id, zeroifnull

from foldcensus.checkpoints import checkpoint


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back onto ``df`` instead of using a window over the key.

    Adaptive query execution can split a skewed partition only if both join sides come directly from
    a shuffle, which an aggregate on the join key does not. The rebalance hint adds that shuffle and
    provides runtime size statistics, so small aggregates are broadcast.
    """
    return df.join(aggregates.hint("rebalance"), keys, how)


def partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Range-partition rows unique on ``keys`` and ``order_by``, with the partition ID as ``slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    partitioned_df = df.repartitionByRange(*keys, order_by)
    return checkpoint(partitioned_df.withColumn("slice", spark_partition_id()))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running sum of ``value_col`` to :func:`partition_by_range` output."""
    return _running_aggregate(
        df,
        keys,
        order_by,
        F.sum,
        lambda local, prior: local + zeroifnull(prior),
        value_col,
        output_col,
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running minimum of ``value_col`` to :func:`partition_by_range` output."""
    return _running_aggregate(df, keys, order_by, F.min, least, value_col, output_col)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Combine each partition's running aggregate with the pre-aggregated preceding partitions."""
    start = Window.unboundedPreceding
    prior_window = Window.partitionBy(*keys).orderBy("slice").rowsBetween(start, -1)
    local_window = (
        Window.partitionBy(*keys, "slice").orderBy(order_by).rowsBetween(start, 0)
    )
    prior_aggregates = (
        df.groupBy(*keys, "slice")
        .agg(aggregate(value_col).alias("whole_slice"))
        .select(
            *keys, "slice", aggregate("whole_slice").over(prior_window).alias("earlier")
        )
    )
    return (
        df.join(prior_aggregates, [*keys, "slice"])
        .withColumn(
            output_col, combine(aggregate(value_col).over(local_window), col("earlier"))
        )
        .drop("earlier")
    )
