"""Utilities for running work on executors."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from foldcensus import filesystem
from foldcensus.filesystem import Folder
from foldcensus.session import is_single_machine


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark cannot estimate from its size in bytes.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of ``df`` and discard the output."""
    df.write.format("noop").mode("append").save()


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """``foreachPartition`` on Arrow batches. Tasks can be rerun, so ``action`` must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    force_evaluation(df.mapInArrow(process_partition, "nothing BOOLEAN"))


def require_shared_storage(spark: SparkSession, location: str) -> None:
    """Raise ``FileNotFoundError`` if a mounted path is not shared with the cluster's executors."""
    location = filesystem.join(location)
    if is_single_machine(spark) or not Folder(location).is_mounted:
        return
    with Folder(location).marked() as marker:

        def check_marker(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"is_blind": [Folder(location).stamp(marker) is None]}
            )

        tasks = spark.range(spark.sparkContext.defaultParallelism)
        if (
            tasks.mapInArrow(check_marker, "is_blind BOOLEAN")
            .filter("is_blind")
            .count()
        ):
            raise FileNotFoundError(f"{location} is not mounted on every executor.")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
