"""Helpers for processing text in Python workers using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with batches of a few megabytes."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each reference.
    """
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(func, return_type).asNondeterministic()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless a limit is already configured.

    Text processing needs many times the input size in memory, so Spark's 64 MB default is too high.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "2m")


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
