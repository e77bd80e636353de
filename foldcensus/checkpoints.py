"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from foldcensus import filesystem
from foldcensus.session import default_settings, is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every node can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all nodes share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldcensus-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return filesystem.join(
        get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once so that multiple downstream steps can reuse it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as a Parquet table.

    This enables column pruning and gives Spark accurate size statistics. Iterative algorithms need
    these because a regular checkpoint's size estimate compounds with each iteration. Spark cleans
    up upstream shuffle files as soon as the table is written.
    """
    path = work_folder(df.sparkSession, "step")
    with default_settings(df.sparkSession, _RELEASE_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the :func:`checkpoint_to_parquet` result and each metric observed during the write."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
    checkpointed_df = checkpoint_to_parquet(df.observe(observation, *aliased_metrics))
    return checkpointed_df, *(observation.get[name] for name in names)
