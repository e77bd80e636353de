"""Helpers for reading corpus tables and joining them on row keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, struct, xxhash64

from foldcensus.checkpoints import checkpoint_with_metrics

_MAX_BROADCAST_KEYS = 500_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key whose text hash distinguishes rows with null or duplicate ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint a narrow key table (a few dozen bytes per row) for joining with the corpus.

    The table is broadcast if its row count is small enough, to avoid shuffling the document text.
    """
    keys, n_keys = checkpoint_with_metrics(keys, count("*"))
    return broadcast(keys) if n_keys <= _MAX_BROADCAST_KEYS else keys


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents whose :func:`row_key` appears in the ``row`` column of ``exclusions``."""
    keys = materialize_keys(exclusions.select("row"))
    return docs.join(keys, row_key(docs) == keys["row"], "left_anti")
