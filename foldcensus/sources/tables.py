"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in :data:`foldcensus.schemas.TABLE_SCHEMAS` from a file or folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, for rows that are expensive to process, such as text and vectors.

    Repartitions only if the table has fewer partitions than cores, so large tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, df.columns[0])
        if df.rdd.getNumPartitions() < n_cores
        else df
    )
