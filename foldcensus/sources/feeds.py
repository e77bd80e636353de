"""Streaming sources for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from foldcensus.checkpoints import work_folder
from foldcensus.schemas import TABLE_SCHEMAS
from foldcensus.sources.tables import read_table

# Arrival timestamp column for each table that can be streamed.
ARRIVAL_TIME_COLUMNS = {
    "structure_files": "modified_at",
    "hit_files": "modified_at",
    "report_files": "modified_at",
    "stored_hits": "loaded_at",
    "query_domains": "embedded_at",
    "search_attempts": "logged_at",
}


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``feed_dir`` using the schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files that arrive over a week after they were written.
    return reader.option("maxFileAge", "36500d").parquet(feed_dir)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    n_batches: int = 3,
    with_content: bool = True,
) -> DataFrame:
    """Replay a stored table unchanged in ``n_batches`` micro-batches, in approximate arrival order.

    Used to backfill streaming jobs. Each batch has the same parallelism as a table scan. Jobs that
    need only file names and timestamps can pass ``with_content=False`` to leave ``content`` null.
    """
    df = read_table(spark, data_dir, table)
    df = df if with_content else df.drop("content")
    files_per_batch = max(1, df.rdd.getNumPartitions())
    # Use a hash as a tiebreaker to spread rows with the same arrival time across partitions.
    range_cols = ARRIVAL_TIME_COLUMNS[table], xxhash64(*df.columns[:3])
    feed_dir = work_folder(spark, f"{table}-feed")
    df.repartitionByRange(n_batches * files_per_batch, *range_cols).write.parquet(
        feed_dir
    )
    return read_feed(spark, feed_dir, table, files_per_batch)
