"""Filter and list the input structure files of a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from foldcensus.functions import names
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates


def filter_structure_files(files: DataFrame) -> DataFrame:
    """Filter to structure files and add their ``structure_id``."""
    return files.filter(names.is_structure_file()).withColumn(
        "structure_id", names.structure_id()
    )


def get_structure_ids(files: DataFrame) -> DataFrame:
    """Return one row per structure. If ``n_files`` > 1, search outputs would overwrite each other."""
    return (
        filter_structure_files(files)
        .groupBy(*STRUCTURE_KEY)
        .agg(count("*").alias("n_files"))
    )


def on_work_list(files: DataFrame, work_list: DataFrame | None) -> DataFrame:
    """Filter to structure files whose key is in ``work_list``, or return all files if it is None."""
    if work_list is None:
        return files
    return (
        filter_structure_files(files)
        .join(work_list, STRUCTURE_KEY, "left_semi")
        .select(files.columns)
    )


def manifest(files: DataFrame) -> DataFrame:
    """List each structure file with its size and the file counts for its id and its folder."""
    ids = get_structure_ids(files)
    duplicate_ids = ids.filter(col("n_files") > 1)
    folder_counts = ids.groupBy("organism").agg(F.sum("n_files").alias("n_in_folder"))
    file_sizes = filter_structure_files(files).select(
        *STRUCTURE_KEY,
        "file_name",
        octet_length("content").cast("long").alias("n_bytes")
    )
    return join_aggregates(
        join_aggregates(file_sizes, duplicate_ids, STRUCTURE_KEY, "left"),
        folder_counts,
        "organism",
    ).select(
        "organism",
        "file_name",
        "structure_id",
        "n_bytes",
        coalesce("n_files", lit(1)).alias("n_same_id"),
        "n_in_folder",
    )
