"""Repair report folders from legacy runs, which truncated many structure ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.functions import names, report_text
from foldcensus.operators import reports
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates


def actions(report_files: DataFrame, known_structures: DataFrame) -> DataFrame:
    """Determine each report's repair ``action``, and its ``new_name`` if 'kept' or 'renamed'.

    A report is renamed if its id is the truncated form of exactly one known id. It is quarantined
    if it is 'damaged', a 'copy' of an earlier one, 'ambiguous' between several ids, or 'superseded'
    by a kept report under the full id.
    """
    digest = when(col("is_intact"), unhex(sha2("content", 256))).alias("digest")
    arrival_order = struct("modified_at", "file_name").alias("arrival")
    files = checkpoint_to_parquet(
        reports.parse(report_files).select(
            *STRUCTURE_KEY, "file_name", arrival_order, digest
        )
    )
    originals = (
        files.filter(isnotnull("digest"))
        .groupBy("organism", "digest")
        .agg(min_by("structure_id", "arrival").alias("structure_id"))
        .select(*STRUCTURE_KEY, lit(True).alias("has_original"))
    )
    id_flags = checkpoint_to_parquet(
        known_structures.select(*STRUCTURE_KEY, lit(True).alias("is_known"))
        .unionByName(originals, allowMissingColumns=True)
        .groupBy(*STRUCTURE_KEY)
        .agg(*((count(flag) > 0).alias(flag) for flag in ("is_known", "has_original")))
    )
    candidates = (
        id_flags.filter("is_known")
        .groupBy("organism", names.legacy_id("structure_id"))
        .agg(
            count("*"),
            F.max(names.file_name(names.REPORT_SUFFIX)),
            F.max("has_original"),
        )
        .toDF(*STRUCTURE_KEY, "n_candidates", "full_name", "is_taken")
    )
    action = (
        when(isnull("digest"), "damaged")
        .when(~col("has_original").eqNullSafe(True), "copy")
        .when(col("is_known") | isnull("n_candidates"), "kept")
        .when(col("n_candidates") > 1, "ambiguous")
        .when(col("is_taken"), "superseded")
        .otherwise("renamed")
    )
    new_name = when(action == "kept", col("file_name"))
    new_name = new_name.when(action == "renamed", col("full_name")).alias("new_name")
    joined = join_aggregates(
        files.join(id_flags, STRUCTURE_KEY, "left"), candidates, STRUCTURE_KEY, "left"
    )
    return joined.select("organism", "file_name", action.alias("action"), new_name)


def repaired(files_with_actions: DataFrame) -> DataFrame:
    """Return the kept and renamed reports, given files joined with their :func:`actions`."""
    files = files_with_actions.filter(isnotnull("new_name")).withColumn(
        "file_name", col("new_name")
    )
    updated_content = report_text.replace_report_id(
        col("content"), names.strip_suffix(names.REPORT_SUFFIX)
    )
    content = when(col("action") == "renamed", updated_content).otherwise(
        col("content")
    )
    return files.select("organism", "file_name", content.alias("content"))
