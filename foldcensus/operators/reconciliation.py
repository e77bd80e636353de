"""Reconciliation of a run's directories to find missing, stale or misnamed files.

Files are reduced to a few summary columns before any join, so their contents are never shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from foldcensus.functions import names
from foldcensus.functions.values import exact_sum
from foldcensus.operators import attempts, hit_files, reports, structures
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates


def _get_structure_timestamps(structure_files: DataFrame) -> DataFrame:
    return (
        structures.filter_structure_files(structure_files)
        .groupBy(*STRUCTURE_KEY)
        .agg(count("*").alias("n_files"), F.max("modified_at").alias("structure_at"))
    )


def plan_restart_actions(
    structure_files: DataFrame, search_output: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Determine each structure's restart action. Output older than its input is treated as stale."""
    parsed_hit_files = hit_files.parse(search_output).select(
        *STRUCTURE_KEY, "status", "n_lines", col("modified_at").alias("hits_at")
    )
    intact_reports = (
        reports.parse(report_files)
        .filter("is_intact")
        .select(*STRUCTURE_KEY, col("modified_at").alias("report_at"))
    )
    hits_are_fresh = col("hits_at") >= col("structure_at")
    action = (
        when(col("n_files") > 1, "duplicate_id")
        .when(col("report_at") >= greatest("structure_at", "hits_at"), "done")
        .when(hits_are_fresh & hit_files.is_ok(), "parse")
        .when(hits_are_fresh & (col("n_lines") == 1), "no_hits")
        .otherwise("search")
    )
    return (
        _get_structure_timestamps(structure_files)
        .join(parsed_hit_files, STRUCTURE_KEY, "left")
        .join(intact_reports, STRUCTURE_KEY, "left")
        .select(*STRUCTURE_KEY, action.alias("action"))
    )


def find_incomplete_ids(
    structure_files: DataFrame, search_output: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Find IDs that have some but not all of a structure file, a hit file and a report."""
    files_by_flag = {
        "has_structure": structures.filter_structure_files(structure_files),
        "has_hit_file": hit_files.filter_hit_files(search_output),
        "has_report": reports.filter_report_files(report_files),
    }
    tagged = (
        files.select(*STRUCTURE_KEY, lit(flag).alias("kind"))
        for flag, files in files_by_flag.items()
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("organism", col("structure_id").alias("id"))
        .agg(*(bool_or(col("kind") == flag).alias(flag) for flag in files_by_flag))
        .filter(~(col("has_structure") & col("has_hit_file") & col("has_report")))
    )


def stale_hit_files(
    search_output: DataFrame, structure_files: DataFrame, search_attempts: DataFrame
) -> DataFrame:
    """Find non-empty hit files older than their structure file or a failed latest search attempt."""
    has_second_line = col("content").rlike(r"(?s)\A[^\r\n]*+(?>\r\n|\r|\n).")
    non_empty_files = hit_files.filter_hit_files(search_output).filter(has_second_line)
    last_attempt = col("last")
    modified_at = col("modified_at")
    input_changed = col("structure_at") > modified_at
    rerun_failed = attempts.failed(last_attempt["exit_code"]) & (
        last_attempt["started_at"] > modified_at
    )
    return (
        non_empty_files.select(*STRUCTURE_KEY, "modified_at")
        .join(_get_structure_timestamps(structure_files), STRUCTURE_KEY, "left")
        .join(attempts.get_latest_attempts(search_attempts), STRUCTURE_KEY, "left")
        .filter(input_changed | rerun_failed)
        .select(
            *STRUCTURE_KEY,
            input_changed.eqNullSafe(True).alias("input_changed"),
            rerun_failed.eqNullSafe(True).alias("rerun_failed"),
            last_attempt["attempt_id"].alias("last_attempt_id"),
        )
    )


def legacy_id_collisions(search_output: DataFrame) -> DataFrame:
    """Find hit files whose report would be misnamed or overwritten under the legacy naming rule."""
    legacy_id = names.legacy_id().alias("legacy_id")
    id_mapping = hit_files.filter_hit_files(search_output).select(
        *STRUCTURE_KEY, legacy_id
    )
    collisions = (
        id_mapping.groupBy("organism", "legacy_id").count().filter(col("count") > 1)
    )
    return (
        join_aggregates(id_mapping, collisions, ["organism", "legacy_id"], "left")
        .filter(col("count").isNotNull() | (col("legacy_id") != col("structure_id")))
        .select(
            *STRUCTURE_KEY, "legacy_id", coalesce("count", lit(1)).alias("n_sharing")
        )
    )


def rerun_changes(search_output: DataFrame, report_files: DataFrame) -> DataFrame:
    """Find families whose counts differ between a structure's accepted hit file and its report."""
    new_df = hit_files.summarize_accepted_files(search_output).select(
        *STRUCTURE_KEY, col("counts").alias("new")
    )
    intact_reports = reports.parse_reports(report_files).filter("is_intact")
    old_df = intact_reports.select(*STRUCTURE_KEY, col("counts").alias("old"))
    is_old = col("index") < col("n_old")
    old_count = col("old_count")
    new_count = col("new_count")
    return (
        new_df.join(old_df, STRUCTURE_KEY)
        .filter(col("old") != col("new"))
        .select(
            *STRUCTURE_KEY,
            size("old").alias("n_old"),
            posexplode(concat("old", "new")).alias("index", "pair"),
        )
        .groupBy(*STRUCTURE_KEY, "pair.cath_id")
        .agg(
            exact_sum(when(is_old, col("pair.count")).otherwise(0)).alias("old_count"),
            exact_sum(when(~is_old, col("pair.count")).otherwise(0)).alias("new_count"),
        )
        .filter(old_count != new_count)
        .withColumn(
            "change",
            when(old_count == 0, "gained")
            .when(new_count == 0, "lost")
            .otherwise("recounted"),
        )
        .withColumns(
            {name: col(name).try_cast("long") for name in ("old_count", "new_count")}
        )
    )
