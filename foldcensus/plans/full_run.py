"""Resumable pipeline that runs annotation, collation and both summaries for all listed organisms."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from foldcensus import filesystem
from foldcensus.filesystem import Folder
from foldcensus.operators import hit_files, summaries
from foldcensus.plans.annotate import STATUS_TABLE, annotate
from foldcensus.sinks import csv_exports
from foldcensus.sinks.tables import save_table, table_location

TOTALS_TABLE = "family_totals"
STATISTICS_TABLE = "plddt_statistics"


class TotalsMismatchError(RuntimeError):
    """Raised when the family totals do not reconcile with the source hit counts."""


def run_all_stages(
    organisms: DataFrame,
    structure_files: DataFrame,
    search_output: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write all pipeline outputs, and return the family totals joined with the pLDDT statistics.

    Each completed stage writes a marker to ``_stages``. Rerunning with the same ``output_dir``
    skips completed stages, so new inputs need a new folder.
    """
    markers = Folder(filesystem.join(output_dir, "_stages"))
    completed_stages = set(markers.files())

    def run_stage_once(stage: str, stage_fn: Callable[[], object]) -> None:
        if stage not in completed_stages:
            stage_fn()
            markers.write(stage)

    def read_table(name: str) -> DataFrame:
        return organisms.sparkSession.read.parquet(table_location(output_dir, name))

    inputs = [
        summaries.filter_by_organisms(files, organisms)
        for files in (structure_files, search_output)
    ]
    run_stage_once("annotation", lambda: annotate(*inputs, output_dir))
    reports = read_table(STATUS_TABLE).filter(hit_files.is_ok())
    run_stage_once("collation", lambda: _export_collated(reports, output_dir))
    run_stage_once(
        "family_totals", lambda: _export_family_totals(reports, organisms, output_dir)
    )
    run_stage_once(
        "statistics", lambda: _export_plddt_statistics(reports, organisms, output_dir)
    )
    statistics = read_table(STATISTICS_TABLE).drop("n_structures")
    return read_table(TOTALS_TABLE).drop("position").join(statistics, "organism")


def _export_collated(reports: DataFrame, output_dir: str) -> None:
    structure_id = col("structure_id").alias("id")
    collated = reports.select("organism", structure_id, "mean_plddt", inline("counts"))
    csv_exports.write_collated(collated, output_dir)


def _export_family_totals(
    reports: DataFrame, organisms: DataFrame, output_dir: str
) -> None:
    counts = reports.select("organism", inline("counts"), lit(1).alias("n_structures"))
    totals = save_table(
        summaries.build_family_summary(counts, organisms), output_dir, TOTALS_TABLE
    )
    check_totals(totals, reports)
    csv_exports.write_family_summaries(totals, output_dir)


def _export_plddt_statistics(
    reports: DataFrame, organisms: DataFrame, output_dir: str
) -> None:
    statistics = summaries.plddt_statistics(reports, organisms)
    csv_exports.write_statistics(
        save_table(statistics, output_dir, STATISTICS_TABLE), output_dir
    )


def check_totals(totals: DataFrame, reports: DataFrame) -> None:
    """Raise unless each organism's family totals sum to its number of accepted hit lines."""
    signed_counts = totals.select("organism", "count").union(
        reports.select("organism", -col("n_hits"))
    )
    differences = signed_counts.groupBy("organism").agg(F.sum("count").alias("excess"))
    mismatch = differences.filter(col("excess") != 0).first()
    if mismatch:
        raise TotalsMismatchError(
            f"{mismatch.organism}: totals are off by {mismatch.excess} hits"
        )
