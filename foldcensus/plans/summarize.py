"""Jobs that build the collated table and the per-organism summaries from reports."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import checkpoint
from foldcensus.filesystem import OrganismFolders
from foldcensus.functions.names import REPORT_SUFFIX
from foldcensus.operators import annotation, reports, summaries
from foldcensus.sinks import csv_exports
from foldcensus.sources.folders import list_organisms, read_folders


def collate(report_files: DataFrame, output_dir: str) -> DataFrame:
    """Export all reports as one long-format CSV per organism."""
    collated = checkpoint(reports.collate(report_files))
    csv_exports.write_collated(
        collated, output_dir, reports.filter_report_files(report_files)
    )
    return collated


def collate_folders(
    spark: SparkSession, folders: OrganismFolders, output_dir: str
) -> DataFrame:
    """Run :func:`collate` on the reports in ``folders``, reading each file only once."""
    return collate(checkpoint(read_folders(spark, folders, REPORT_SUFFIX)), output_dir)


def collate_hits(hits: DataFrame, output_dir: str) -> DataFrame:
    """Export the collated CSV directly from typed hits, without intermediate reports."""
    collated = checkpoint(annotation.collate_hits(hits))
    csv_exports.write_collated(
        collated.withColumnRenamed("structure_id", "id"), output_dir
    )
    return collated


def export_statistics(
    means: DataFrame, organisms: DataFrame, output_dir: str
) -> DataFrame:
    """Aggregate per-structure means by organism and write the statistics CSV."""
    statistics = checkpoint(summaries.plddt_statistics(means, organisms))
    csv_exports.write_statistics(statistics, output_dir)
    return statistics


def summarize(
    report_files: DataFrame, organisms: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return both summaries of the reports: family totals and pLDDT statistics."""
    totals, statistics = summaries.build_summaries(
        reports.extract_counts_and_means(report_files), organisms
    )
    csv_exports.write_family_summaries(totals, output_dir)
    csv_exports.write_statistics(statistics, output_dir)
    return totals, statistics


def summarize_folders(
    spark: SparkSession, folders: OrganismFolders, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`summarize` on the reports in ``folders``."""
    report_files = read_folders(spark, folders, REPORT_SUFFIX)
    return summarize(report_files, list_organisms(spark, folders), output_dir)
