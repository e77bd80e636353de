"""Writers for a run's three CSV exports. All use CRLF line endings and doubled quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from foldcensus import filesystem
from foldcensus.filesystem import Folder
from foldcensus.functions.text import format_csv_line
from foldcensus.sinks.named_files import write_lines
from foldcensus.sinks.tables import write_rows

# Names and headers of the exported files, as downstream tools expect them.
COLLATED_FOLDER = "collated"
COLLATED_COLUMNS = ("id", "mean_plddt", "cath_id", "count")
FAMILY_SUMMARY_SUFFIX = "_cath_summary.csv"
FAMILY_SUMMARY_HEADER = "cath_id,count\r\n"
STATISTICS_FILE = "plDDT_means.csv"
STATISTICS_HEADER = "organism,mean plddt,plddt std\r\n"

_CSV_OPTIONS = {
    "format": "csv",
    "lineSep": "\r\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_collated(
    collated: DataFrame, output_dir: str, reports: DataFrame | None = None
) -> None:
    """Write ``collated/organism=<name>/*.csv`` using dynamic partition overwrite.

    This export grows with the data, so a large organism gets several part files. An organism that
    appears in ``reports`` but has no collated rows gets a header-only file.
    """
    _write_part_files(
        collated.select("organism", *COLLATED_COLUMNS), output_dir, header=True
    )
    if reports is not None:
        organisms, written_organisms = (
            df.select("organism").distinct() for df in (reports, collated)
        )
        header_row = (lit(name).alias(name) for name in COLLATED_COLUMNS)
        headers = organisms.subtract(written_organisms).select("organism", *header_row)
        _write_part_files(headers, output_dir, header=False)


def _write_part_files(df: DataFrame, output_dir: str, header: bool) -> None:
    location = filesystem.join(output_dir, COLLATED_FOLDER)
    overwrite_options = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
    write_rows(
        df,
        location,
        by_organism=True,
        header=header,
        **overwrite_options,
        **_CSV_OPTIONS
    )


def write_family_summaries(totals: DataFrame, output_dir: str) -> None:
    """Write ``<organism>_cath_summary.csv`` for each organism, sorted by ``position``."""
    file_name = concat("organism", lit(FAMILY_SUMMARY_SUFFIX))
    lines = _to_run_level_lines(
        totals, file_name, format_csv_line("cath_id", "count"), "position"
    )
    write_lines(lines, {"": output_dir}, FAMILY_SUMMARY_HEADER, order="line_order")


def write_statistics(statistics: DataFrame, output_dir: str) -> None:
    """Write ``plDDT_means.csv`` with one line per organism, replacing an older file."""
    if statistics.isEmpty():
        Folder(output_dir).write(STATISTICS_FILE, STATISTICS_HEADER.encode())
        return
    line = format_csv_line("organism", "mean_plddt", "plddt_std")
    lines = _to_run_level_lines(statistics, lit(STATISTICS_FILE), line, "organism")
    write_lines(lines, {"": output_dir}, STATISTICS_HEADER, order="line_order")


def _to_run_level_lines(
    df: DataFrame, file_name: Column, line: Column, order_by: str
) -> DataFrame:
    """Build the lines of run-level files, using an empty organism as the output folder key."""
    return df.select(
        lit("").alias("organism"),
        file_name.alias("file_name"),
        line.alias("content"),
        col(order_by).alias("line_order"),
    )
