"""Parse text reports, tolerating malformed content.

Each consumer has different requirements: collation accepts lines with one comma, the family totals
need an integer after it, and the statistics need only the title. All of them stop at the first
invalid line. As with hit files, each report is validated within a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    when,
)

from foldcensus.functions import names, report_text, text
from foldcensus.functions.arrays import evaluate_once, count_leading_true
from foldcensus.functions.report_text import HEADER_LINES


def filter_report_files(files: DataFrame) -> DataFrame:
    """Filter to report files and extract ``structure_id`` from each file name."""
    return files.filter(names.has_suffix(names.REPORT_SUFFIX)).withColumn(
        "structure_id", names.strip_suffix(names.REPORT_SUFFIX)
    )


def parse_titles(files: DataFrame) -> DataFrame:
    """Split each report into ``lines`` and parse its title; a non-numeric ``mean_plddt`` is null."""
    title = get("lines", 0)
    return (
        filter_report_files(files)
        .withColumn("lines", evaluate_once(text.lines("content")))
        .withColumns(
            {
                "n_lines": size("lines").cast("long"),
                "stated_id": report_text.stated_id(title),
                "stated_mean": report_text.stated_mean(title),
                "mean_plddt": text.decimal_number(report_text.stated_mean(title)),
            }
        )
        .withColumn(
            "mean_used", (col("n_lines") >= HEADER_LINES) & isnotnull("mean_plddt")
        )
    )


def parse(files: DataFrame) -> DataFrame:
    """Extend :func:`parse_titles` with the parsed ``body`` and each consumer's valid line count."""
    has_title = text.trim_whitespace(get("lines", 0)) != ""
    n_parsed_lines = count_leading_true(
        transform("body", lambda line: line.isNotNull())
    )
    n_valid_pairs = count_leading_true(
        transform("body", lambda line: line["count"].isNotNull())
    )
    return (
        parse_titles(files)
        .withColumn("body", evaluate_once(report_text.parse_body_lines("lines")))
        .withColumns(
            {
                "n_collated": when(has_title, n_parsed_lines).otherwise(0),
                "n_summed": n_valid_pairs,
                "is_intact": col("mean_used") & (n_valid_pairs == size("body")),
            }
        )
    )


def collate(files: DataFrame) -> DataFrame:
    """Explode valid body lines with their report's stated id and mean, all as raw strings."""
    valid_lines = F.slice("body", 1, col("n_collated").cast("int"))
    return (
        parse(files)
        .select("*", posexplode(valid_lines).alias("index", "line"))
        .select(
            "organism",
            "file_name",
            (col("index") + HEADER_LINES + 1).cast("long").alias("line_no"),
            col("stated_id").alias("id"),
            col("stated_mean").alias("mean_plddt"),
            "line.cath_id",
            col("line.count_text").alias("count"),
        )
    )


def _valid_count_pairs() -> Column:
    valid_lines = F.slice("body", 1, col("n_summed").cast("int"))
    return transform(valid_lines, lambda line: line.dropFields("count_text"))


def extract_family_counts(files: DataFrame) -> DataFrame:
    """Return ``organism``, ``cath_id`` and ``count`` for body lines included in the family totals."""
    return parse(files).select("organism", inline(_valid_count_pairs()))


def extract_stated_means(files: DataFrame) -> DataFrame:
    """Return ``organism`` and ``mean_plddt`` for reports included in the statistics."""
    return parse_titles(files).filter("mean_used").select("organism", "mean_plddt")


def extract_counts_and_means(files: DataFrame) -> DataFrame:
    """Return the rows of both :func:`extract_family_counts` and :func:`extract_stated_means`.

    Rows that hold a mean have a null ``cath_id``.
    """
    is_title = col("cath_id").isNull() & col("mean_used")
    return (
        parse(files)
        .select("*", inline(concat(array(lit(None)), _valid_count_pairs())))
        .withColumn("mean_plddt", when(is_title, col("mean_plddt")))
        .select("organism", "cath_id", "count", "mean_plddt")
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Return one typed row per report, with its valid pairs as ``counts`` and without the raw text."""
    return parse(files).select(
        "organism",
        "file_name",
        "structure_id",
        "modified_at",
        "stated_id",
        "mean_plddt",
        _valid_count_pairs().alias("counts"),
        "n_lines",
        size("body").cast("long").alias("n_body_lines"),
        "n_collated",
        "n_summed",
        "mean_used",
        "is_intact",
    )


def filter_intact(reports: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_reports` to well-formed reports."""
    n_hits = aggregate(
        "counts.count", lit(0).cast("long"), lambda acc, x: try_add(acc, x)
    )
    return reports.filter("is_intact").select(
        "organism",
        col("structure_id").alias("report_id"),
        "stated_id",
        "mean_plddt",
        col("n_summed").alias("n_pairs"),
        n_hits.alias("n_hits"),
        "counts",
    )


def damaged(reports: DataFrame) -> DataFrame:
    """Return the malformed reports from :func:`parse_reports`, with how much of each is usable."""
    return reports.filter(~col("is_intact")).select(
        "organism",
        "file_name",
        "n_lines",
        "n_body_lines",
        "n_collated",
        "n_summed",
        "mean_used",
    )
