"""Validation and parsing of search output.

Each hit file is a single row and is validated and aggregated within that row. Parsing therefore
needs no shuffle, runs in the JVM, and works unchanged on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from foldcensus.checkpoints import checkpoint
from foldcensus.functions import hit_lines, names, text
from foldcensus.functions.arrays import (
    array_mean,
    evaluate_once,
    first_seen_counts,
    count_leading_true,
)
from foldcensus.functions.json_objects import json_members, last_member
from foldcensus.schemas import STRUCTURE_KEY

SUMMARY_COLUMNS = ["status", "error", "n_hits", "mean_plddt", "counts"]


def is_ok() -> Column:
    return col("status") == "ok"


def filter_hit_files(files: DataFrame) -> DataFrame:
    """Filter ``files`` to hit files and add ``structure_id``."""
    return files.filter(names.has_suffix(names.HIT_FILE_SUFFIX)).withColumn(
        "structure_id", names.strip_suffix(names.HIT_FILE_SUFFIX)
    )


def filter_by_work_list(files: DataFrame, work_list: DataFrame | None) -> DataFrame:
    """Return the hit files for structures in ``work_list``, or all files if it is None."""
    if work_list is None:
        return files
    return (
        filter_hit_files(files)
        .join(work_list, STRUCTURE_KEY, "left_semi")
        .select(files.columns)
    )


def parse_content(df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header``, ``n_lines``, ``hits``, ``status`` and ``error``.

    ``status`` is 'empty' if there are no hit lines, 'malformed' if any is invalid, otherwise 'ok'.
    """
    has_content = octet_length("content") > 0
    n_hits = size("hits")
    line_errors = col("hits.fault")
    error_line_no = (
        count_leading_true(transform(line_errors, lambda err: err.isNull())) + 2
    )
    first_error = get(array_compact(line_errors), 0)
    is_malformed = array_max(line_errors).isNotNull()
    error_message = concat(lit("line "), error_line_no, lit(": "), first_error)
    derived_cols = {
        "header": when(has_content, text.first_line("content")),
        "n_lines": when(has_content, n_hits + 1).otherwise(0).cast("long"),
        "status": when(n_hits == 0, "empty")
        .when(is_malformed, "malformed")
        .otherwise("ok"),
        "error": when(n_hits == 0, "no hit lines").when(is_malformed, error_message),
    }
    parsed = df.withColumn("hits", evaluate_once(hit_lines.parse_hit_lines("content")))
    return parsed.withColumns(derived_cols).drop("content")


def parse(files: DataFrame) -> DataFrame:
    """Parse the hit files in ``files``, returning one row per file."""
    return parse_content(filter_hit_files(files))


def summarize(parsed: DataFrame) -> DataFrame:
    """Replace ``hits`` with ``n_hits``, ``mean_plddt`` and ordered ``counts`` (null unless 'ok')."""
    return parsed.withColumns(
        {
            "n_hits": when(is_ok(), size("hits").cast("long")),
            "mean_plddt": when(is_ok(), array_mean("hits.plddt")),
            "counts": when(is_ok(), first_seen_counts("hits.cath_id")),
        }
    ).drop("hits", "header")


def verdicts(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return the structure key and summary columns for each hit file in ``files``."""
    summaries = summarize(parse(files))
    if keep_empty:
        summaries = accept_header_only(summaries)
    return summaries.select(*STRUCTURE_KEY, *SUMMARY_COLUMNS)


def summarize_accepted_files(files: DataFrame) -> DataFrame:
    """Summarize each hit file that passes validation."""
    return summarize(parse(files).filter(is_ok()))


def accept_header_only(summaries: DataFrame) -> DataFrame:
    """Treat header-only files as successful searches with zero hits."""
    zero_hit_defaults = {
        "status": lit("ok"),
        "error": lit(None),
        "n_hits": lit(0),
        "mean_plddt": lit(0.0),
        "counts": array(),
    }
    return summaries.withColumns(
        {
            name: when(col("n_lines") == 1, value).otherwise(col(name))
            for name, value in zero_hit_defaults.items()
        }
    )


def explode_hits(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode accepted files into one row per hit line, numbered from 1 within each file."""
    return (
        parsed.filter(is_ok())
        .select(
            *STRUCTURE_KEY, *passthrough_cols, posexplode("hits").alias("index", "hit")
        )
        .select(
            *STRUCTURE_KEY,
            (col("index") + 1).cast("long").alias("hit_pos"),
            "hit.plddt",
            "hit.cath_id",
            *passthrough_cols,
        )
    )


def find_malformed_lines(files: DataFrame) -> DataFrame:
    """Return each malformed hit line with the number of valid lines in its rejected file."""
    line_results = transform(
        "hits",
        lambda hit, index: struct(
            (index + 2).cast("long").alias("line_no"),
            hit["fault"].alias("reason"),
            col("lines")[index + 1].alias("line"),
        ),
    )
    return (
        parse(files.withColumn("text", col("content")))
        .filter(col("status") == "malformed")
        .withColumn("lines", evaluate_once(text.lines("text")))
        .withColumn(
            "bad",
            evaluate_once(
                F.filter(line_results, lambda row: row["reason"].isNotNull())
            ),
        )
        .withColumn("n_good_lines", (size("hits") - size("bad")).cast("long"))
        .select("organism", "file_name", inline("bad"), "n_good_lines")
    )


def summarize_header_layouts(files: DataFrame) -> DataFrame:
    """Summarize each distinct header, including its fields at the pLDDT and metadata positions."""
    headers = checkpoint(
        parse(files)
        .filter(col("n_lines") > 0)
        .groupBy("header")
        .agg(
            count("*").alias("n_files"),
            count_distinct("organism").alias("n_organisms"),
            count_if(is_ok()).alias("n_accepted"),
            F.min("modified_at").alias("first_seen"),
        )
    )
    most_common = (
        headers.orderBy(desc("n_files"), "header").select("header").limit(1).scalar()
    )
    header = col("header")
    fields = hit_lines.raw_fields(header)
    return headers.select(
        "*",
        when(header == "", 0).otherwise(size(fields)).cast("long").alias("n_fields"),
        hit_lines.field(fields, hit_lines.PLDDT_FIELD).alias("plddt_field"),
        hit_lines.field(fields, hit_lines.METADATA_FIELD).alias("metadata_field"),
        (header == most_common).alias("is_usual"),
    )


def count_metadata_keys(files: DataFrame) -> DataFrame:
    """Count lines and files per top-level metadata key and JSON type."""
    metadata = hit_lines.field(col("fields"), hit_lines.METADATA_FIELD)
    members = col("members")
    keys = array_distinct(members["key"])
    deduplicated_members = when(size(keys) == size(members), members).otherwise(
        transform(keys, lambda key: last_member(members, key))
    )
    return (
        filter_hit_files(files)
        .select(
            "organism",
            "file_name",
            explode(text.lines("content", skipped=1)).alias("line"),
        )
        .withColumn("fields", hit_lines.raw_fields(col("line")))
        .withColumn("members", evaluate_once(json_members(metadata)))
        .select("organism", "file_name", inline(deduplicated_members))
        .groupBy(col("key").alias("json_key"), col("type").alias("json_type"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("organism", "file_name").alias("n_files"),
        )
    )
