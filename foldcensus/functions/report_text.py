"""Parse and format structure reports: a title with the mean pLDDT, a header, and family counts."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from foldcensus.functions.arrays import bind
from foldcensus.functions.text import first_line, integer, trim_whitespace

# Template for the first two lines of a report; the placeholders are the structure id and the mean.
REPORT_HEADER = "#%s Results. mean plddt: %s\ncath_id,count\n"
HEADER_LINES = 2


def stated_id(title: Column) -> Column:
    """Extract the first word of the title line, without its leading ``#`` characters."""
    return regexp_extract(title, r"\A\p{IsWhite_Space}*+#*+(\P{IsWhite_Space}*+)", 1)


def stated_mean(title: Column) -> Column:
    """Extract the text after the title's last colon, without validating it."""
    return trim_whitespace(substring_index(title, ":", -1))


def replace_report_id(report: Column, structure_id: Column) -> Column:
    """Replace the id in the report's title, leaving everything from the mean onward unchanged."""
    title = first_line(report)
    mean_pos = length(title) - length(substring_index(title, ":", -1)) + 1
    prefix = format_string(REPORT_HEADER.partition(":")[0] + ":", structure_id)
    return concat(prefix, substr(report, mean_pos))


@cache
def parse_body_lines(lines: str) -> Column:
    """``(cath_id, count_text, count)`` for each body line in the array column ``lines``.

    A line without exactly one comma gives null; one without an integer after it, a null ``count``.
    """
    return transform(F.slice(lines, HEADER_LINES + 1, size(lines)), _parse_line)


def _parse_line(line: Column) -> Column:
    return bind(
        split(trim_whitespace(line), ","),
        lambda parts: when(
            size(parts) == 2,
            struct(
                parts[0].alias("cath_id"),
                parts[1].alias("count_text"),
                integer(parts[1]).alias("count"),
            ),
        ),
    )


def format_counts(counts: Column | str = "counts", separator: str = ";") -> Column:
    """An array of ``(cath_id, count)`` as ``family,count`` pairs in one string."""
    pairs = transform(
        counts, lambda pair: concat_ws(",", pair["cath_id"], pair["count"])
    )
    return array_join(pairs, separator)


def format_report(structure_id: Column, mean_plddt: Column, counts: Column) -> Column:
    """Format a complete report. If there are no hits, the mean is written as ``0``."""
    header = format_string(REPORT_HEADER, structure_id, mean_plddt.cast("string"))
    return when(
        size(counts) > 0, concat(header, format_counts(counts, "\n"), lit("\n"))
    ).otherwise(format_string(REPORT_HEADER, structure_id, lit("0")))
