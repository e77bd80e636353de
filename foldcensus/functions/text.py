"""Line splitting, whitespace trimming and number parsing for the text formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    substring_index,
    when,
)

from foldcensus.functions.arrays import bind
from foldcensus.functions.values import is_finite

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"


def lines(content: Column | str, skipped: int = 0) -> Column:
    """Split text on LF, CRLF or CR, dropping the first ``skipped`` lines.

    A trailing line terminator adds no extra line. Null or empty text yields an empty array.
    """
    text = coalesce(content, lit(""))
    newline = lit("\n")
    normalized = replace(replace(text, lit("\r\n"), newline), lit("\r"), newline)

    def slice_lines(parts: Column) -> Column:
        n_lines = size(parts) - (element_at(parts, -1) == "").cast("int")
        return F.slice(parts, skipped + 1, greatest(n_lines - skipped, lit(0)))

    return bind(
        split(when(text.contains("\r"), normalized).otherwise(text), "\n"), slice_lines
    )


def first_line(content: Column | str) -> Column:
    return substring_index(substring_index(content, "\n", 1), "\r", 1)


def last_line(content: Column | str) -> Column:
    """Return the text after the last line terminator."""
    return substring_index(substring_index(content, "\n", -1), "\r", -1)


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    padding = r"\p{IsWhite_Space}*+"
    number_text = regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1)
    return number_text.try_cast(data_type)


def decimal_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. A plain cast would also accept ``1d``."""
    return bind(
        _parse_number(text, _DECIMAL, "double"),
        lambda value: when(is_finite(value), value),
    )


def integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, or return null."""
    return _parse_number(text, _INTEGER, "long")


def format_csv_line(*values: Column | str) -> Column:
    """Format a CRLF-terminated CSV record, quoting only the values that need it."""

    def format_field(value: Column | str) -> Column:
        text = (col(value) if isinstance(value, str) else value).cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))

    return concat(concat_ws(",", *map(format_field, values)), lit("\r\n"))
