"""Convert between file names and structure ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    substring_index,
)

from foldcensus.filesystem import MAX_NAME_BYTES

# Suffixes of the three file types that a run handles.
STRUCTURE_SUFFIX = ".pdb"
HIT_FILE_SUFFIX = "_search.tsv"
REPORT_SUFFIX = ".parsed"


def has_suffix(suffix: str) -> Column:
    return col("file_name").endswith(suffix)


def is_structure_file() -> Column:
    return has_suffix(STRUCTURE_SUFFIX) & ~col("file_name").startswith(".")


def structure_id() -> Column:
    """Return the file name up to the first dot, so ``a.pdb`` and ``a.v2.pdb`` collide."""
    return substring_index("file_name", ".", 1)


def strip_suffix(suffix: str) -> Column:
    """Strip ``suffix`` from a hit file or report name to get the structure id."""
    return left("file_name", length("file_name") - len(suffix))


def legacy_id(col_name: str = "file_name") -> Column:
    """Return a hit file's legacy id: older runs trimmed all trailing characters in the suffix."""
    return rtrim(col_name, lit(HIT_FILE_SUFFIX))


def file_name(suffix: str) -> Column:
    """Build the name of a structure's hit file or report."""
    return concat("structure_id", lit(suffix))


def is_valid_name_length(name: Column) -> Column:
    """Check that a file name fits the length limit. An escaped slash or NUL takes three bytes."""
    return octet_length(regexp_replace(name, r"[/\x00]", "123")) <= MAX_NAME_BYTES
