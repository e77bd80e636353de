"""Parse the fixed-width ``ATOM`` records of a structure file."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, length, substring

from foldcensus.functions.text import decimal_number, integer

END = "END"

# Start and end position of each field (1-based, inclusive). The description spans the fields after
# the serial number: atom, residue, chain, coordinates, occupancy and pLDDT.
_DESCRIPTION = 13, 66
_RESIDUE_NUMBER = 23, 26
_PLDDT = 61, 66


def atoms(lines: Column | str) -> Column:
    return F.filter(lines, lambda line: line.startswith("ATOM"))


def is_complete(lines: Column | str) -> Column:
    """Check for the ``END`` record, which a truncated file lacks."""
    return array_contains(lines, END)


def has_all_fields(line: Column) -> Column:
    return length(line) >= _PLDDT[1]


def description(line: Column) -> Column:
    return _field(line, *_DESCRIPTION)


def residue_number(line: Column) -> Column:
    return integer(_field(line, *_RESIDUE_NUMBER))


def plddt(line: Column) -> Column:
    return decimal_number(_field(line, *_PLDDT))


def _field(line: Column, start: int, end: int) -> Column:
    return substring(line, start, end - start + 1)
