"""Column expressions for numbers, timestamps and family labels, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    shiftright,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

# The label for a match that belongs to no family, and the placeholder for a null label.
UNASSIGNED = "UNASSIGNED"
NO_LABEL = "None"

CATH_LEVELS = (1, 2, 3, 4)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number; null, NaN and infinite values count as missing."""
    return isnotnull(value) & (F.abs(value) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def bitmap_word(col_name: str) -> Column:
    """Return the index of the 64-bit bitmap word for the integer in ``col_name``."""
    return shiftright(col_name, 6)


def bitmap_bit(col_name: str) -> Column:
    """Return the bit mask for the integer in ``col_name`` within its :func:`bitmap_word`."""
    return expr(f"shiftleft(1L, int({col_name} & 63))")


def label(cath_id: Column | str = "cath_id") -> Column:
    """Return the label as written in reports, replacing null with ``NO_LABEL``."""
    return coalesce(cath_id, lit(NO_LABEL))


def is_family_code(col_name: str = "cath_id") -> Column:
    """Return true for a full CATH code such as ``3.40.50.300``, and null for a null label."""
    return col(col_name).rlike(r"\A[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++\z")


def cath_node(code: Column | str, level: int) -> Column:
    """Truncate a CATH code to its class (1), architecture (2), topology (3) or family (4)."""
    return substring_index(code, ".", level)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def _truncated_micros(timestamp: Column | str, unit_micros: int) -> Column:
    return unix_micros(timestamp) - pmod(unix_micros(timestamp), lit(unit_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(_truncated_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = _truncated_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY
    return date_from_unix_date(epoch_days.cast("int"))


def exact_sum(count: Column) -> Column:
    """Sum 64-bit counts read from files, casting to decimal to avoid overflow."""
    return F.sum(count.cast("decimal(38)"))
