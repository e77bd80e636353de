"""An append-only table of micro-batches that supports lookups by hour."""

from bisect import bisect_left
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, unix_seconds

from foldcensus.sinks.tables import VersionedTable
from foldcensus.streaming.job import commit_once


def epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp_col) / 3600).alias("hour")


def get_distinct_hours(df: DataFrame, timestamp_col: str) -> list[int]:
    """Return the distinct epoch hours in ``timestamp_col``, in ascending order."""
    return sorted(
        h for (h,) in df.select(epoch_hour(timestamp_col)).distinct().dropna().collect()
    )


class HourlyLog:
    """Stores rows in a table sorted by its ``hour`` column.

    Batches are compacted as they accumulate, and each version is labelled with its hour range. A
    lookup therefore opens few folders, and Parquet statistics let it skip other hours within them.
    """

    def __init__(self, table: VersionedTable):
        self._table = table

    def append(self, df: DataFrame, hours: list[int], label: str) -> None:
        """Commit ``df``. ``hours`` must be sorted and cover all of its rows."""
        if hours:
            commit_once(self._table, df, f"{label}_{hours[0]}_{hours[-1]}")
            self._table.merge_recent(_merged_label)

    def during(self, hours: Iterable[int]) -> DataFrame:
        """Return the stored rows whose ``hour`` is in ``hours``."""
        hours = sorted(hours)

        def overlaps(label: str) -> bool:
            min_hour, max_hour = _span(label)
            return bisect_left(hours, min_hour) < bisect_left(hours, max_hour + 1)

        return self._table.appended(overlaps).filter(col("hour").isin(hours))


def _span(label: str) -> list[int]:
    return list(map(int, label.split("_")[-2:]))


def _merged_label(labels: list[str]) -> str:
    hours = [hour for label in labels for hour in _span(label)]
    return f"merged_{min(hours)}_{max(hours)}"
