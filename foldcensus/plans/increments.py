"""Update summary tables incrementally, without recomputing existing results."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from foldcensus.functions.values import UNASSIGNED, label, utc_date
from foldcensus.operators import summaries
from foldcensus.sinks import csv_exports
from foldcensus.sinks.tables import VersionedTable, save_table, table_location

_STATISTICS_TABLE = "organism_statistics"
_STATISTICS_SCHEMA = (
    "organism STRING, run INT, n_structures BIGINT, mean_plddt DOUBLE, plddt_std DOUBLE"
)
_TOTALS_SCHEMA = (
    "organism STRING, cath_id STRING, count BIGINT, first_load STRING, last_load STRING"
)


def _compute_run_statistics(
    hits: DataFrame, organisms: DataFrame, run: int
) -> DataFrame:
    means = summaries.structure_means(summaries.filter_by_organisms(hits, organisms))
    statistics = summaries.plddt_statistics(means, organisms)
    return statistics.select("organism", lit(run).alias("run"), *statistics.columns[1:])


def initialize_statistics(
    hits: DataFrame, organisms: DataFrame, output_dir: str
) -> DataFrame:
    """Create or overwrite the statistics table and its CSV, with ``organisms`` as run 1."""
    table = save_table(
        _compute_run_statistics(hits, organisms, run=1), output_dir, _STATISTICS_TABLE
    )
    csv_exports.write_statistics(table, output_dir)
    return table


def append_statistics(
    hits: DataFrame, organisms: DataFrame, output_dir: str, run: int
) -> DataFrame:
    """Append statistics for organisms not yet in the table, and return the full table."""
    location = table_location(output_dir, _STATISTICS_TABLE)
    reader = hits.sparkSession.read.schema(_STATISTICS_SCHEMA)
    new_organisms = organisms.join(reader.parquet(location), "organism", "left_anti")
    if not new_organisms.isEmpty():
        _compute_run_statistics(hits, new_organisms, run).write.mode("append").parquet(
            location
        )
    table = reader.parquet(location)
    csv_exports.write_statistics(table, output_dir)
    return table


def open_totals_table(organisms: DataFrame, location: str) -> VersionedTable:
    """Open the running family totals at ``location``; a new table gets zero-count UNASSIGNED rows."""
    table = VersionedTable(organisms.sparkSession, location, _TOTALS_SCHEMA)
    if not table.labels():
        default_rows = organisms.withColumns(
            {"cath_id": lit(UNASSIGNED), "count": lit(0)}
        )
        table.commit(
            table.latest().unionByName(default_rows, allowMissingColumns=True), "start"
        )
    return table


def merge_load(
    table: VersionedTable, hits: DataFrame, organisms: DataFrame, load_id: str
) -> bool:
    """Merge a load's hit counts into the totals. Return False if it was already applied.

    The updated totals and the load id are committed atomically, so a load is applied exactly once.
    """
    if f"load-{load_id}" in table.labels():
        return False
    counts = summaries.filter_by_organisms(
        hits.groupBy("organism", label().alias("cath_id")).count(), organisms
    )
    merged = (
        table.latest()
        .union(counts.select("*", lit(load_id), lit(load_id)))
        .groupBy("organism", "cath_id")
        .agg(
            F.sum("count").alias("count"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
    )
    table.commit(merged, f"load-{load_id}")
    return True


def split_by_load_month(hits: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split hits by UTC month of ``loaded_at`` into ('YYYY-MM', DataFrame) pairs, oldest first.

    Each load uses a plain time range filter, so predicate pushdown skips other loads' row groups.
    """
    months = hits.select(trunc(utc_date("loaded_at"), "month")).distinct().collect()
    return [
        (f"{month:%Y-%m}", _filter_by_load_month(hits, month))
        for (month,) in sorted(months)
    ]


def _filter_by_load_month(hits: DataFrame, month: date) -> DataFrame:
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return hits.filter((col("loaded_at") >= start) & (col("loaded_at") < end))
