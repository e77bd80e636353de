"""Readers that load a run's CSV exports as typed tables."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus import filesystem
from foldcensus.sinks.csv_exports import COLLATED_FOLDER, STATISTICS_FILE

# Quoted values may span lines, and empty strings are valid values.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def read_collated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all organisms' collated rows. Means and counts are unvalidated, so they stay strings."""
    schema = (
        "id STRING, mean_plddt STRING, cath_id STRING, count STRING, organism STRING"
    )
    df = spark.read.csv(
        filesystem.join(output_dir, COLLATED_FOLDER), schema, **_CSV_OPTIONS
    )
    return df.select("organism", *df.columns[:-1]).fillna("")


def read_statistics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each organism's pLDDT mean and standard deviation."""
    schema = "organism STRING, mean_plddt DOUBLE, plddt_std DOUBLE"
    df = spark.read.csv(
        filesystem.join(output_dir, STATISTICS_FILE), schema, **_CSV_OPTIONS
    )
    return df.fillna("")
