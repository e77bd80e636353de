"""Queries that build the collated table and per-organism summaries from reports or stored hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldcensus.checkpoints import work_folder
from foldcensus.operators import reports, summaries
from foldcensus.plans import increments, summarize
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.csv_exports import read_collated, read_statistics
from foldcensus.sources.tables import read_table, read_tables

STANDARD_ORGANISMS = ("human", "ecoli")

_POSITION_EXPR = """row_number() OVER (PARTITION BY organism ORDER BY cath_id <> 'UNASSIGNED', cath_id)
    AS position"""


def collate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid report line with its report's id and mean, kept as raw strings."""
    report_files = read_table(spark, data_dir, "report_files")
    return summarize.collate(report_files, work_folder(spark, "collation"))


COLLATE_REPORTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT organism, file_name, line_no, stated_id AS id, stated_mean AS mean_plddt, cath_id,
       parts[2] AS count
FROM reports JOIN body_lines USING (organism, structure_id) WHERE is_collated
"""


def summarize_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum family counts across each listed organism's reports, ranking UNASSIGNED first."""
    organisms, report_files = read_tables(spark, data_dir, "organisms", "report_files")
    totals, _ = summarize.summarize(
        report_files, organisms, work_folder(spark, "summary")
    )
    return totals


SUMMARIZE_FAMILIES_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT organism, cath_id, sum(n)::BIGINT AS count,
       {_POSITION_EXPR}
FROM (SELECT organism, cath_id, n
      FROM body_lines SEMI JOIN organisms USING (organism) WHERE is_summed
      UNION ALL SELECT organism, 'UNASSIGNED', 0 FROM organisms)
GROUP BY organism, cath_id
"""


def summarize_plddt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of report means per listed organism."""
    organisms, report_files = read_tables(spark, data_dir, "organisms", "report_files")
    means = reports.extract_stated_means(report_files)
    statistics = summarize.export_statistics(
        means, organisms, work_folder(spark, "summary")
    )
    return statistics.withColumnRenamed("n_structures", "n_reports")


SUMMARIZE_PLDDT_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT organism, count(mean_plddt) AS n_reports, coalesce(avg(mean_plddt), 0) AS mean_plddt,
       coalesce(stddev_samp(mean_plddt), 0) AS plddt_std
FROM organisms LEFT JOIN (FROM reports WHERE mean_used) USING (organism) GROUP BY organism
"""


def collate_stored_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored structure's label counts in first-seen order, with its mean pLDDT."""
    hits = read_table(spark, data_dir, "stored_hits")
    return summarize.collate_hits(hits, work_folder(spark, "collation"))


COLLATE_STORED_HITS_SQL = f"""
WITH {sql.STRUCTURE_MEANS_CTE},
counts AS (
    SELECT organism, structure_id, coalesce(cath_id, 'None') AS cath_id, count(*) AS count,
           min(hit_pos) AS first_pos
    FROM stored_hits GROUP BY ALL
)
SELECT organism, structure_id, coalesce(mean_plddt, 0) AS mean_plddt, cath_id, count,
       row_number() OVER (PARTITION BY organism, structure_id ORDER BY first_pos) AS position
FROM counts LEFT JOIN structure_means USING (organism, structure_id)
"""


def family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored hits and structures per listed organism and label, ranking UNASSIGNED first."""
    organisms, hits = read_tables(spark, data_dir, "organisms", "stored_hits")
    return summaries.build_family_summary(
        summaries.count_structure_labels(hits), organisms
    )


FAMILY_TOTALS_SQL = f"""
SELECT organism, cath_id, count(structure_id) AS count,
       count(DISTINCT structure_id) AS n_structures, {_POSITION_EXPR}
FROM (SELECT organism, coalesce(cath_id, 'None') AS cath_id, structure_id
      FROM stored_hits SEMI JOIN organisms USING (organism)
      UNION ALL SELECT organism, 'UNASSIGNED', NULL FROM organisms)
GROUP BY organism, cath_id
"""


def append_organism_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statistics table in three runs: the standard organisms, the rest, and a rerun."""
    organisms, hits = read_tables(spark, data_dir, "organisms", "stored_hits")
    output_dir = work_folder(spark, "statistics")
    standard_organisms = organisms.filter(col("organism").isin(*STANDARD_ORGANISMS))
    increments.initialize_statistics(hits, standard_organisms, output_dir)
    increments.append_statistics(hits, organisms, output_dir, run=2)
    return increments.append_statistics(hits, organisms, output_dir, run=3)


APPEND_ORGANISM_STATISTICS_SQL = f"""
WITH {sql.STRUCTURE_MEANS_CTE}
SELECT organism, if(organism IN {STANDARD_ORGANISMS}, 1, 2) AS run,
       count(mean_plddt) AS n_structures, coalesce(avg(mean_plddt), 0) AS mean_plddt,
       coalesce(stddev_samp(mean_plddt), 0) AS plddt_std
FROM organisms LEFT JOIN structure_means USING (organism) GROUP BY organism
"""


def update_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly loads into the family totals, replaying the last to exercise idempotency."""
    organisms, hits = read_tables(spark, data_dir, "organisms", "stored_hits")
    totals_table = increments.open_totals_table(
        organisms, work_folder(spark, "family-totals")
    )
    monthly_loads = increments.split_by_load_month(hits)
    for load_name, load_hits in monthly_loads + monthly_loads[-1:]:
        increments.merge_load(totals_table, load_hits, organisms, load_name)
    return totals_table.latest()


UPDATE_FAMILY_TOTALS_SQL = """
SELECT organism, cath_id, count(month) AS count, min(month) AS first_load, max(month) AS last_load
FROM (SELECT organism, coalesce(cath_id, 'None') AS cath_id,
             strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS month
      FROM stored_hits SEMI JOIN organisms USING (organism)
      UNION ALL SELECT organism, 'UNASSIGNED', NULL FROM organisms)
GROUP BY ALL
"""


def reload_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hit store as CSV, then rebuild totals and statistics from those files alone."""
    organisms, hits = read_tables(spark, data_dir, "organisms", "stored_hits")
    output_dir = work_folder(spark, "csv-exports")
    summarize.collate_hits(hits, output_dir)
    summarize.export_statistics(summaries.structure_means(hits), organisms, output_dir)
    counts = read_collated(spark, output_dir).select(
        "organism", "cath_id", col("count").cast("long"), lit(1).alias("n_structures")
    )
    totals = summaries.compute_totals(counts, organisms)
    return totals.join(read_statistics(spark, output_dir), "organism")


RELOAD_CSV_EXPORTS_SQL = f"""
SELECT totals.* EXCLUDE (position), mean_plddt, plddt_std
FROM ({FAMILY_TOTALS_SQL}) totals JOIN ({APPEND_ORGANISM_STATISTICS_SQL}) USING (organism)
"""
