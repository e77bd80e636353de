"""Queries that run the streaming jobs to completion on a replay of the stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.functions.report_text import format_counts
from foldcensus.operators import hit_store
from foldcensus.queries import sql_terms as sql
from foldcensus.queries.similarity import FAMILY_SCORE
from foldcensus.queries.summaries import SUMMARIZE_FAMILIES_SQL
from foldcensus.sources.feeds import replay
from foldcensus.sources.tables import read_table
from foldcensus.streaming.hits import DomainLabeller, HitIngest
from foldcensus.streaming.monitoring import OverdueStructuresJob, SearchProgressJob
from foldcensus.streaming.reports import FamilySummaryJob, ReportWriterJob
from foldcensus.streaming.statistics import PlddtStatisticsJob


def stream_hit_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of hit files and return each file's status and report."""
    job = ReportWriterJob(
        replay(spark, data_dir, "hit_files"), work_folder(spark, "live-reports")
    )
    return job.catch_up().drop("error").withColumn("counts", format_counts())


STREAM_HIT_FILES_TO_REPORTS_SQL = f"""
WITH {sql.HIT_FILES_CTE}
SELECT organism, structure_id, status, n_hits, mean_plddt, counts
FROM judged_files LEFT JOIN new_reports USING (organism, structure_id)
"""


def stream_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each listed organism's family totals from a stream of reports."""
    return FamilySummaryJob(
        replay(spark, data_dir, "report_files"),
        read_table(spark, data_dir, "organisms"),
        work_folder(spark, "live-summary"),
    ).catch_up()


STREAM_FAMILY_SUMMARY_SQL = (
    f"SELECT organism, cath_id, count FROM ({SUMMARIZE_FAMILIES_SQL})"
)


def stream_plddt_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each organism's mean and standard deviation of structure pLDDT from a hit stream."""
    hits = replay(spark, data_dir, "stored_hits")
    return PlddtStatisticsJob(hits, work_folder(spark, "live-statistics")).catch_up()


STREAM_PLDDT_STATISTICS_SQL = f"""
WITH {sql.STRUCTURE_MEANS_CTE}
SELECT organism, count(*) AS n_structures, avg(mean_plddt) AS mean_plddt,
       coalesce(stddev_samp(mean_plddt), 0) AS plddt_std
FROM structure_means GROUP BY organism
"""


def stream_hit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each hit exactly once from a stream with duplicates and summarize daily ingestion."""
    job = HitIngest(
        replay(spark, data_dir, "stored_hits"), work_folder(spark, "live-store")
    )
    return hit_store.summarize_daily_ingestion(job.catch_up())


STREAM_HIT_INGEST_SQL = """
SELECT organism, make_timestamp(epoch_us(searched_at))::DATE AS search_day, count(*) AS n_hits,
       count(DISTINCT structure_id) AS n_structures,
       count(*) FILTER (loaded_at > searched_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM stored_hits) GROUP BY ALL
"""


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, failures and mean duration by organism and hour from the log stream."""
    attempts = replay(spark, data_dir, "search_attempts")
    return SearchProgressJob(attempts, work_folder(spark, "live-progress")).catch_up()


STREAM_SEARCH_PROGRESS_SQL = f"""
WITH {sql.ATTEMPTS_CTE}
SELECT organism, to_timestamp(epoch_us(started_at) // 3600000000 * 3600) AS hour_start,
       count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       avg(duration) FILTER (NOT failed) AS mean_seconds
FROM attempts GROUP BY ALL
"""


def stream_overdue_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find structure files whose hit file did not arrive within 24 hours."""
    return OverdueStructuresJob(
        replay(spark, data_dir, "structure_files", with_content=False),
        replay(spark, data_dir, "hit_files", with_content=False),
        timedelta(hours=24),
        work_folder(spark, "live-overdue"),
    ).catch_up()


STREAM_OVERDUE_STRUCTURES_SQL = f"""
WITH {sql.STRUCTURES_CTE}
SELECT organism, file_name, structure_id, modified_at + INTERVAL 24 HOURS AS due_at
FROM pdb_files s
WHERE NOT EXISTS (
    FROM hit_files h WHERE h.organism = s.organism AND h.file_name = s.structure_id || '_search.tsv'
        AND h.modified_at BETWEEN s.modified_at AND s.modified_at + INTERVAL 24 HOURS)
"""


def stream_domain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best library match for each query domain in a stream of embeddings."""
    return DomainLabeller(
        replay(spark, data_dir, "query_domains"),
        read_table(spark, data_dir, "library_domains"),
        FAMILY_SCORE,
        work_folder(spark, "live-search"),
    ).catch_up()


STREAM_DOMAIN_SEARCH_SQL = f"""
WITH {sql.LIBRARY_SCORES_CTE},
best AS MATERIALIZED (
    SELECT domain_id, target_id, coalesce(cath_id, 'None') AS cath_id, score
    FROM ranked WHERE rank = 1
)
SELECT domain_id,
       CASE WHEN domain_id NOT IN (SELECT domain_id FROM domains) THEN 'unusable'
            WHEN score IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
       target_id, cath_id, score
FROM query_domains LEFT JOIN (FROM best WHERE score >= {FAMILY_SCORE}) USING (domain_id)
"""
