"""Queries on failures and cost in the search attempt log."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.operators import attempts
from foldcensus.plans import work_lists
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.tables import read_table, read_tables


def search_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List structures without a successful latest search, with consecutive failure counts."""
    tables = read_tables(spark, data_dir, "structure_files", "search_attempts")
    return work_lists.queue_retries(*tables, work_folder(spark, "retries"))


SEARCH_RETRY_QUEUE_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.ATTEMPTS_CTE},
numbered AS (
    SELECT *, row_number() OVER backwards AS age, bool_and(failed) OVER backwards AS in_streak
    FROM attempts
    WINDOW backwards AS (
        PARTITION BY organism, structure_id ORDER BY started_at DESC, attempt_id DESC)
)
SELECT organism, structure_id, count(*) FILTER (in_streak) AS n_failures,
       max(attempt_id) FILTER (age = 1) AS last_attempt_id,
       max(exit_code) FILTER (age = 1) AS last_exit_code
FROM structures LEFT JOIN numbered USING (organism, structure_id)
GROUP BY ALL HAVING last_exit_code IS DISTINCT FROM 0
"""


def search_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed searches by exit code and last error line, with numbers masked."""
    return attempts.summarize_failure_causes(
        read_table(spark, data_dir, "search_attempts")
    )


SEARCH_FAILURE_CAUSES_SQL = f"""
WITH {sql.ATTEMPTS_CTE},
failures AS (
    SELECT *, list_filter(list_transform({sql.lines("stderr")}, lambda line: {sql.trim("line")}),
                          lambda line: line <> '')[-1] AS last_line
    FROM attempts WHERE failed
)
SELECT coalesce(exit_code::VARCHAR, 'lost') AS exit_status,
       regexp_replace(coalesce(last_line, ''), '[0-9]+', '#', 'g') AS cause, count(*) AS n_attempts,
       count(DISTINCT (organism, structure_id)) AS n_structures, count(DISTINCT worker) AS n_workers
FROM failures GROUP BY ALL
"""


def search_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total search time, time spent on failures and peak concurrency per organism."""
    return attempts.search_cost(read_table(spark, data_dir, "search_attempts"))


SEARCH_COST_SQL = f"""
WITH {sql.ATTEMPTS_CTE}
SELECT organism, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
       coalesce(sum(duration), 0) AS total_seconds,
       coalesce(sum(duration) FILTER (failed), 0) AS failed_seconds, max(running) AS peak_running
FROM (SELECT *, (SELECT count(*) FROM attempts b WHERE b.organism = a.organism
                 AND b.started_at <= a.started_at AND a.started_at < b.finished_at) AS running
      FROM attempts a)
GROUP BY ALL
"""


def worker_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures and search time per worker, flagging unusually high failure rates."""
    search_attempts = read_table(spark, data_dir, "search_attempts")
    return attempts.worker_reliability(search_attempts, suspect_above=3)


WORKER_RELIABILITY_SQL = f"""
WITH {sql.ATTEMPTS_CTE},
workers AS (
    SELECT worker, count(*) AS n_attempts, count(*) FILTER (failed) AS n_failed,
           avg(duration) FILTER (NOT failed) AS mean_seconds, avg(failed::INT) AS failure_rate,
           nullif(sum(n_attempts) OVER () - n_attempts, 0) AS n_others,
           (sum(n_failed) OVER () - n_failed) / n_others AS other_rate,
           sum(n_failed) OVER () / sum(n_attempts) OVER () AS pooled
    FROM attempts WHERE worker IS NOT NULL GROUP BY worker
)
SELECT * EXCLUDE (n_others, other_rate, pooled),
       (failure_rate - other_rate)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / n_attempts + 1 / n_others)), 0) AS z_score,
       (z_score > 3) IS TRUE AS is_suspect
FROM workers
"""
