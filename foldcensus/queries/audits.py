"""Audit queries over a run's directories: file inventory, data quality and pending work."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.operators import hit_files, reconciliation, reports
from foldcensus.plans import work_lists
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.tables import read_repartitioned, read_table, read_tables


def structure_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the structure files that a run would search, with their sizes and duplicate id counts."""
    structure_files = read_table(spark, data_dir, "structure_files")
    return work_lists.write_manifest(structure_files, work_folder(spark, "manifest"))


STRUCTURE_MANIFEST_SQL = f"""
WITH {sql.STRUCTURES_CTE}
SELECT organism, file_name, structure_id, strlen(content) AS n_bytes,
       count(*) OVER (PARTITION BY organism, structure_id) AS n_same_id,
       count(*) OVER (PARTITION BY organism) AS n_in_folder
FROM pdb_files
"""


def restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which structures of an interrupted run are done, need parsing or need a search."""
    return work_lists.plan_restart(
        read_table(spark, data_dir, "structure_files"),
        read_repartitioned(spark, data_dir, "hit_files"),
        read_table(spark, data_dir, "report_files"),
        work_folder(spark, "restart"),
    )


RESTART_PLAN_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.HIT_FILES_CTE}, {sql.REPORTS_CTE}
SELECT organism, structure_id,
       CASE WHEN n_files > 1 THEN 'duplicate_id'
            WHEN is_intact AND r.modified_at >= s.modified_at
                AND coalesce(r.modified_at >= h.modified_at, true) THEN 'done'
            WHEN status = 'ok' AND h.modified_at >= s.modified_at THEN 'parse'
            WHEN len(h.lines) = 1 AND h.modified_at >= s.modified_at THEN 'no_hits'
            ELSE 'search' END AS action
FROM structures s
LEFT JOIN judged_files h USING (organism, structure_id)
LEFT JOIN reports r USING (organism, structure_id)
"""


def quarantine_hit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed hit line with its reason and the count of valid lines rejected with it."""
    search_output = read_repartitioned(spark, data_dir, "hit_files")
    return work_lists.quarantine_bad_lines(
        search_output, work_folder(spark, "quarantine")
    )


QUARANTINE_HIT_LINES_SQL = f"""
WITH {sql.HIT_FILES_CTE}
SELECT organism, file_name, line_no, reason, line,
       count(*) FILTER (reason IS NULL) OVER (PARTITION BY organism, file_name) AS n_good_lines
FROM hit_lines QUALIFY reason IS NOT NULL
"""


def damaged_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each damaged report is included in the collation, totals and statistics."""
    return reports.damaged(
        reports.parse_reports(read_table(spark, data_dir, "report_files"))
    )


DAMAGED_REPORT_AUDIT_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT organism, file_name, n_lines, count(line_no) AS n_body_lines,
       count(*) FILTER (is_collated) AS n_collated, count(*) FILTER (is_summed) AS n_summed,
       mean_used
FROM reports LEFT JOIN body_lines USING (organism, structure_id) WHERE NOT is_intact GROUP BY ALL
"""


def reconcile_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are missing a structure file, hit file or report."""
    tables = read_tables(
        spark, data_dir, "structure_files", "hit_files", "report_files"
    )
    return reconciliation.find_incomplete_ids(*tables)


RECONCILE_FOLDERS_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.HIT_FILES_CTE}, {sql.REPORTS_CTE}
SELECT organism, structure_id AS id, n_files IS NOT NULL AS has_structure,
       h.file_name IS NOT NULL AS has_hit_file, r.file_name IS NOT NULL AS has_report
FROM structures
FULL JOIN tsv_files h USING (organism, structure_id)
FULL JOIN titled_reports r USING (organism, structure_id)
WHERE NOT (has_structure AND has_hit_file AND has_report)
"""


def stale_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hit files that would be parsed even though their input changed or their rerun failed."""
    tables = read_tables(
        spark, data_dir, "hit_files", "structure_files", "search_attempts"
    )
    return reconciliation.stale_hit_files(*tables)


STALE_HIT_FILES_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.HIT_FILES_CTE}, {sql.ATTEMPTS_CTE},
latest AS (
    SELECT DISTINCT ON (organism, structure_id) * FROM attempts
    ORDER BY started_at DESC, attempt_id DESC
)
SELECT organism, structure_id, (s.modified_at > h.modified_at) IS TRUE AS input_changed,
       (failed AND started_at > h.modified_at) IS TRUE AS rerun_failed,
       attempt_id AS last_attempt_id
FROM tsv_files h
LEFT JOIN structures s USING (organism, structure_id)
LEFT JOIN latest USING (organism, structure_id)
WHERE len(lines) >= 2 AND (input_changed OR rerun_failed)
"""


def legacy_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hit files whose reports were misnamed or overwritten by id truncation in legacy runs."""
    return reconciliation.legacy_id_collisions(read_table(spark, data_dir, "hit_files"))


LEGACY_ID_COLLISIONS_SQL = f"""
WITH {sql.HIT_FILES_CTE}
SELECT *, count(*) OVER (PARTITION BY organism, legacy_id) AS n_sharing
FROM (SELECT organism, structure_id, regexp_replace(file_name, '[_search.tsv]*$', '') AS legacy_id
      FROM tsv_files)
QUALIFY legacy_id <> structure_id OR n_sharing > 1
"""


def hit_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distinct hit file headers to detect schema drift: moved columns or missing headers."""
    return hit_files.summarize_header_layouts(
        read_repartitioned(spark, data_dir, "hit_files")
    )


HIT_LAYOUT_DRIFT_SQL = f"""
WITH {sql.HIT_FILES_CTE},
headers AS (
    SELECT lines[1] AS header, count(*) AS n_files, count(DISTINCT organism) AS n_organisms,
           count(*) FILTER (status = 'ok') AS n_accepted, min(modified_at) AS first_seen
    FROM judged_files WHERE len(lines) > 0 GROUP BY ALL
)
SELECT * EXCLUDE (fields), if(header = '', 0, len(fields)) AS n_fields, fields[4] AS plddt_field,
       fields[16] AS metadata_field,
       row_number() OVER (ORDER BY n_files DESC, header) = 1 AS is_usual
FROM (SELECT *, {sql.fields("header")} AS fields FROM headers)
"""


def hit_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and files for each key and value type in the hits' JSON metadata."""
    return hit_files.count_metadata_keys(
        read_repartitioned(spark, data_dir, "hit_files")
    )


HIT_METADATA_KEYS_SQL = f"""
WITH {sql.HIT_FILES_CTE}
SELECT key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS n_lines, count(DISTINCT (organism, structure_id)) AS n_files
FROM members GROUP BY ALL
"""


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff family counts between the existing reports and the current hit files."""
    return reconciliation.rerun_changes(
        read_repartitioned(spark, data_dir, "hit_files"),
        read_table(spark, data_dir, "report_files"),
    )


RERUN_CHANGES_SQL = f"""
WITH {sql.HIT_FILES_CTE}, {sql.REPORTS_CTE},
old_counts AS (SELECT organism, structure_id, cath_id, sum(n) AS old FROM body_lines GROUP BY ALL)
SELECT organism, structure_id, cath_id, coalesce(old, 0)::BIGINT AS old_count,
       coalesce(n, 0) AS new_count,
       CASE WHEN old_count = 0 THEN 'gained' WHEN new_count = 0 THEN 'lost' ELSE 'recounted' END
           AS change
FROM old_counts FULL JOIN accepted_counts USING (organism, structure_id, cath_id)
SEMI JOIN new_reports USING (organism, structure_id)
SEMI JOIN (FROM reports WHERE is_intact) USING (organism, structure_id)
WHERE old_count <> new_count
"""
