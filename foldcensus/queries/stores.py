"""Queries that import, export and maintain the hit and report stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, size

from foldcensus.checkpoints import work_folder
from foldcensus.functions.arrays import array_mean
from foldcensus.functions.names import HIT_FILE_SUFFIX, REPORT_SUFFIX
from foldcensus.functions.report_text import HEADER_LINES, format_counts
from foldcensus.operators import annotation, hit_files, hit_store, relabelling, reports
from foldcensus.plans import stores
from foldcensus.queries import sql_terms as sql
from foldcensus.queries.summaries import COLLATE_STORED_HITS_SQL
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sinks.named_files import write_hit_files, write_reports
from foldcensus.sinks.tables import save_table
from foldcensus.sources.folders import read_folders
from foldcensus.sources.tables import read_repartitioned, read_table, read_tables


def import_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hit lines of all accepted hit files into a typed table."""
    hit_files_df = read_repartitioned(spark, data_dir, "hit_files")
    return stores.import_hit_files(hit_files_df, work_folder(spark, "hit-import"))


IMPORT_HIT_FILES_SQL = (
    f"WITH {sql.HIT_FILES_CTE} SELECT * EXCLUDE (modified_at) FROM accepted_hits"
)


def import_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all intact reports into a typed table."""
    report_files = read_table(spark, data_dir, "report_files")
    imported_reports = stores.import_reports(
        report_files, work_folder(spark, "report-import")
    )
    return imported_reports.withColumn("counts", format_counts())


IMPORT_REPORTS_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT organism, structure_id AS report_id, stated_id, mean_plddt, count(n) AS n_pairs,
       coalesce(sum(n), 0)::BIGINT AS n_hits,
       coalesce(string_agg(cath_id || ',' || n, ';' ORDER BY line_no), '') AS counts
FROM reports LEFT JOIN body_lines USING (organism, structure_id) WHERE is_intact GROUP BY ALL
"""


def export_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hit store as hit files, then read them back and summarize each valid file."""
    folders = work_folder(spark, "hit-export")
    write_hit_files(read_table(spark, data_dir, "stored_hits"), folders)
    parsed_files = hit_files.parse(read_folders(spark, folders, HIT_FILE_SUFFIX))
    return parsed_files.filter(hit_files.is_ok()).select(
        "organism",
        "file_name",
        size("hits").cast("long").alias("n_hits"),
        array_mean("hits.plddt").alias("mean_plddt"),
        array_join("hits.cath_id", ";").alias("families"),
    )


EXPORT_HIT_FILES_SQL = """
SELECT organism, structure_id || '_search.tsv' AS file_name, count(*) AS n_hits,
       avg(plddt) AS mean_plddt,
       string_agg(coalesce(cath_id, 'None'), ';' ORDER BY hit_pos) AS families
FROM stored_hits WHERE isfinite(plddt) GROUP BY ALL
"""


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hit store as text reports, then read them back and return the parsed values."""
    folders = work_folder(spark, "report-export")
    collated = annotation.collate_hits(read_table(spark, data_dir, "stored_hits"))
    write_reports(annotation.nest_reports(collated), folders)
    return reports.parse_reports(read_folders(spark, folders, REPORT_SUFFIX)).select(
        "organism",
        "file_name",
        "mean_plddt",
        format_counts().alias("counts"),
        "is_intact",
    )


EXPORT_REPORTS_SQL = f"""
WITH report_files AS (
    SELECT organism, structure_id || '.parsed' AS file_name,
           concat_ws(chr(10), '#' || structure_id || ' Results. mean plddt: ' || max(mean_plddt),
                     'cath_id,count',
                     string_agg(cath_id || ',' || count, chr(10) ORDER BY position)) AS content
    FROM ({COLLATE_STORED_HITS_SQL}) GROUP BY organism, structure_id
), {sql.REPORTS_CTE}
SELECT organism, file_name, mean_plddt,
       coalesce(string_agg(cath_id || ',' || n, ';' ORDER BY line_no) FILTER (is_summed), '')
           AS counts,
       is_intact
FROM reports JOIN body_lines USING (organism, structure_id) GROUP BY ALL
"""


def rerun_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a rerun's reports and flag each stored report as 'inserted', 'replaced' or 'kept'."""
    store = stores.report_store(spark, work_folder(spark, "report-store"))
    store.commit(
        reports.filter_report_files(read_table(spark, data_dir, "report_files")),
        "existing",
    )
    upserted = stores.upsert_reports(
        store, read_repartitioned(spark, data_dir, "hit_files")
    )
    stored_reports = reports.parse_titles(store.current())
    return stored_reports.join(upserted, STRUCTURE_KEY, "left").select(
        "organism",
        col("structure_id").alias("report_id"),
        coalesce("action", lit("kept")).alias("action"),
        "mean_plddt",
        coalesce(HEADER_LINES + col("n_families"), "n_lines").alias("n_lines"),
    )


RERUN_REPORT_UPSERT_SQL = f"""
WITH {sql.HIT_FILES_CTE}, {sql.REPORTS_CTE}
SELECT organism, structure_id AS report_id,
       CASE WHEN n_hits IS NULL THEN 'kept' WHEN n_lines IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action,
       coalesce(new_reports.mean_plddt, reports.mean_plddt) AS mean_plddt,
       coalesce(2 + n_families, n_lines) AS n_lines
FROM reports FULL JOIN new_reports USING (organism, structure_id)
"""


def merge_hits_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer search output into the hit store and summarize each stored structure."""
    store = stores.hit_store(spark, work_folder(spark, "hit-store"))
    store.commit(read_table(spark, data_dir, "stored_hits"), "existing")
    upserted = stores.merge_hits(
        store, read_repartitioned(spark, data_dir, "hit_files")
    )
    return (
        hit_store.summarize_structures(store.current())
        .join(upserted, STRUCTURE_KEY, "left")
        .fillna("kept", "action")
        .select(
            *STRUCTURE_KEY,
            "action",
            "n_hits",
            "n_families",
            "mean_plddt",
            "searched_at",
        )
    )


MERGE_HITS_INTO_STORE_SQL = f"""
WITH {sql.HIT_FILES_CTE},
stored AS (SELECT organism, structure_id, max(searched_at) AS latest FROM stored_hits GROUP BY ALL),
applied AS (
    SELECT organism, structure_id, if(latest IS NULL, 'inserted', 'replaced') AS action,
           plddt, cath_id, modified_at AS searched_at
    FROM accepted_hits LEFT JOIN stored USING (organism, structure_id)
    WHERE latest IS NULL OR modified_at > latest
)
SELECT organism, structure_id, action, count(*) AS n_hits,
       count(DISTINCT coalesce(cath_id, 'None')) AS n_families,
       coalesce(avg(plddt) FILTER (isfinite(plddt)), 0) AS mean_plddt,
       max(searched_at) AS searched_at
FROM (FROM applied UNION ALL
      SELECT organism, structure_id, 'kept', plddt, cath_id, searched_at
      FROM stored_hits ANTI JOIN applied USING (organism, structure_id))
GROUP BY ALL
"""


def compact_hit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the hit store, then compare row counts per organism."""
    hits = read_table(spark, data_dir, "stored_hits")
    compacted = stores.compact_hits(
        stores.hit_store(spark, work_folder(spark, "hit-store")), hits
    )
    return hit_store.compare_row_counts(hits, compacted)


COMPACT_HIT_STORE_SQL = """
SELECT organism, sum(n_rows)::BIGINT AS rows_before, sum(n_hits)::BIGINT AS rows_after,
       count(*) AS n_structures, count(*) FILTER (n_hits < n_rows) AS n_structures_changed
FROM (SELECT organism, structure_id, count(*) AS n_rows, count(DISTINCT hit_pos) AS n_hits
      FROM stored_hits GROUP BY ALL)
GROUP BY ALL
"""


def relabel_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the hit store with the latest release's labels and return the outcome per label."""
    hits, changes = read_tables(spark, data_dir, "stored_hits", "family_changes")
    label_mapping = relabelling.resolve_changes(changes)
    save_table(
        relabelling.relabel(hits, label_mapping),
        work_folder(spark, "relabelled"),
        "hits",
    )
    return relabelling.summarize_label_outcomes(hits, label_mapping)


RELABEL_FAMILIES_SQL = """
WITH RECURSIVE labels AS (
    SELECT cath_id, count(*) AS n_hits FROM stored_hits WHERE cath_id IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT cath_id, cath_id AS reached, 0::BIGINT AS n_steps FROM labels
    UNION ALL
    SELECT cath_id, new_cath_id, n_steps + 1 FROM walks JOIN family_changes ON reached = old_cath_id
    WHERE n_steps <= (SELECT count(*) FROM family_changes)
), ends AS (FROM walks ANTI JOIN family_changes ON reached = old_cath_id)
SELECT cath_id,
       CASE WHEN n_steps IS NULL THEN 'cycle' WHEN n_steps = 0 THEN 'unchanged'
            WHEN reached IS NULL THEN 'withdrawn' ELSE 'moved' END AS outcome,
       if(outcome = 'withdrawn', 'UNASSIGNED', coalesce(reached, cath_id)) AS final_cath_id,
       n_steps, n_hits
FROM labels LEFT JOIN ends USING (cath_id)
"""


def hit_store_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored hits with an invalid pLDDT, label, residue range or target per organism."""
    tables = read_tables(spark, data_dir, "stored_hits", "library_domains", "organisms")
    return hit_store.count_quality_violations(*tables)


HIT_STORE_QUALITY_SQL = f"""
SELECT organism, organism IN (SELECT organism FROM organisms) AS is_listed, count(*) AS n_rows,
       count(*) FILTER (isfinite(plddt) IS NOT TRUE) AS n_plddt_missing,
       count(*) FILTER (isfinite(plddt) AND plddt NOT BETWEEN 0 AND 100) AS n_plddt_out_of_range,
       count(*) FILTER (({sql.IS_FAMILY} OR cath_id = 'UNASSIGNED') IS NOT TRUE) AS n_odd_label,
       count(*) FILTER ((res_start <= res_end) IS NOT TRUE) AS n_bad_range,
       count(*) FILTER (known_id IS NULL) AS n_unknown_target,
       count(known_id) FILTER (cath_id IS DISTINCT FROM known_label) AS n_label_mismatch
FROM stored_hits
LEFT JOIN (SELECT target_id AS known_id, cath_id AS known_label FROM library_domains)
    ON target_id = known_id
GROUP BY organism
"""


def library_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per library domain, including domains with no hits."""
    return hit_store.library_usage(
        *read_tables(spark, data_dir, "stored_hits", "library_domains")
    )


LIBRARY_USAGE_SQL = """
SELECT target_id, l.cath_id, count(organism) AS n_hits,
       count(DISTINCT (organism, structure_id)) FILTER (organism IS NOT NULL) AS n_structures,
       count(DISTINCT organism) AS n_organisms, max(score) FILTER (isfinite(score)) AS best_score
FROM library_domains l LEFT JOIN stored_hits USING (target_id) GROUP BY ALL
"""


def approx_frequent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets that account for roughly 0.2% of hits or more, with approximate counts."""
    return hit_store.find_frequent_targets(
        read_table(spark, data_dir, "stored_hits"), min_share=0.002
    )
