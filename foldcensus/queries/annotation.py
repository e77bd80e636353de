"""Queries that build one report per structure from structure files and search output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from foldcensus.checkpoints import work_folder
from foldcensus.functions import names
from foldcensus.functions.report_text import format_counts
from foldcensus.operators import annotation, hit_files, structures
from foldcensus.plans import annotate, full_run, search
from foldcensus.plans.search_command import dry_run_command
from foldcensus.queries import sql_terms as sql
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.sources.tables import read_repartitioned, read_table, read_tables


def annotate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structure's status, with its hit count, mean pLDDT and family counts on success."""
    outcomes = annotate.annotate(
        read_table(spark, data_dir, "structure_files"),
        read_repartitioned(spark, data_dir, "hit_files"),
        work_folder(spark, "annotation"),
    )
    return outcomes.drop("error").withColumn("counts", format_counts())


ANNOTATE_STRUCTURES_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.HIT_FILES_CTE}
SELECT s.organism, s.structure_id,
       if(n_files > 1, 'duplicate_id', coalesce(status, 'missing')) AS status,
       n_hits, mean_plddt, counts
FROM structures s
LEFT JOIN judged_files USING (organism, structure_id)
LEFT JOIN new_reports r
    ON r.organism = s.organism AND r.structure_id = s.structure_id AND n_files = 1
"""


def search_and_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full search job with the dry-run command, using one process per structure file."""
    outcomes = search.search_and_annotate(
        read_table(spark, data_dir, "structure_files"),
        dry_run_command(),
        work_folder(spark, "search"),
        structures_per_task=5000,
    )
    n_families = array_size("counts").cast("long").alias("n_families")
    return outcomes.select(
        *STRUCTURE_KEY, "status", "exit_code", "n_hits", n_families, "mean_plddt"
    )


SEARCH_AND_ANNOTATE_SQL = f"""
WITH {sql.STRUCTURES_CTE},
searched AS (
    SELECT organism, structure_id, {sql.lines("content")} AS lines,
           if(list_contains(lines, 'END'), 0, 1) AS exit_code
    FROM pdb_files JOIN structures USING (organism, structure_id) WHERE n_files = 1
), atoms AS (
    SELECT organism, structure_id, count(*) AS n_hits, count(DISTINCT line[18:20]) AS n_families,
           count(plddt) AS n_numbers, avg(plddt) AS mean_plddt
    FROM (SELECT *, {sql.parse_decimal("line[61:66]")} AS plddt
          FROM (SELECT organism, structure_id, unnest(lines) AS line FROM searched))
    WHERE starts_with(line, 'ATOM') GROUP BY ALL
)
SELECT organism, structure_id,
       CASE WHEN n_files > 1 THEN 'duplicate_id' WHEN exit_code = 1 THEN 'search_failed'
            WHEN n_hits IS NULL THEN 'empty' WHEN n_numbers < n_hits THEN 'malformed'
            ELSE 'ok' END AS status,
       exit_code, if(status = 'ok', n_hits, NULL) AS n_hits,
       if(status = 'ok', n_families, NULL) AS n_families,
       if(status = 'ok', mean_plddt, NULL) AS mean_plddt
FROM structures
LEFT JOIN searched USING (organism, structure_id) LEFT JOIN atoms USING (organism, structure_id)
"""


def parse_hit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report for each valid hit file. Header-only files produce a report of zeros."""
    results = annotate.parse(
        read_repartitioned(spark, data_dir, "hit_files"), work_folder(spark, "parse")
    )
    return results.filter(hit_files.is_ok()).select(
        "organism",
        names.file_name(names.REPORT_SUFFIX).alias("report_name"),
        "n_hits",
        "mean_plddt",
        format_counts().alias("counts"),
    )


PARSE_HIT_FILES_SQL = f"""
WITH {sql.HIT_FILES_CTE}
SELECT organism, structure_id || '.parsed' AS report_name, n_hits, mean_plddt, counts
FROM new_reports
UNION ALL SELECT organism, structure_id || '.parsed', 0, 0, '' FROM tsv_files WHERE len(lines) = 1
"""


def survey_proteomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages and return each organism's family totals joined with its pLDDT statistics."""
    return full_run.run_all_stages(
        *read_tables(spark, data_dir, "organisms", "structure_files"),
        read_repartitioned(spark, data_dir, "hit_files"),
        work_folder(spark, "full-run"),
    )


SURVEY_PROTEOMES_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.HIT_FILES_CTE},
unique_structures AS (FROM structures WHERE n_files = 1),
totals AS (
    SELECT organism, cath_id, coalesce(sum(n), 0)::BIGINT AS count, count(n) AS n_structures
    FROM (SELECT organism, cath_id, n
          FROM accepted_counts SEMI JOIN unique_structures USING (organism, structure_id)
          UNION ALL SELECT organism, 'UNASSIGNED', NULL FROM organisms)
    GROUP BY ALL
), statistics AS (
    SELECT organism, avg(mean_plddt) AS mean, stddev_samp(mean_plddt) AS deviation
    FROM new_reports SEMI JOIN unique_structures USING (organism, structure_id) GROUP BY ALL
)
SELECT totals.*, coalesce(mean, 0) AS mean_plddt, coalesce(deviation, 0) AS plddt_std
FROM totals JOIN organisms USING (organism) LEFT JOIN statistics USING (organism)
"""


def annotate_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each domain by its nearest neighbor in the library and count families per structure."""
    collated = annotate.annotate_by_embedding(
        read_repartitioned(spark, data_dir, "query_domains"),
        read_table(spark, data_dir, "library_domains"),
        work_folder(spark, "vector-annotation"),
    )
    return collated.select(*STRUCTURE_KEY, "cath_id", "count", "mean_plddt", "position")


ANNOTATE_BY_EMBEDDING_SQL = f"""
WITH {sql.LIBRARY_SCORES_CTE},
hits AS (
    SELECT * REPLACE (coalesce(cath_id, 'None') AS cath_id),
           avg(plddt) FILTER (isfinite(plddt)) OVER (PARTITION BY organism, structure_id) AS mean
    FROM ranked WHERE rank = 1
)
SELECT organism, structure_id, cath_id, count(*) AS count, coalesce(max(mean), 0) AS mean_plddt,
       row_number() OVER (PARTITION BY organism, structure_id ORDER BY min(domain_id)) AS position
FROM hits GROUP BY organism, structure_id, cath_id
"""


def run_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input structures of each listed organism, in total and by status."""
    organisms, structure_files = read_tables(
        spark, data_dir, "organisms", "structure_files"
    )
    statuses = hit_files.parse(read_repartitioned(spark, data_dir, "hit_files"))
    return annotation.count_outcomes(
        statuses, structures.get_structure_ids(structure_files), organisms
    )


RUN_OUTCOME_COUNTS_SQL = f"""
WITH {sql.STRUCTURES_CTE}, outcomes AS ({ANNOTATE_STRUCTURES_SQL})
SELECT organism, coalesce(sum(n_files), 0)::BIGINT AS n_files, count(status) AS n_structures,
       count(*) FILTER (status = 'duplicate_id') AS n_duplicate_id,
       count(*) FILTER (status = 'missing') AS n_missing,
       count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'ok') AS n_ok, avg((status = 'ok')::INT) AS ok_share
FROM organisms LEFT JOIN (structures JOIN outcomes USING (organism, structure_id)) USING (organism)
GROUP BY ALL
"""
