"""Queries that inspect structure files and clean up the inputs and outputs of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.checkpoints import work_folder
from foldcensus.operators import atoms
from foldcensus.plans import curation
from foldcensus.queries import sql_terms as sql
from foldcensus.sources.tables import read_repartitioned, read_table, read_tables


def duplicate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map files with identical atoms but different ids to the canonical file to search."""
    table_names = "structure_files", "submitted_files"
    sources = {name: read_repartitioned(spark, data_dir, name) for name in table_names}
    return curation.find_duplicates(sources, work_folder(spark, "duplicates"))


_ATOM_LINES_EXPR = "list_filter(lines, lambda line: starts_with(line, 'ATOM'))"

DUPLICATE_STRUCTURES_SQL = f"""
WITH files AS (
    SELECT *, split_part(file_name, '.', 1) AS structure_id, {sql.lines("content")} AS lines
    FROM (SELECT 'structure_files' AS source, * FROM structure_files
          UNION ALL SELECT 'submitted_files', * FROM submitted_files)
    WHERE ends_with(file_name, '.pdb') AND NOT starts_with(file_name, '.')
), models AS (
    SELECT *, list_transform({_ATOM_LINES_EXPR}, lambda line: line[13:66]) AS atoms
    FROM files WHERE list_contains(lines, 'END')
)
SELECT source, organism, file_name, structure_id, len(atoms) AS n_atoms,
       count(*) OVER equal AS n_files,
       count(DISTINCT (organism, structure_id)) OVER equal AS n_structures,
       first(source) OVER arrival AS lead_source, first(organism) OVER arrival AS lead_organism,
       first(file_name) OVER arrival AS lead_file_name
FROM models WHERE len(atoms) > 0
WINDOW equal AS (PARTITION BY atoms),
       arrival AS (PARTITION BY atoms ORDER BY modified_at, source, organism, file_name)
QUALIFY n_structures > 1
"""


def repair_report_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore truncated ids, quarantine duplicate or corrupt reports, and return each action."""
    return curation.repair_reports(
        read_repartitioned(spark, data_dir, "report_files"),
        *read_tables(spark, data_dir, "structure_files", "hit_files", "stored_hits"),
        work_folder(spark, "repair"),
    )


REPAIR_REPORT_FOLDERS_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.REPORTS_CTE},
known AS (
    SELECT organism, structure_id, true AS is_known FROM structures
    UNION SELECT organism, structure_id, true FROM stored_hits
    UNION SELECT organism, file_name[:-12], true
          FROM hit_files WHERE ends_with(file_name, '_search.tsv')
), candidates AS (
    SELECT organism, rtrim(known.structure_id, '_search.tsv') AS structure_id,
           list(known.structure_id) AS ids
    FROM known GROUP BY 1, 2
), sorted AS (
    SELECT organism, structure_id, file_name, ids,
           CASE WHEN NOT is_intact THEN 'damaged'
                WHEN row_number() OVER (PARTITION BY organism, content
                                        ORDER BY modified_at, file_name) > 1 THEN 'copy'
                WHEN is_known OR ids IS NULL THEN 'kept'
                WHEN len(ids) > 1 THEN 'ambiguous' END AS verdict
    FROM reports LEFT JOIN known USING (organism, structure_id)
    LEFT JOIN candidates USING (organism, structure_id)
)
SELECT r.organism, r.file_name,
       coalesce(r.verdict, if(k.verdict = 'kept', 'superseded', 'renamed')) AS action,
       CASE action WHEN 'kept' THEN r.file_name WHEN 'renamed' THEN r.ids[1] || '.parsed' END
           AS new_name
FROM sorted r LEFT JOIN sorted k ON k.organism = r.organism AND k.structure_id = r.ids[1]
"""


def extract_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each domain identified by a stored hit from its structure as a labelled model."""
    tables = read_tables(spark, data_dir, "structure_files", "stored_hits")
    return curation.extract_domains(*tables, work_folder(spark, "domain-models"))


EXTRACT_DOMAINS_SQL = f"""
WITH {sql.STRUCTURES_CTE},
domains AS (
    FROM stored_hits WHERE domain_no IS NOT NULL AND res_start <= res_end AND isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY organism, structure_id, domain_no ORDER BY score DESC, hit_pos) = 1
), file_lines AS (
    SELECT organism, structure_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, {sql.lines("content")} AS lines FROM pdb_files)
    JOIN structures USING (organism, structure_id) WHERE n_files = 1
), atoms AS (
    SELECT *, {sql.trim("line[23:26]")} AS residue, {sql.parse_decimal("line[61:66]")} AS value
    FROM file_lines WHERE starts_with(line, 'ATOM') AND length(line) >= 66
)
SELECT organism, structure_id, domain_no, cath_id, res_start, res_end, count(*) AS n_atoms,
       avg(value) AS mean_plddt,
       string_agg(line || chr(10), '' ORDER BY line_no) || 'END' || chr(10) AS content
FROM domains JOIN atoms USING (organism, structure_id)
WHERE regexp_full_match(residue, '[+-]?[0-9]+')
    AND try_cast(residue AS INTEGER) BETWEEN res_start AND res_end
GROUP BY ALL
"""


def whole_model_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean pLDDT of hits with annotated and unannotated whole models, per organism."""
    return atoms.compare_whole_model_confidence(
        read_repartitioned(spark, data_dir, "structure_files"),
        read_repartitioned(spark, data_dir, "hit_files"),
        read_table(spark, data_dir, "organisms"),
    )


WHOLE_MODEL_CONFIDENCE_SQL = f"""
WITH {sql.STRUCTURES_CTE}, {sql.HIT_FILES_CTE},
model_lines AS (
    SELECT organism, structure_id, unnest({_ATOM_LINES_EXPR}) AS line
    FROM (SELECT *, {sql.lines("content")} AS lines FROM pdb_files)
    JOIN structures USING (organism, structure_id) WHERE n_files = 1 AND list_contains(lines, 'END')
), models AS (
    SELECT organism, structure_id, avg(value) AS model
    FROM (SELECT *, {sql.parse_decimal("line[61:66]")} AS value FROM model_lines)
    GROUP BY ALL HAVING count(value) = count(*)
)
SELECT organism, count(model) FILTER (n_hits > 0) AS n_annotated,
       count(model) FILTER (n_hits IS NULL) AS n_unannotated,
       count(structure_id) - count(model) AS n_skipped,
       coalesce(avg(mean_plddt) FILTER (model IS NOT NULL), 0) AS hit_plddt,
       coalesce(avg(model) FILTER (n_hits > 0), 0) AS annotated_plddt,
       coalesce(avg(model) FILTER (n_hits IS NULL), 0) AS unannotated_plddt,
       coalesce(avg(model), 0) AS model_plddt, coalesce(stddev_samp(model), 0) AS model_std
FROM organisms LEFT JOIN structures USING (organism)
LEFT JOIN models USING (organism, structure_id) LEFT JOIN new_reports USING (organism, structure_id)
GROUP BY organism
"""
