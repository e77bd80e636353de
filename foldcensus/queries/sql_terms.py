"""DuckDB SQL expressions and CTEs shared across queries."""

WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
IS_FAMILY = r"regexp_full_match(cath_id, '[0-9]+(\.[0-9]+){3}')"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def lines(text: str) -> str:
    return rf"""CASE WHEN {text} <> ''
        THEN regexp_split_to_array(regexp_replace({text}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
        ELSE [] END"""


def parse_decimal(text: str) -> str:
    number = f"try_cast({trim(text)} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_decimal = f"regexp_full_match({trim(text)}, '{pattern}') AND isfinite({number})"
    return f"if({is_decimal}, {number}, NULL)"


def fields(line: str) -> str:
    quoted_pattern = '^"((?:[^"]|"")*)"?(.*)$'
    return rf"""list_transform(
        regexp_extract_all(chr(9) || {line}, '\t("(?:[^"]|"")*"?[^\t]*|[^\t]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"')
            THEN replace(regexp_extract(f, '{quoted_pattern}', 1), '""', '"')
                || regexp_extract(f, '{quoted_pattern}', 2)
            ELSE f END)"""


def _select_valid_vectors(table: str) -> str:
    return f"""SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM {table}
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0"""


def log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


def score(left_alias: str, right_alias: str) -> str:
    return f"round(list_cosine_similarity({left_alias}.embedding, {right_alias}.embedding), 6)"


STRUCTURES_CTE = """pdb_files AS (
    SELECT *, split_part(file_name, '.', 1) AS structure_id FROM structure_files
    WHERE ends_with(file_name, '.pdb') AND NOT starts_with(file_name, '.')
), structures AS (
    SELECT organism, structure_id, count(*) AS n_files, max(modified_at) AS modified_at
    FROM pdb_files GROUP BY ALL
)"""

HIT_FILES_CTE = rf"""tsv_files AS MATERIALIZED (
    SELECT *, file_name[:-12] AS structure_id, {lines("content")} AS lines
    FROM hit_files WHERE ends_with(file_name, '_search.tsv')
), split_lines AS MATERIALIZED (
    SELECT *, {fields("line")} AS fields
    FROM (SELECT organism, structure_id, file_name, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS line_no FROM tsv_files)
    WHERE line_no > 1
), object_lines AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(fields[16]) AND regexp_matches(fields[16], '^\s*\{{')
        AND NOT regexp_matches(regexp_replace(fields[16], '"([^"\\]|\\.)*"', '0', 'g'),
                               '(?i)nan|inf|,\s*[\]}}]')
        THEN fields[16] END AS metadata
    FROM split_lines
), members AS (
    SELECT organism, structure_id, line_no, member.key,
           arg_max(member.type, member.id) AS type,
           arg_max_null(member.value ->> '$', member.id) AS text
    FROM object_lines, json_each(metadata) AS member GROUP BY ALL
), hit_lines AS (
    SELECT object_lines.*, {parse_decimal("fields[4]")} AS plddt,
           coalesce(text, 'None') AS cath_id,
           CASE WHEN line = '' THEN 'blank' WHEN len(fields) < 16 THEN 'short'
                WHEN plddt IS NULL THEN 'bad_plddt' WHEN metadata IS NULL THEN 'bad_metadata'
                WHEN type IS NULL THEN 'no_family'
                WHEN type NOT IN ('VARCHAR', 'NULL') THEN 'bad_family' END AS reason
    FROM object_lines
    LEFT JOIN (FROM members WHERE key = 'cath') USING (organism, structure_id, line_no)
), judged_files AS (
    SELECT f.*, CASE WHEN len(lines) < 2 THEN 'empty' WHEN n_bad > 0 THEN 'malformed'
                     ELSE 'ok' END AS status
    FROM tsv_files f
    LEFT JOIN (SELECT organism, structure_id, count(reason) AS n_bad FROM hit_lines GROUP BY ALL)
        USING (organism, structure_id)
), accepted_hits AS (
    SELECT organism, structure_id, line_no - 1 AS hit_pos, plddt, cath_id, modified_at
    FROM hit_lines JOIN judged_files USING (organism, structure_id) WHERE status = 'ok'
), accepted_counts AS (
    SELECT organism, structure_id, cath_id, count(*) AS n, min(hit_pos) AS first_pos,
           sum(plddt) AS plddt_sum
    FROM accepted_hits GROUP BY ALL
), new_reports AS (
    SELECT organism, structure_id, sum(n)::BIGINT AS n_hits, count(*) AS n_families,
           sum(plddt_sum) / sum(n) AS mean_plddt,
           string_agg(cath_id || ',' || n, ';' ORDER BY first_pos) AS counts
    FROM accepted_counts GROUP BY ALL
)"""

REPORTS_CTE = f"""titled_reports AS MATERIALIZED (
    SELECT *, file_name[:-8] AS structure_id, {lines("content")} AS lines, len(lines) AS n_lines,
           {trim("lines[1]")} AS title,
           ltrim(regexp_extract(title, '^[^{WHITESPACE_CHARS}]*'), '#') AS stated_id,
           {trim("regexp_extract(title, '[^:]*$')")} AS stated_mean,
           {parse_decimal("stated_mean")} AS mean_plddt
    FROM report_files WHERE ends_with(file_name, '.parsed')
), split_body AS MATERIALIZED (
    SELECT *, string_split({trim("line")}, ',') AS parts, parts[1] AS cath_id,
           CASE WHEN len(parts) = 2 AND regexp_full_match({trim("parts[2]")}, '[+-]?[0-9]+')
                THEN try_cast({trim("parts[2]")} AS BIGINT) END AS n
    FROM (SELECT organism, structure_id, title, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS line_no FROM titled_reports)
    WHERE line_no > 2
), body_lines AS (
    SELECT *, title <> '' AND bool_and(len(parts) = 2) OVER so_far AS is_collated,
           bool_and(n IS NOT NULL) OVER so_far AS is_summed
    FROM split_body WINDOW so_far AS (PARTITION BY organism, structure_id ORDER BY line_no)
), reports AS (
    SELECT r.*, n_lines >= 2 AND mean_plddt IS NOT NULL AS mean_used,
           mean_used AND coalesce(all_pairs, true) AS is_intact
    FROM titled_reports r
    LEFT JOIN (SELECT organism, structure_id, bool_and(is_summed) AS all_pairs
               FROM body_lines GROUP BY ALL) USING (organism, structure_id)
)"""

CLASSIFIED_CTE = f"classified AS (FROM stored_hits WHERE {IS_FAMILY})"

STRUCTURE_FAMILIES_CTE = f"""{CLASSIFIED_CTE},
held AS (SELECT DISTINCT organism, structure_id, cath_id FROM classified)"""

STRUCTURE_MEANS_CTE = """structure_means AS (
    SELECT organism, structure_id, avg(plddt) AS mean_plddt
    FROM stored_hits WHERE isfinite(plddt) GROUP BY ALL
)"""

ATTEMPTS_CTE = """attempts AS (
    SELECT DISTINCT *, exit_code IS DISTINCT FROM 0 AS failed,
           CASE WHEN finished_at > started_at
                THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS duration
    FROM search_attempts
)"""

VECTORS_CTE = f"""domains AS MATERIALIZED (
    {_select_valid_vectors("query_domains")}
), library AS MATERIALIZED (
    {_select_valid_vectors("library_domains")}
), family_members AS (FROM library WHERE {IS_FAMILY})"""

LIBRARY_SCORES_CTE = f"""{VECTORS_CTE},
scores AS (
    SELECT domain_id, organism, structure_id, plddt, target_id, cath_id,
           {score("domains", "library")} AS score
    FROM domains, library
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY domain_id ORDER BY score DESC, target_id) AS rank
    FROM scores
)"""
