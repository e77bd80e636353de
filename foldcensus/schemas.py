"""Explicit schemas and keys for the input tables. Schema inference is never used."""

STRUCTURE_KEY = ["organism", "structure_id"]
HIT_KEY = [*STRUCTURE_KEY, "hit_pos"]

FILES_SCHEMA = (
    "file_name STRING, organism STRING, modified_at TIMESTAMP, content STRING"
)

STORED_HITS_SCHEMA = (
    "structure_id STRING, organism STRING, hit_pos BIGINT, plddt DOUBLE, cath_id STRING, "
    "domain_no INT, res_start INT, res_end INT, target_id BIGINT, score DOUBLE, "
    "tm_score DOUBLE, searched_at TIMESTAMP, loaded_at TIMESTAMP"
)

TABLE_SCHEMAS = {
    "organisms": "organism STRING, clade STRING",
    "structure_files": FILES_SCHEMA,
    "submitted_files": FILES_SCHEMA,
    "hit_files": FILES_SCHEMA,
    "report_files": FILES_SCHEMA,
    "stored_hits": STORED_HITS_SCHEMA,
    "query_domains": (
        "domain_id BIGINT, organism STRING, structure_id STRING, plddt DOUBLE, "
        "embedding ARRAY<FLOAT>, embedded_at TIMESTAMP"
    ),
    "library_domains": "target_id BIGINT, cath_id STRING, embedding ARRAY<FLOAT>",
    "family_changes": "old_cath_id STRING, new_cath_id STRING",
    "search_attempts": (
        "attempt_id BIGINT, organism STRING, structure_id STRING, worker STRING, "
        "started_at TIMESTAMP, finished_at TIMESTAMP, exit_code INT, stderr STRING, "
        "logged_at TIMESTAMP"
    ),
}
