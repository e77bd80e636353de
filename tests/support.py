"""Shared test data builders and assertion helpers."""

import json
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from foldcensus.schemas import FILES_SCHEMA, TABLE_SCHEMAS

NOON = datetime(2025, 2, 1, 12, tzinfo=UTC)

# Simulate large inputs with small tables: multiple partitions and batches, and no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.shuffle.partitions": "3",
}


@contextmanager
def changed_settings(spark, values):
    previous = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def make_hit_line(plddt, family=None, metadata=None):
    """Build a synthetic hit line with placeholders in the unused fields."""
    metadata = json.dumps({"cath": family}) if metadata is None else metadata
    return "\t".join(["x"] * 3 + [str(plddt)] + ["x"] * 11 + [metadata])


def make_hit_file(*hits):
    return "header\n" + "".join(make_hit_line(*hit) + "\n" for hit in hits)


def make_files_df(spark, contents, organism="human", modified_at=NOON):
    rows = [
        (name, organism, modified_at, content) for name, content in contents.items()
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def write_folder(folder, contents):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_folder_contents(folder, pattern="*"):
    files = (path for path in Path(folder).glob(pattern) if path.is_file())
    return {path.name: path.read_bytes().decode() for path in files}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match in any row order, tolerating summation error in doubles."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    exact_columns = [field.name for field in actual.schema if field.type != "double"]

    def sort_rows(table):
        return sorted(
            table.to_pylist(),
            key=lambda row: [str(row[name]) for name in exact_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name, value in actual_row.items():
            if name in exact_columns or None in (value, expected_row[name]):
                assert value == expected_row[name], (actual_row, expected_row)
            else:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-8, abs_tol=1e-10
                ), (actual_row, expected_row)


def is_present(value):
    return value is not None and math.isfinite(value)


def is_family_code(label):
    return bool(label and re.fullmatch(r"[0-9]+(\.[0-9]+){3}", label))


def load_valid_vectors(data_dir, table_name, families_only=False):
    """Return the rows with a valid embedding, sorted by ID, and their L2-normalised vectors."""
    rows = [
        row
        for row in sorted(
            read_table_rows(data_dir, table_name),
            key=lambda row: next(iter(row.values())),
        )
        if len(row["embedding"] or []) == 64
        and all(map(is_present, row["embedding"]))
        and any(row["embedding"])
        and (not families_only or is_family_code(row["cath_id"]))
    ]
    vectors = np.array([row["embedding"] for row in rows]).reshape(-1, 64)
    return rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pairwise_scores(query_vectors, target_vectors):
    return (query_vectors @ target_vectors.T).round(6)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
