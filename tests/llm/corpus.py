"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import random
import string

import duckdb

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING"

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row rank digest kept shard slot lane count score rejected lang_pred token_ids decoded serial "
    "mentions n_replaced component signature doc variant block leaks draw place payload sha page"
).split()


def generate_words(count, seed, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(count, seed, alphabet=string.ascii_lowercase):
    """Generate text with Zipf-like word frequencies, using a fixed vocabulary per alphabet."""
    vocabulary = generate_words(3000, alphabet, alphabet)
    weights = [1 / rank for rank in range(3, len(vocabulary) + 3)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=count))


def make_documents_df(spark, texts, n_partitions=3):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
