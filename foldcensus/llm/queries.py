"""Predefined queries over a directory with the ``documents``, ``benchmark`` and ``pages`` tables.

Each query takes ``(spark, data_dir)`` and returns a result for every row of its input table. Long
outputs are reported as digests; the underlying operators return them in full. A ``<NAME>_SQL``
constant is an independent reference implementation of the query in DuckDB SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from foldcensus.checkpoints import work_folder
from foldcensus.llm import byte_bpe, language_id, sharding, warc
from foldcensus.llm.decontamination import flag_leaks
from foldcensus.llm.documents import read_corpus
from foldcensus.llm.exact_dedup import group_duplicates
from foldcensus.llm.near_dedup import group_near_duplicates
from foldcensus.llm.ngram_scores import score_documents
from foldcensus.llm.repeated_spans import remove_repeats
from foldcensus.llm.surrogates import replace_entities

SECRET_SETTING = "spark.foldcensus.surrogates.secret"


def load_default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Load the public 50k byte-level BPE vocabulary from ``folder`` (default ``TOKENIZER_DIR``)."""
    return byte_bpe.read_ranks(
        f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogate values.

    Set ``spark.foldcensus.surrogates.secret`` before releasing the result. The default is public.
    """
    secret = spark.conf.get(SECRET_SETTING, "for trials only").encode()
    return replace_entities(
        read_corpus(spark, data_dir).select("doc_id", "text"), secret
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard after adding a 41st."""
    tree = sharding.Tree.regular(regions=2, racks=4, shards=5)
    expanded_tree = tree.with_shard(("region-2", "rack-0"), 40)
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = sharding.assign_shards(doc_metadata, tree)
    return assignments.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), expanded_tree)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or paraphrased."""
    return flag_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    token_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode_and_decode(
        read_corpus(spark, data_dir), load_default_ranks()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every 100-byte span that occurred earlier."""

    def add_span_length(total: Column, span: Column) -> Column:
        return total + span["end"] - span["start"]

    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        aggregate("removed", lit(0).cast("long"), add_span_length).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents."""
    return score_documents(read_corpus(spark, data_dir))


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TRIGRAM_SCORES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS n3
    FROM grams
), scores AS (
    SELECT doc_id, log10(CASE
        WHEN n3 > 0 THEN n3 / lag(n2) OVER text
        WHEN n2 > 0 THEN pow(0.4, least(place, 3) - 2) * n2 / lag(n1) OVER text
        ELSE pow(0.4, least(place, 3) - 1) * greatest(n1, 0.4) / greatest(n0, 1) END) AS score
    FROM counts WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score,
    pow(10, -avg(score)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id) GROUP BY doc_id
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and holding out the rest for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", coalesce(held_out, lit(False))
    )
    dictionaries = language_id.learn_dictionaries(docs.filter(~col("held_out")))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "held_out", "text"), dictionaries
    )
    return predictions.drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, marking the smallest id in each group as kept."""
    return group_near_duplicates(read_corpus(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, marking the largest id in each group as kept."""
    return group_duplicates(read_corpus(spark, data_dir), keep="largest")


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return an index of the pages."""
    archive_dir = work_folder(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir))
