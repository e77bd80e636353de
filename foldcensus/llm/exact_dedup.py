"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into a run. Each round merges groups of ``fan_in`` runs (``team``)
and splits the digest range into ``fan_in`` times as many buckets (``share``), so no merge is larger
than one partition's run. Digests are unique within a run, so even a heavily duplicated text adds
only a few entries to each merge.
"""

import hashlib
import zlib
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    first,
    lit,
    lower,
    positive,
    spark_partition_id,
    struct,
    translate,
    when,
)

from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.llm.batches import (
    Batches,
    make_arrow_udf,
    coalesce_batches,
    map_batches,
)
from foldcensus.llm.documents import materialize_keys, row_key, exclude_rows
from foldcensus.llm.ragged import binary_array, flatten_bytes, run_starts
from foldcensus.skew import join_aggregates

Keep = Literal["smallest", "largest"]

_ENTRY = np.dtype(
    [("digest", "S32"), ("witness", "i8"), ("rank", "i8"), ("group_size", "i8")]
)
_RUNS = "team LONG, share LONG, entries BINARY"
_RUN_BYTES = 32 << 20
_LAST_RANK = 2**63 - 1
_COLLISION = "Two different texts have the same SHA-256 digest."
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def group_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    ``keep`` selects which id to retain in each group, with null ids ranked last. Repeated rows each
    count towards the group size and get the same result. Empty input returns an empty result.

    Each merge checks that entries with the same digest have the same text length and CRC, and a
    final pass compares each duplicate with the retained text. A hash collision fails the job
    instead of silently dropping a document.
    """
    return _flag_duplicates(docs, keep, fan_in).select(
        "row.doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, keep: Keep = "smallest", fan_in: int = 4
) -> DataFrame:
    """Return the rows kept by :func:`group_duplicates`, with one arbitrary row per id and text."""
    flagged = _flag_duplicates(docs, keep, fan_in)
    duplicate_keys = (
        flagged.filter("kept AND group_size > 1")
        .groupBy("row")
        .count()
        .filter("count > 1")
    )
    duplicate_keys = materialize_keys(duplicate_keys.select("row"))
    unique_docs = exclude_rows(
        docs, flagged.filter("NOT kept").select("row").union(duplicate_keys)
    )
    keyed_docs = docs.select(row_key(docs).alias("row"), struct("*").alias("document"))
    return unique_docs.union(
        keyed_docs.join(duplicate_keys, "row")
        .dropDuplicates(["row"])
        .select("document.*")
    )


def _flag_duplicates(docs: DataFrame, keep: Keep, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    # The merge retains the smallest rank. Bitwise NOT reverses the id order and is its own inverse.
    rank_fn = {"smallest": positive, "largest": bitwise_not}[keep]
    fingerprint_udf = make_arrow_udf(
        _fingerprints, "STRUCT<digest: BINARY, witness: LONG>"
    )
    fingerprints = docs.select(
        row_key(docs).alias("row"),
        coalesce(rank_fn(col("doc_id").cast("long")), lit(_LAST_RANK)).alias("rank"),
        fingerprint_udf("text").alias("print"),
    )
    fingerprints = checkpoint_to_parquet(fingerprints.select("row", "rank", "print.*"))
    joined = join_aggregates(
        fingerprints.select("row", "digest"),
        _merge_tree(fingerprints.drop("row"), fan_in),
        "digest",
    )
    doc_id = col("row.doc_id")
    keep_id = when(col("rank") == _LAST_RANK, doc_id).otherwise(rank_fn(col("rank")))
    flagged = checkpoint_to_parquet(
        joined.withColumns({"keep_id": keep_id, "kept": doc_id.eqNullSafe(keep_id)})
    )
    duplicates = flagged.filter(col("group_size") > 1).select("row", "digest", "kept")
    _check_hash_collisions(docs, materialize_keys(duplicates.distinct()))
    return flagged


def _fingerprints(texts: pa.Array) -> pa.Array:
    lowercased = (
        pc.ascii_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    )
    digests = pa.array(
        [hashlib.sha256(text).digest() for text in lowercased], pa.binary()
    )
    checksums = pa.array(
        [len(text) << 32 | zlib.crc32(text) for text in lowercased], pa.int64()
    )
    return pa.StructArray.from_arrays([digests, checksums], ["digest", "witness"])


def _merge_tree(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate to one row per ``digest`` with its minimum ``rank`` and its ``group_size``."""
    n_runs = fingerprints.rdd.getNumPartitions()
    n_buckets = fan_in
    with_run_id = fingerprints.withColumn("run", spark_partition_id() % max(n_runs, 1))
    runs = map_batches(with_run_id, partial(_build_initial_runs, fan_in=fan_in), _RUNS)
    while n_buckets < n_runs:
        n_buckets *= fan_in
        runs = _merge_round(runs, fan_in, n_buckets)
    return runs.groupBy("share").applyInArrow(
        _merge_to_groups, "digest BINARY, rank LONG, group_size LONG"
    )


def _build_initial_runs(batches: Batches, fan_in: int) -> Batches:
    for batch in coalesce_batches(batches, _RUN_BYTES):
        entries = np.empty(len(batch), _ENTRY)
        entries["digest"] = flatten_bytes(batch["digest"])[0].view("S32")
        entries["witness"], entries["rank"] = batch["witness"], batch["rank"]
        entries["group_size"] = 1
        yield from _partition_run(
            _merge_runs(entries), batch["run"][0].as_py() // fan_in, fan_in
        ).to_batches()


def _merge_round(runs: DataFrame, fan_in: int, n_output_buckets: int) -> DataFrame:
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(_entries(received)),
            received["team"][0].as_py() // fan_in,
            n_output_buckets,
        )

    return runs.groupBy("team", "share").applyInArrow(merge_and_partition, _RUNS)


def _merge_to_groups(received: pa.Table) -> pa.Table:
    run = _merge_runs(_entries(received))
    digests = binary_array(run["digest"], 32 * np.arange(len(run) + 1))
    return pa.table(
        {"digest": digests, "rank": run["rank"], "group_size": run["group_size"]}
    )


def _entries(runs: pa.Table) -> np.ndarray:
    return flatten_bytes(runs["entries"])[0].view(_ENTRY)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs to one entry per digest. NumPy's stable sort exploits sorted runs."""
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    group_starts = run_starts(entries["digest"])
    if len(run_starts(entries["digest"], entries["witness"])) != len(group_starts):
        raise ValueError(_COLLISION)
    run = entries[group_starts]
    run["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    run["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return run


def _partition_run(run: np.ndarray, team: int, n_buckets: int) -> pa.Table:
    """Range-partition a sorted run by digest into ``n_buckets`` equal-width buckets."""
    bucket_ids = (
        run["digest"].astype("S4").view(">u4").astype(np.int64) * n_buckets >> 32
    )
    bucket_starts = run_starts(bucket_ids)
    chunks = binary_array(run, np.append(bucket_starts, len(run)) * _ENTRY.itemsize)
    return pa.table(
        {
            "team": [team] * len(bucket_starts),
            "share": bucket_ids[bucket_starts],
            "entries": chunks,
        }
    )


def _check_hash_collisions(docs: DataFrame, duplicates: DataFrame) -> None:
    def ascii_lower(col_name: str) -> Column:
        return translate(col_name, _CAPITALS, _CAPITALS.lower())

    texts = docs.select(
        row_key(docs).alias("row"), coalesce("text", lit("")).alias("text")
    )
    texts = checkpoint_to_parquet(
        texts.join(duplicates, "row").select("digest", "kept", "text")
    )
    retained_texts = (
        texts.filter("kept").groupBy("digest").agg(first("text").alias("kept_text"))
    )
    is_collision = (col("text") != col("kept_text")) & (
        ascii_lower("text") != ascii_lower("kept_text")
    )
    if join_aggregates(texts, retained_texts, "digest").filter(is_collision).count():
        raise ValueError(_COLLISION)
