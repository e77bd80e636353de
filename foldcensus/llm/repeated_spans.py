"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

The corpus suffix array is built in buckets. A substring's bucket key is its *anchor* (minimizer),
the minimum rolling hash inside it, so equal substrings share a bucket. Consecutive substrings
usually have the same anchor and are shuffled together as one *excerpt*. Buckets with a single
occurrence cannot contain duplicates and are skipped. The rest hold highly repetitive text, which is
suffix-sorted with prefix-free parsing to make equal substrings adjacent. Hashes are only used for
partitioning; duplicates are confirmed by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, collect_set, lit, struct

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.llm import ragged
from foldcensus.llm.batches import (
    Batches,
    make_arrow_udf,
    coalesce_batches,
    map_batches,
    rebatch_by_key,
)
from foldcensus.llm.suffix_order import equals_previous, rolling_hashes, suffix_order
from foldcensus.llm.words import extend_hashes
from foldcensus.tasks import task_count

# Documents are keyed by id plus a hash of the text, since ids may be duplicated. A *run* is
# ``n_starts`` consecutive substrings of one document.
_DOCUMENT_KEYS = ["doc", "variant"]
_RUN_SCHEMA = "doc LONG, variant INT, start LONG, n_starts LONG"
_SLAB_BYTES = 1 << 15
_MAX_RUN_LENGTH = 1024
_BUFFER_BYTES = 16 << 20


def remove_repeats(
    docs: DataFrame, length: int = 100, max_bucket_runs: int = 100_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte is removed if it lies in a ``length``-byte UTF-8 substring that also starts earlier, in a
    document with a smaller id or in the same document. Substrings may overlap, never cross document
    boundaries, and are matched against the original input. Spans are maximal and sorted, with an
    exclusive ``end``. ``kept`` is binary because a span boundary can split a multi-byte character.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, and each gets its result.
    Empty input produces empty output.

    A bucket with more than ``max_bucket_runs`` excerpts, or more than the per-task average, is
    split by a hash of each full substring. This affects partitioning but not the result.
    """
    if length < 1:
        raise ValueError("A repeated string has at least one byte.")
    keyed_docs = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        F.hash("text").alias("variant"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    texts = keyed_docs.drop("doc_id")
    excerpts = map_batches(
        texts.join(_find_shared_runs(texts, length, max_bucket_runs), _DOCUMENT_KEYS),
        partial(_extract_excerpts, length=length),
        f"{_RUN_SCHEMA}, bucket LONG, excerpt BINARY",
    )
    buckets = excerpts.repartition("bucket").sortWithinPartitions("bucket")
    repeats = map_batches(buckets, partial(_find_repeats, length=length), _RUN_SCHEMA)
    repeats = repeats.groupBy(_DOCUMENT_KEYS).agg(
        collect_list(struct("start", "n_starts")).alias("runs")
    )

    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _cut(texts, runs, length)

    remove_spans_udf = make_arrow_udf(
        remove_spans, "removed ARRAY<STRUCT<start LONG, end LONG>>, kept BINARY"
    )
    return (
        keyed_docs.join(checkpoint_to_parquet(repeats), _DOCUMENT_KEYS, "left")
        .withColumn("outcome", remove_spans_udf("text", "runs"))
        .select("doc_id", F.length("text").cast("long").alias("n_bytes"), "outcome.*")
    )


def _find_shared_runs(texts: DataFrame, length: int, max_bucket_runs: int) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs more than once in the corpus."""
    split_runs = partial(_split_runs_by_anchor, length=length)
    runs = map_batches(texts, split_runs, f"{_RUN_SCHEMA}, anchor LONG, n LONG")
    counts = (
        runs.groupBy("anchor").agg(F.sum("n").alias("total")).filter(col("total") > 1)
    )
    counts, n_shared = checkpoint_with_metrics(counts, F.sum("total"))
    runs_per_task = max(
        (n_shared or 0) // task_count(texts.sparkSession), _MAX_RUN_LENGTH
    )
    is_hot = (col("total") > min(max_bucket_runs, runs_per_task)).alias("is_hot")
    runs_by_doc = runs.drop("n").join(counts, "anchor").groupBy(_DOCUMENT_KEYS)
    return checkpoint_to_parquet(
        runs_by_doc.agg(
            collect_set(struct("start", "n_starts", "anchor", is_hot)).alias("runs")
        )
    )


def _split_runs_by_anchor(batches: Batches, length: int) -> Batches:
    """Group substrings into runs by anchor. ``n`` is the anchor's count in the run, capped at 2."""
    for batch in batches:
        data, offsets = ragged.flatten_bytes(batch["text"])
        n_substrings = len(data) - length + 1
        if n_substrings <= 0:
            continue
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.maximum(offsets - length + 1, 0)] = True
        slabs = [
            _slab_runs(data, is_boundary, offset, length)
            for offset in range(0, n_substrings, _SLAB_BYTES)
        ]
        starts, anchors, counts = map(np.concatenate, zip(*slabs))
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        runs = _runs(
            batch,
            row_indices,
            starts - offsets[row_indices],
            ragged.run_lengths(starts, n_substrings),
        )
        runs = runs.append_column("anchor", pa.array(anchors.view(np.int64)))
        runs = runs.append_column("n", pa.array(np.minimum(counts, 2)))
        yield runs.filter(starts + length <= offsets[row_indices + 1])


def _slab_runs(
    data: np.ndarray, is_boundary: np.ndarray, offset: int, length: int
) -> tuple:
    """Return the start offsets, anchors and anchor counts of the runs starting in one slab."""
    width = 1 << (max(length // 3, 1).bit_length() - 1)
    hashes = rolling_hashes(data[offset : offset + _SLAB_BYTES + length - 1], width)
    # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
    minima = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, length - width + 1 - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    is_boundary = is_boundary[offset : offset + len(minima)]
    starts = np.flatnonzero(is_boundary | np.append(True, minima[1:] != minima[:-1]))
    anchors = hashes[minima[starts] & 0xFFFFFFFF]
    # Merge adjacent equal anchors: in periodic text the minimum keeps moving but has the same value.
    first_indices = ragged.run_starts(
        anchors, np.cumsum(is_boundary[starts]), starts // _MAX_RUN_LENGTH
    )
    return (
        offset + starts[first_indices],
        anchors[first_indices],
        ragged.run_lengths(first_indices, len(starts)),
    )


def _runs(
    source: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    n_starts: np.ndarray,
) -> pa.RecordBatch:
    key_columns = source.select(_DOCUMENT_KEYS).take(row_indices).columns
    return pa.record_batch(
        [*key_columns, starts, n_starts], [*_DOCUMENT_KEYS, "start", "n_starts"]
    )


def _extract_excerpts(batches: Batches, length: int) -> Batches:
    """Extract the bytes of each shared run. Duplicates found within the task get a null excerpt."""
    excerpt_batches = (
        excerpts for batch in batches for excerpts in _slice_excerpts(batch, length)
    )
    for excerpts in coalesce_batches(excerpt_batches, _BUFFER_BYTES):
        unique_excerpts, duplicates = _split_duplicates(excerpts)
        yield unique_excerpts
        position_hashes = extend_hashes(
            *(duplicates[name].to_numpy().view(np.uint64) for name in ("doc", "start"))
        )
        duplicates = duplicates.append_column(
            "bucket", pa.array(position_hashes.view(np.int64))
        )
        yield duplicates.append_column(
            "excerpt", pa.nulls(len(duplicates), pa.binary())
        )


def _slice_excerpts(batch: pa.RecordBatch, length: int) -> Batches:
    data, offsets = ragged.flatten_bytes(batch["text"])
    runs = batch["runs"].flatten()
    starts, n_starts, anchors, is_hot = (
        field.to_numpy(False) for field in runs.flatten()
    )
    row_indices = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
    n_excerpts = np.where(is_hot, n_starts, 1)
    all_starts = ragged.concat_ranges(starts, n_excerpts)
    all_run_ids = np.repeat(np.arange(len(runs)), n_excerpts)
    n_starts = n_starts // n_excerpts
    for i in range(0, len(all_run_ids), 2048):
        starts = all_starts[i : i + 2048]
        run_ids = all_run_ids[i : i + 2048]
        sizes = n_starts[run_ids] + length - 1
        text = data[ragged.concat_ranges(offsets[row_indices[run_ids]] + starts, sizes)]
        excerpt_offsets = ragged.lengths_to_offsets(sizes)
        buckets = anchors[run_ids]
        if is_hot[run_ids].any():
            substring_hashes = rolling_hashes(text, length)[excerpt_offsets[:-1]].view(
                np.int64
            )
            buckets = np.where(is_hot[run_ids], substring_hashes, buckets)
        excerpts = _runs(batch, row_indices[run_ids], starts, n_starts[run_ids])
        excerpts = excerpts.append_column("bucket", pa.array(buckets))
        yield excerpts.append_column(
            "excerpt", ragged.binary_array(text, excerpt_offsets)
        )


def _find_repeats(batches: Batches, length: int) -> Batches:
    """Yield runs of substrings that also occur earlier. Excerpts must be sorted by bucket."""
    for batch in rebatch_by_key(batches, "bucket"):
        yield batch.filter(batch["excerpt"].is_null()).drop_columns(
            ["bucket", "excerpt"]
        )
        excerpts, duplicates = _split_duplicates(batch.drop_null())
        yield duplicates
        if not len(excerpts):
            continue
        text, offsets = ragged.flatten_bytes(excerpts["excerpt"])
        n_starts = excerpts["n_starts"].to_numpy()
        starts = ragged.concat_ranges(offsets[:-1], n_starts)
        positions, doc_rows = _corpus_positions(excerpts)
        order = suffix_order(text, starts, length)
        positions = ragged.concat_ranges(positions, n_starts)[order]
        group_starts = np.flatnonzero(~equals_previous(text, starts[order], length))
        duplicate_positions = positions[_is_later_occurrence(positions, group_starts)]
        yield _intervals_to_runs(
            excerpts, doc_rows, duplicate_positions, duplicate_positions + 1
        )


def _split_duplicates(
    excerpts: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first occurrence of each distinct excerpt, and the runs of its duplicates."""
    positions, doc_rows = _corpus_positions(excerpts)
    codes = excerpts["excerpt"].dictionary_encode().indices.to_numpy()
    order = np.lexsort([positions, codes])
    group_starts = ragged.run_starts(codes[order])
    duplicate_rows = order[_is_later_occurrence(positions[order], group_starts)]
    ends = positions[duplicate_rows] + excerpts["n_starts"].to_numpy()[duplicate_rows]
    return excerpts.take(order[group_starts]), _intervals_to_runs(
        excerpts, doc_rows, positions[duplicate_rows], ends
    )


def _corpus_positions(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's packed (document rank, start), and one row index per document by rank."""
    doc = runs["doc"].to_numpy()
    variant = runs["variant"].to_numpy()
    order = np.lexsort([variant, doc])
    group_starts = ragged.run_starts(doc[order], variant[order])
    ranks = np.empty(len(runs), np.int64)
    ranks[order] = np.repeat(
        np.arange(len(group_starts)), ragged.run_lengths(group_starts, len(runs))
    )
    return ranks << 32 | runs["start"].to_numpy(), order[group_starts]


def _is_later_occurrence(positions: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    earliest = np.minimum.reduceat(positions, group_starts)
    return positions > np.repeat(
        earliest, ragged.run_lengths(group_starts, len(positions))
    )


def _intervals_to_runs(
    source: pa.RecordBatch,
    doc_rows: np.ndarray,
    positions: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    positions, ends = _merge_intervals(positions, ends)
    return _runs(
        source, doc_rows[positions >> 32], positions & 0xFFFFFFFF, ends - positions
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _cut(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    data, offsets = ragged.flatten_bytes(texts)
    starts, n_starts = (field.to_numpy() for field in runs.flatten().flatten())
    positions = (
        np.repeat(np.arange(len(texts)), runs.value_lengths().fill_null(0)) << 32
        | starts
    )
    positions, ends = _merge_intervals(positions, positions + n_starts + length - 1)
    row_indices = positions >> 32
    starts = positions & 0xFFFFFFFF
    sizes = ends - positions
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
    removed = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    kept = np.delete(data, ragged.concat_ranges(offsets[row_indices] + starts, sizes))
    kept = ragged.binary_array(
        kept, offsets - ragged.lengths_to_offsets(sizes)[span_offsets]
    )
    return pa.StructArray.from_arrays([removed, kept], ["removed", "kept"])
