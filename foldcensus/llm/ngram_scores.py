"""Stupid Backoff scoring (Brants et al., 2007), implemented as a join of n-grams with their counts.

The model stays fully distributed. For each n-gram length, documents are exploded into n-grams,
which are hash-partitioned. Each partition aggregates its slice of the count table and joins it back
to the n-grams. The counts are then shuffled back to their documents, where the scores are summed.

Documents are processed in *blocks* of a few megabytes. Each block pre-aggregates its n-grams, so
even the most frequent word is shuffled only once per block. All data that a block sends to one
partition is packed into a single row.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.llm import ragged
from foldcensus.llm.batches import Batches, coalesce_batches, map_batches
from foldcensus.llm.words import extend_hashes, tokenize_whitespace
from foldcensus.tasks import task_count

_BLOCK_SCHEMA = "doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, n_words LONG, vocabulary BINARY, words BINARY"
_COUNTS_SCHEMA = "block LONG, part LONG, small BINARY, large ARRAY<LONG>"
_NGRAMS_PER_PART = 1_000_000
# Number of hash bytes used as an n-gram's key within a partition. At this size, one n-gram in
# 300 million collides with another and shares its count.
_KEY_BYTES = 6


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for each input row.

    Counts come from all of ``training``. If it is omitted, they come from all *other* rows of
    ``docs`` (leave-one-out), so a document cannot inflate its own score. Texts are split on ASCII
    whitespace, with A to Z lowercased. A word's score is the count of the longest known n-gram
    ending with it, divided by the count of its context and multiplied by ``backoff`` for each
    context word dropped. An out-of-vocabulary word gets a pseudo-count of ``backoff``.

    Rows are scored regardless of their ids, so a repeated row counts like any other duplicate. A
    null or blank text has no words, a score of 0 and a null perplexity. Empty input gives an empty
    result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff above 0 and at most 1."
        )
    eval_blocks, n_eval_words = _save_blocks(docs, block_bytes)
    train_blocks, n_train_words = eval_blocks, n_eval_words
    if training is not None:
        texts = training.select(lit(None).alias("doc_id"), "text")
        train_blocks, n_train_words = _save_blocks(texts, block_bytes)
    n_parts = math.ceil(max(n_eval_words, n_train_words) / _NGRAMS_PER_PART)
    n_parts = max(n_parts, 2 * task_count(docs.sparkSession))

    def explode_blocks(blocks: DataFrame, n: int) -> DataFrame:
        explode = partial(_explode_ngrams, n=n, n_parts=n_parts)
        ngrams = map_batches(
            blocks.drop("doc_ids"), explode, f"{_COUNTS_SCHEMA}, keys BINARY"
        )
        source_flags = {
            "asks": lit(blocks is eval_blocks),
            "adds": lit(blocks is train_blocks),
        }
        return ngrams.withColumns(source_flags)

    def count_ngrams(n: int) -> DataFrame:
        ngrams = explode_blocks(eval_blocks, n)
        if train_blocks is not eval_blocks:
            ngrams = ngrams.union(explode_blocks(train_blocks, n))
        joined = ngrams.groupBy("part").applyInArrow(_count_and_join, _COUNTS_SCHEMA)
        return checkpoint_to_parquet(joined).withColumn("n", lit(n))

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _sum_scores(block, counts, order, backoff, n_train_words, leave_one_out)

    leave_one_out = training is None
    all_counts = reduce(DataFrame.union, map(count_ngrams, range(1, order + 1)))
    scores = (
        eval_blocks.groupBy("block")
        .cogroup(all_counts.groupBy("block"))
        .applyInArrow(score_block, "doc_id LONG, n_words LONG, log10_score DOUBLE")
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _save_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    def encode_blocks(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, block_bytes):
            words = tokenize_whitespace(batch["text"])
            encoded = pa.array(words.hashes).dictionary_encode()
            byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(words.offsets)],
                    "n_words": [len(words.hashes)],
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "words": [zstandard.compress(byte_planes.tobytes(), 1)],
                }
            )

    blocks = map_batches(
        docs.select(col("doc_id").cast("long"), "text"), encode_blocks, _BLOCK_SCHEMA
    )
    blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
    return checkpoint_with_metrics(blocks_with_ids, coalesce(F.sum("n_words"), lit(0)))


class _Block:
    """A decoded block of word hashes, with each word's document index and position within it."""

    def __init__(self, blocks: pa.RecordBatch | pa.Table, index: int):
        byte_planes = np.frombuffer(
            zstandard.decompress(blocks["words"][index].as_py()), np.uint8
        )
        vocabulary = np.frombuffer(blocks["vocabulary"][index].as_py(), np.uint64)
        self.words = vocabulary[byte_planes.reshape(4, -1).T.flatten().view(np.int32)]
        self.lengths = blocks["lengths"][index].values.to_numpy()
        self.places = ragged.concat_ranges(0, self.lengths)
        self.documents = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of every n-gram that does not cross a document boundary."""
        hashes = self.words
        for length in range(1, n):
            hashes = extend_hashes(hashes[:-1], self.words[length:])
        return hashes[self.places[n - 1 :] >= n - 1]


def _explode_ngrams(batches: Batches, n: int, n_parts: int) -> Batches:
    """Yield each block's distinct n-grams and counts, sorted by hash and split by partition."""
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            hashes = np.sort(_Block(batch, index).ngrams(n))
            starts = ragged.run_starts(hashes)
            counts = ragged.run_lengths(starts, len(hashes))
            hashes = hashes[starts]
            partition_ids = ((hashes >> 32) * np.uint64(n_parts) >> 32).view(np.int64)
            offsets = np.append(ragged.run_starts(partition_ids), len(partition_ids))
            keys = hashes.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets) - 1, block_id),
                    "part": partition_ids[offsets[:-1]],
                    **_pack_counts(counts, offsets),
                    "keys": ragged.binary_array(keys, offsets * _KEY_BYTES),
                }
            )


def _count_and_join(part: pa.Table) -> pa.Table:
    """Aggregate one partition's counts and join them to the ``asks`` rows, preserving key order."""
    data, byte_offsets = ragged.flatten_bytes(part["keys"])
    offsets = byte_offsets // _KEY_BYTES
    keys = ragged.keep_prefix_bytes(
        ragged.uint64_windows(data)[:-1:_KEY_BYTES], _KEY_BYTES
    )
    ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    train_counts = _unpack_counts(part) * np.repeat(
        part["adds"].to_numpy(), np.diff(offsets)
    )
    totals = np.bincount(ngram_ids, train_counts).astype(np.int64)
    joined = {
        "block": part["block"],
        "part": part["part"],
        **_pack_counts(totals[ngram_ids], offsets),
    }
    return pa.table(joined).filter(part["asks"])


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count in one byte; the sentinel 255 refers to the next value in ``large``."""
    overflow = np.flatnonzero(counts >= 255)
    return {
        "small": ragged.binary_array(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large": pa.ListArray.from_arrays(
            overflow.searchsorted(offsets).astype(np.int32), counts[overflow]
        ),
    }


def _unpack_counts(packed_counts: pa.Table) -> np.ndarray:
    counts = ragged.flatten_bytes(packed_counts["small"])[0].astype(np.int64)
    counts[counts == 255] = packed_counts["large"].combine_chunks().flatten().to_numpy()
    return counts


def _sum_scores(
    block_row: pa.Table,
    packed_counts: pa.Table,
    order: int,
    backoff: float,
    n_train_words: int,
    leave_one_out: bool,
) -> pa.Table:
    block = _Block(block_row, 0)
    packed_counts = packed_counts.sort_by("part")

    def get_counts(n: int) -> np.ndarray:
        totals = _unpack_counts(
            packed_counts.filter(packed_counts["n"].to_numpy() == n)
        )
        return _counts_by_word(block, n, totals, leave_one_out)

    counts = get_counts(1)
    corpus_size = np.maximum(n_train_words - leave_one_out * block.lengths, 1)
    scores = np.maximum(counts, backoff) / corpus_size[block.documents]
    for n in range(2, order + 1):
        context_counts, counts = counts, get_counts(n)
        scores[block.places >= n - 1] *= backoff
        known = np.flatnonzero(counts)
        scores[known] = counts[known] / context_counts[known - 1]
    doc_scores = np.bincount(
        block.documents, np.log10(scores), len(block.lengths)
    ).astype(float)
    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "n_words": block.lengths,
            "log10_score": doc_scores,
        }
    )


def _counts_by_word(
    block: _Block, n: int, totals: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Map the counts of the block's distinct n-grams to the word positions where they end."""
    hashes = block.ngrams(n)
    hash_order = np.argsort(hashes)
    occurrences = ragged.run_lengths(ragged.run_starts(hashes[hash_order]), len(hashes))
    ngram_ids = np.repeat(np.arange(len(totals)), occurrences)
    ends = (
        np.sort(ngram_ids << 32 | np.flatnonzero(block.places >= n - 1)[hash_order])
        & 0xFFFFFFFF
    )
    ngram_counts = totals[ngram_ids]
    if leave_one_out:
        in_doc_counts = ragged.run_lengths(
            ragged.run_starts(ngram_ids, block.documents[ends]), len(ends)
        )
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(block.words), np.int64)
    counts[ends] = ngram_counts
    return counts
