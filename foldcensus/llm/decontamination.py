"""Detect verbatim and paraphrased benchmark contamination in documents.

Each sliding window of each document is embedded in a latent semantic space and compared with the
benchmark passages by cosine similarity. Candidates are then verified lexically, using the weighted
longest common subsequence (LCS) with the item and the presence of the item's answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.llm import latent_space, ragged
from foldcensus.llm.batches import Batches, make_arrow_udf, map_batches
from foldcensus.llm.documents import row_key, exclude_rows
from foldcensus.llm.latent_space import LatentSpace, words_to_terms
from foldcensus.llm.words import Words, tokenize_alphanumeric
from foldcensus.tasks import broadcast

# Lengths in words. A window spans two strides, so most of any passage falls within one window.
_PASSAGE_STRIDE = 16
_PASSAGE_WORDS = 24
_SECTION_WORDS = 200
_CLOSING_WORDS = 5
_TILE_SIZE = 512
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answered": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and candidate search settings.

    The *overlap* between an item and a text span 1.5 times its length is their IDF-weighted LCS
    score divided by the item's total weight. A leak must reach ``min_overlap``, or
    ``min_answered_overlap`` if the answer appears in or just after the span. Items shorter than
    ``min_words`` words are indistinguishable from ordinary text and are never reported.

    A window is a candidate if its cosine similarity to a passage is at least ``min_cosine`` and its
    projection covers at least ``min_cover`` of that passage's vector. The latent space has ``rank``
    dimensions and is fitted on all benchmark and document passages. The benchmark is broadcast in
    blocks of about ``block_bytes``, each requiring one scan of the corpus.
    """

    min_overlap: float = 0.6
    min_answered_overlap: float = 0.45
    min_words: int = 8
    min_cosine: float = 0.45
    min_cover: float = 0.4
    rank: int = 128
    block_bytes: int = 4 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``cosine``, ``overlap`` and ``answered`` for each leak.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. An item without an answer is
    treated as a completion task, with its last five words as the answer. Items over 200 words are
    split into sections and reported if any section matches. Case and punctuation are ignored.

    Every row is searched regardless of its id, and duplicate rows are reported separately. Null and
    empty texts on either side never match. Items that share an id are reported once per row, using
    their best match. The result is empty if either table is empty.
    """
    return _search_leaks(docs, benchmark, search).select(
        "row.doc_id", *_LEAK_TYPE.names
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the best :func:`find_leaks` match for each row.

    Ties on overlap are broken by the smallest ``item_id``. Match columns are null for clean rows.
    """
    best_match = min_by(
        struct(*_LEAK_TYPE.names), struct(-col("overlap"), "item_id")
    ).alias("best")
    leaks = checkpoint_to_parquet(
        _search_leaks(docs, benchmark, search).groupBy("row").agg(best_match)
    )
    joined = docs.select(row_key(docs).alias("row")).join(leaks, "row", "left")
    return joined.select(
        "row.doc_id", isnotnull("best").alias("contaminated"), "best.*"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a benchmark item."""
    return exclude_rows(docs, _search_leaks(docs, benchmark, search))


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    space = _fit_latent_space(docs, items, search)
    n_bytes = items.select(
        F.sum(octet_length(concat_ws(" ", "text", "answer")))
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / search.block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(pmod(xxhash64("item_id"), lit(n_blocks)) == block_id)
        index = broadcast(
            docs.sparkSession, _BenchmarkIndex(block_items.toArrow(), space, search)
        )

        def detect_leaks(texts: pa.Array) -> pa.Array:
            return pa.array(
                index.value.leaks(tokenize_alphanumeric(texts)), pa.list_(_LEAK_TYPE)
            )

        leaks_udf = make_arrow_udf(
            detect_leaks,
            "ARRAY<STRUCT<item_id LONG, cosine DOUBLE, overlap DOUBLE, answered BOOLEAN>>",
        )
        doc_leaks = docs.select(
            row_key(docs).alias("row"), leaks_udf("text").alias("leaks")
        )
        return doc_leaks.select("row", inline("leaks"))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _fit_latent_space(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> LatentSpace:
    """Fit the latent space on the benchmark, with the down-weighted corpus adding co-occurrences."""
    idf, n_docs = latent_space.inverse_document_frequencies(docs)
    passages, n_passages = checkpoint_with_metrics(_split_passages(items), count("*"))
    corpus_weight = math.sqrt(n_passages / max(n_docs, n_passages, 1)) / 2
    corpus_passages = latent_space.text_passages(docs, _PASSAGE_WORDS, corpus_weight)
    benchmark_passages = passages.withColumn("weight", lit(1.0))
    return latent_space.fit(
        benchmark_passages, idf, search.rank, background=corpus_passages
    )


def _split_passages(items: DataFrame) -> DataFrame:
    def extract_passage_terms(batches: Batches) -> Batches:
        for batch in batches:
            words = tokenize_alphanumeric(batch["text"])
            passages = []
            for text_idx in range(len(batch)):
                passages += _split_evenly(
                    words_to_terms(words.of(text_idx)), _PASSAGE_WORDS
                )
            yield pa.record_batch(
                {"terms": pa.array(map(np.unique, passages), pa.list_(pa.int64()))}
            )

    return map_batches(items.select("text"), extract_passage_terms, "terms ARRAY<LONG>")


def _split_evenly(words: np.ndarray, max_length: int) -> list[np.ndarray]:
    return (
        np.array_split(words, math.ceil(len(words) / max_length)) if len(words) else []
    )


class _Section(NamedTuple):
    """A benchmark item, or one section of a long item. Word weights sum to 1."""

    item_id: int | None
    words: np.ndarray
    weights: np.ndarray
    answer: np.ndarray

    def overlaps(self, spans: np.ndarray) -> np.ndarray:
        """Return the weighted LCS score against each row of the word matrix ``spans``."""
        scores = np.zeros((len(spans), spans.shape[1] + 1))
        for word, weight in zip(self.words, self.weights):
            extended = np.maximum(
                scores[:, 1:], scores[:, :-1] + weight * (spans == word)
            )
            np.maximum.accumulate(extended, axis=1, out=scores[:, 1:])
        return scores[:, -1].round(9)


class _BenchmarkIndex:
    """Search index for one benchmark block, storing each passage's unit vector and norm."""

    def __init__(self, items: pa.Table, space: LatentSpace, search: LeakSearchConfig):
        self._space, self._search = space, search
        self._sections = list(self._cut(items))
        passages = [
            _split_evenly(section.words, _PASSAGE_WORDS) for section in self._sections
        ]
        self._owners = np.repeat(np.arange(len(passages)), list(map(len, passages)))
        embedding_ids = np.zeros((len(self._owners), _PASSAGE_WORDS), np.int32)
        for row, passage in zip(
            embedding_ids, (passage for group in passages for passage in group)
        ):
            row[: len(passage)] = space.rows[words_to_terms(passage)]
        self._vectors, self._lengths = _normalise_vectors(space.embed(embedding_ids))

    def _cut(self, items: pa.Table) -> Iterator[_Section]:
        texts = tokenize_alphanumeric(items["text"])
        answers = tokenize_alphanumeric(items["answer"])
        for i, item_id in enumerate(items["item_id"].to_pylist()):
            for words in _split_evenly(texts.of(i), _SECTION_WORDS):
                if len(words) >= self._search.min_words:
                    weights = self._space.idf[words_to_terms(words)].astype(float)
                    answer = (
                        answers.of(i) if len(answers.of(i)) else words[-_CLOSING_WORDS:]
                    )
                    yield _Section(item_id, words, weights / weights.sum(), answer)

    def leaks(self, words: Words) -> list[list[tuple]]:
        """Return a list of (item_id, cosine, overlap, answered) leaks for each text."""
        windows = defaultdict(dict)
        for text_idx, section, start, cosine in self._candidates(words):
            cosine_by_start = windows[text_idx, section]
            cosine_by_start[start] = max(cosine, cosine_by_start.get(start, 0))
        best_matches = [{} for _ in words.offsets[1:]]
        for (text_idx, section), cosines in windows.items():
            section = self._sections[section]
            for overlap, answered, start in self._matches(
                words.of(text_idx), section, list(cosines)
            ):
                match = overlap, answered, round(cosines[start], 4)
                best_matches[text_idx][section.item_id] = max(
                    match, best_matches[text_idx].get(section.item_id, match)
                )
        return [
            [
                (item_id, cosine, overlap, answered)
                for item_id, (overlap, answered, cosine) in matches.items()
            ]
            for matches in best_matches
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, section index, start offset, cosine) for each candidate window."""
        lengths = np.diff(words.offsets)
        # Pad each text to a whole number of strides and append an empty stride as a separator.
        stride_offsets = ragged.lengths_to_offsets(-(-lengths // _PASSAGE_STRIDE) + 1)
        embedding_ids = np.zeros((stride_offsets[-1], _PASSAGE_STRIDE), np.int32)
        positions = ragged.concat_ranges(stride_offsets[:-1] * _PASSAGE_STRIDE, lengths)
        embedding_ids.put(positions, self._space.rows[words_to_terms(words.hashes)])
        for window_offset in range(0, len(embedding_ids) - 1, _TILE_SIZE):
            stride_vectors = self._space.embed(
                embedding_ids[window_offset : window_offset + _TILE_SIZE + 1]
            )
            vectors, norms = _normalise_vectors(
                stride_vectors[:-1] + stride_vectors[1:]
            )
            for passage_offset in range(0, len(self._vectors), _TILE_SIZE):
                cosines = (
                    vectors
                    @ self._vectors[passage_offset : passage_offset + _TILE_SIZE].T
                )
                similar_idx = np.flatnonzero(cosines >= self._search.min_cosine)
                window_idx, passage_idx = np.divmod(similar_idx, cosines.shape[1])
                cosines = cosines.take(similar_idx)
                passage_idx = passage_idx + passage_offset
                is_covered = (
                    cosines * norms[window_idx]
                    >= self._search.min_cover * self._lengths[passage_idx]
                )
                window_idx = window_idx[is_covered] + window_offset
                # A window that starts in a separator stride belongs to the next text.
                text_idx = np.searchsorted(stride_offsets, window_idx + 1, "right") - 1
                starts = (window_idx - stride_offsets[text_idx]) * _PASSAGE_STRIDE
                columns = (
                    text_idx,
                    self._owners[passage_idx[is_covered]],
                    starts,
                    cosines[is_covered],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _matches(
        self, text: np.ndarray, section: _Section, window_starts: list[int]
    ) -> Iterator[tuple]:
        """Yield (overlap, answered, window start) for each matching span that touches a window."""
        search, n_words = self._search, len(section.words)
        width = n_words * 3 // 2
        step = max(n_words // 8, 1)
        threshold = min(search.min_overlap, search.min_answered_overlap)
        scan_end = 0
        for window_start in sorted(window_starts):
            scan_start = max(window_start - width, scan_end)
            scan_end = min(window_start + 2 * _PASSAGE_STRIDE, len(text))
            nearby_words = set(text[scan_start : scan_end + width].tolist())
            # Prune on bag-of-words overlap, a much cheaper upper bound on the LCS score.
            if (
                section.weights
                @ [word in nearby_words for word in section.words.tolist()]
                < threshold - 1e-9
            ):
                continue
            starts = np.arange(-(-scan_start // step) * step, scan_end, step)
            positions = starts[:, None] + np.arange(width)
            overlaps = section.overlaps(
                text.take(positions, mode="clip") * (positions < len(text))
            )
            for start, overlap in zip(
                starts[overlaps >= threshold], overlaps[overlaps >= threshold]
            ):
                extended_span = text[
                    start : start + width + _PASSAGE_STRIDE + len(section.answer)
                ]
                answered = section.answer.tobytes() in extended_span.tobytes()
                if answered or overlap >= search.min_overlap:
                    yield float(overlap), answered, window_start


def _normalise_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-20))[:, None], norms
