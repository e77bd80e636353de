"""Latent semantic analysis (LSA) of short passages, using a randomised SVD of their TF-IDF vectors.

Words are hashed to a fixed number of *terms* (feature hashing), which bounds the size of everything
collected to the driver or broadcast, regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from foldcensus.llm import ragged
from foldcensus.llm.batches import Batches, map_batches
from foldcensus.llm.words import tokenize_alphanumeric

_TERM_BITS = 18
N_TERMS = 1 << _TERM_BITS
_OVERSAMPLING = 8
_SHARED_COLUMNS = 2048
_PASSAGES_AT_ONCE = 2048
_STRIPE = 8192
_TEAM = 1024


def words_to_terms(words: np.ndarray) -> np.ndarray:
    return (words >> (64 - _TERM_BITS)).view(np.int64)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``vectors[rows[term]]`` is a term's embedding; row 0 is all zeros."""

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray

    def embed(self, indices: np.ndarray) -> np.ndarray:
        """Sum the term vectors selected by each row of ``indices``, ignoring duplicates."""
        indices = np.sort(indices, axis=1)
        indices[:, 1:] *= indices[:, 1:] != indices[:, :-1]
        embeddings = self.vectors.take(indices[:, 0], axis=0)
        for column in indices.T[1:]:
            embeddings += self.vectors.take(column, axis=0)
        return embeddings


def inverse_document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of every term and the total document count."""

    def count_doc_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(N_TERMS + 1, np.int64)
        for batch in batches:
            words = tokenize_alphanumeric(batch["text"])
            doc_keys = np.repeat(
                np.arange(len(batch)) << _TERM_BITS, np.diff(words.offsets)
            )
            doc_terms = np.sort(doc_keys | words_to_terms(words.hashes))
            terms = doc_terms[ragged.run_starts(doc_terms)] & (N_TERMS - 1)
            counts[:-1] += np.bincount(terms, minlength=N_TERMS)
            counts[-1] += len(batch)
        return counts

    counts = _sum_over_partitions(
        docs.select("text"), count_doc_frequencies, np.zeros(N_TERMS + 1, np.int64)
    )
    return np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32), int(
        counts[-1]
    )


class Passages(NamedTuple):
    """A DataFrame and a function mapping each batch to flat passage terms, lengths and weights."""

    table: DataFrame
    cut: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
    counts_repeats: bool


def text_passages(docs: DataFrame, max_words: int, weight: float) -> Passages:
    """Split texts evenly into passages of at most ``max_words`` words, with binary term frequency.

    Together, a text's passages count as one passage of the given ``weight``, regardless of its
    length. Passages are recomputed on each pass because they need far more storage than the texts.
    """

    def split_passages(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = tokenize_alphanumeric(batch["text"])
        n_words = np.diff(words.offsets)
        n_passages = -(-n_words // max_words)
        doc_indices = np.repeat(np.arange(len(batch)), n_passages)
        lengths, remainders = np.divmod(n_words[doc_indices], n_passages[doc_indices])
        lengths += ragged.concat_ranges(0, n_passages) < remainders
        return (
            words_to_terms(words.hashes),
            lengths,
            weight / np.sqrt(n_passages[doc_indices]),
        )

    return Passages(docs.select("text"), split_passages, counts_repeats=False)


def fit(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    background: Passages | None = None,
) -> LatentSpace:
    """Compute the top right singular vectors of passages given as ``terms`` and a row ``weight``.

    ``background`` passages are appended as extra matrix rows. Each term in ``passages`` gets its
    own column, while background-only terms are hashed to a fixed number of shared columns.

    Uses the randomised range finder of Halko, Martinsson and Tropp (2011). The passage matrix A
    stays distributed. Each pass aggregates one product: A^T A X, or X^T A^T A X on the final pass.
    """
    terms = np.sort(
        passages.select(explode("terms")).distinct().toArrow()[0].to_numpy()
    )
    sources = [Passages(passages, _unpack_passages, counts_repeats=True)]
    term_index = np.zeros(N_TERMS, np.int32)
    if background is not None:
        sources.append(background)
        term_index[:] = 1 + len(terms) + np.arange(N_TERMS) % _SHARED_COLUMNS
    term_index[terms] = 1 + np.arange(len(terms))
    column_idf = _column_idf(idf, term_index)

    def aggregate_product(
        product_fn: Callable, basis: np.ndarray, n_rows: int
    ) -> np.ndarray:
        broadcast = passages.sparkSession.sparkContext.broadcast(
            (term_index, column_idf, basis)
        )
        sums = sum(
            _sum_products(source, product_fn, broadcast, (n_rows, basis.shape[1]))
            for source in sources
        )
        broadcast.destroy()
        return sums

    shape = len(column_idf), rank + _OVERSAMPLING
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(aggregate_product(_gram_product, basis, len(basis))).Q
    eigenvalues, eigenvectors = np.linalg.eigh(
        aggregate_product(_projected_gram, basis, basis.shape[1])
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    vectors = basis @ eigenvectors[:, top_indices] * column_idf[:, None]
    vectors[0] = 0
    return LatentSpace(idf, term_index, vectors)


def _unpack_passages(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = batch["terms"].flatten(), batch["terms"].value_lengths(), batch["weight"]
    return tuple(column.to_numpy() for column in columns)


def _column_idf(idf: np.ndarray, term_index: np.ndarray) -> np.ndarray:
    """Return the mean IDF of each column's terms, weighted by smoothed document frequency."""
    doc_freqs = np.exp(-idf.astype(float))
    sums = np.bincount(term_index, doc_freqs * idf)
    totals = np.bincount(term_index, doc_freqs)
    return np.divide(sums, totals, out=sums, where=totals > 0).astype(np.float32)


class _Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row index (``lines``)."""

    lines: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self) -> "_Sparse":
        order = np.sort(self.columns << 32 | np.arange(len(self.columns))) & 0xFFFFFFFF
        return _Sparse(self.columns[order], self.lines[order], self.values[order])

    def add_product(self, dense: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Add ``self @ dense`` to ``sums`` in place, batching rows by their number of nonzeros."""
        starts = ragged.run_starts(self.lines)
        lengths = ragged.run_lengths(starts, len(self.lines))
        for length in np.flatnonzero(np.bincount(lengths)):
            row_starts = starts[lengths == length]
            indices = row_starts[:, None] + np.arange(length)
            products = self.values[indices][:, None] @ dense.take(
                self.columns[indices], axis=0
            )
            sums[self.lines[row_starts]] += products[:, 0]
        return sums

    def times(self, dense: np.ndarray) -> np.ndarray:
        shape = self.lines.max(initial=0) + 1, dense.shape[1]
        return self.add_product(dense, np.zeros(shape, dense.dtype))


def _gram_product(tile: _Sparse, basis: np.ndarray, sums: np.ndarray) -> None:
    tile.transposed().add_product(tile.times(basis), sums)


def _projected_gram(tile: _Sparse, basis: np.ndarray, sums: np.ndarray) -> None:
    projected = tile.times(basis)
    sums += projected.T @ projected


def _iter_tfidf_tiles(
    columns: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    column_idf: np.ndarray,
    counts_repeats: bool,
) -> Iterator[_Sparse]:
    """Yield sparse tiles of TF-IDF vectors, each L2-normalised and scaled by its passage weight."""
    offsets = ragged.lengths_to_offsets(lengths)
    for start in range(0, len(lengths), _PASSAGES_AT_ONCE):
        end = min(start + _PASSAGES_AT_ONCE, len(lengths))
        row_keys = np.repeat(np.arange(end - start) << 32, lengths[start:end])
        coords, counts = np.unique(
            row_keys | columns[offsets[start] : offsets[end]], return_counts=True
        )
        row, column = coords >> 32, coords & 0xFFFFFFFF
        values = column_idf[column] * (counts if counts_repeats else 1)
        values *= (
            weights[start:end][row] / np.sqrt(np.bincount(row, values * values))[row]
        )
        yield _Sparse(row, column, values.astype(np.float32))


def _sum_products(
    passages: Passages,
    product_fn: Callable,
    broadcast: Broadcast,
    shape: tuple[int, int],
) -> np.ndarray:
    df, extract_passages, counts_repeats = passages

    def multiply_partition(batches: Batches) -> np.ndarray:
        term_index, column_idf, basis = broadcast.value
        sums = np.zeros(shape, np.float32)
        for terms, lengths, weights in map(extract_passages, batches):
            for tile in _iter_tfidf_tiles(
                term_index[terms], lengths, weights, column_idf, counts_repeats
            ):
                product_fn(tile, basis, sums)
        return sums

    return _sum_over_partitions(df, multiply_partition, np.zeros(shape, np.float32))


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], template: np.ndarray
) -> np.ndarray:
    """Sum one array per partition in chunks, first within groups of partitions, then globally."""
    dtype = template.dtype
    schema = "start LONG, team LONG, stripe BINARY"

    def emit_chunks(batches: Batches) -> Batches:
        values = partition_fn(batches).ravel()
        starts = np.arange(0, values.size, _STRIPE)
        group_ids = np.full(len(starts), TaskContext.get().partitionId() // _TEAM)
        chunks = ragged.binary_array(
            values, np.append(starts, values.size) * dtype.itemsize
        )
        yield pa.record_batch({"start": starts, "team": group_ids, "stripe": chunks})

    def sum_chunks(group: pa.Table) -> pa.Table:
        total = (
            ragged.flatten_bytes(group["stripe"])[0]
            .view(dtype)
            .reshape(len(group), -1)
            .sum(0)
        )
        return group[:1].set_column(2, "stripe", pa.array([total.tobytes()]))

    sums = (
        map_batches(df, emit_chunks, schema)
        .groupBy("start", "team")
        .applyInArrow(sum_chunks, schema)
    )
    sums = (
        sums.groupBy("start")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
        .sort_by("start")
    )
    if not len(sums):
        return np.zeros_like(template)
    return ragged.flatten_bytes(sums["stripe"])[0].view(dtype).reshape(template.shape)
