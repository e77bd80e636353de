"""Deterministic k-means on unit vectors: the result depends only on the ids and the vectors.

Centres are initialised from a sample selected by hashing the ids. Lloyd's algorithm then runs over
all rows, using fixed-point sums so that the result is independent of summation order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcensus.vectors.embeddings import DIMENSIONS, unit_matrix
from foldcensus.vectors.sampling import hash_sample

_SEEDING_ROWS_PER_CLUSTER = 100
_SEEDING_TRIALS = 8
_FIXED_POINT = 1 << 24


def fit_centres(
    domains: DataFrame, n_domains: int, k: int, tolerance: float = 0.01
) -> np.ndarray:
    """Fit at most ``k`` centres.

    Stop when another iteration would reassign at most a ``tolerance`` fraction of the rows.
    """
    sample = hash_sample(domains, n_domains, "domain_id", k * _SEEDING_ROWS_PER_CLUSTER)
    centres = _init_centres(unit_matrix(sample.toArrow()), k)
    means, _ = _update_centres(domains, centres, centres)
    while True:
        next_means, n_reassigned = _update_centres(domains, means, centres)
        if n_reassigned <= tolerance * n_domains:
            return centres
        centres, means = means, next_means


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(vectors, centres).argmin(axis=1).astype(np.int32)


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances from unit vectors to centres.

    Results are rounded because the low-order bits of a matrix product vary with batch shape.
    """
    return (1 - 2 * vectors @ centres.T + (centres**2).sum(axis=1)).round(9).clip(min=0)


def _init_centres(sample: np.ndarray, k: int) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    if not len(sample):
        return np.zeros((1, DIMENSIONS))
    rng = np.random.default_rng(0)
    centre_indices = [0]
    min_sq_dists = _squared_distances(sample, sample[:1])[:, 0]
    while len(centre_indices) < k and min_sq_dists.any():
        candidates = rng.choice(
            len(sample), _SEEDING_TRIALS, p=min_sq_dists / min_sq_dists.sum()
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists[:, None], _squared_distances(sample, sample[candidates])
        )
        best = candidate_sq_dists.sum(axis=0).argmin()
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[:, best]
    return sample[centre_indices]


def _update_centres(
    domains: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the new cluster means and the number of rows reassigned since ``prev_centres``."""
    shape = len(centres), DIMENSIONS + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for vectors in map(unit_matrix, batches):
            clusters = nearest(vectors, centres)
            counts = np.ones(len(vectors)), clusters != nearest(vectors, prev_centres)
            terms = np.column_stack([np.rint(vectors * _FIXED_POINT), *counts])
            np.add.at(sums, clusters, terms.astype(np.int64))
        yield pa.record_batch({"place": np.arange(sums.size), "sum": sums.ravel()})

    totals = (
        domains.mapInArrow(compute_partial_sums, "place BIGINT, sum BIGINT")
        .groupBy("place")
        .sum("sum")
    )
    totals = totals.toArrow().sort_by("place")[1].to_numpy().reshape(shape)
    sums, sizes, n_reassigned = np.split(totals, [DIMENSIONS, DIMENSIONS + 1], axis=1)
    return (
        np.where(sizes, sums / _FIXED_POINT / np.maximum(sizes, 1), centres),
        n_reassigned.sum(),
    )
