"""Partition the unit sphere so that a similarity search can prune most targets.

Each vector is assigned to the *cell* of its nearest centroid, and within the cell to a *ring* by
its angle from that centroid. A *zone* is one ring of one cell. By the triangle inequality, a
probe's angle to the centroid bounds its score against every vector in the zone. Rings prevent a few
outliers from loosening that bound for a whole cell.
"""

import math
from dataclasses import dataclass

import numpy as np

_NUM_RINGS = 18
_RING_WIDTH = math.pi / _NUM_RINGS
_LLOYD_ITERATIONS = 4
_COSINES_PER_CHUNK = 1 << 23

# Bounds are computed in single precision, where a 64-dimensional cosine is off by at most 4e-6.
# These margins cover two such errors plus score rounding, so no true match is ever pruned.
MARGIN = 1e-5
_ANGLE_MARGIN = 1e-3


@dataclass(frozen=True)
class Cells:
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> "Cells":
        """Fit centroids with spherical k-means, ordered so that similar ones are adjacent."""
        cells = cls._k_means(sample, n_cells)
        # Drop empty cells, or a probe that searches only its nearest cells could find no targets.
        centroids = cells.centres[np.unique(cells.zones(sample) // _NUM_RINGS)]
        coarse_cells = cls._k_means(centroids, math.isqrt(len(centroids)))
        return cls(centroids[np.argsort(coarse_cells.zones(centroids), kind="stable")])

    @classmethod
    def _k_means(cls, sample: np.ndarray, n_cells: int) -> "Cells":
        sample = np.random.default_rng(0).permutation(
            np.unique(sample.astype(np.float32), axis=0)
        )
        cells = cls(sample[:n_cells])
        for _ in range(_LLOYD_ITERATIONS):
            sums = cells.centres / 1000
            np.add.at(sums, cells.zones(sample) // _NUM_RINGS, sample)
            cells = cls(sums / np.linalg.norm(sums, axis=1, keepdims=True))
        return cells

    def zones(self, vectors: np.ndarray) -> np.ndarray:
        """Return the zone of each unit vector."""
        zones = np.empty(len(vectors), np.int64)
        for chunk in chunk_row_slices(len(vectors), len(self.centres)):
            cosines = self._cosines(vectors[chunk])
            rings = np.minimum(
                _angle(cosines.max(axis=1)) // _RING_WIDTH, _NUM_RINGS - 1
            )
            zones[chunk] = cosines.argmax(axis=1) * _NUM_RINGS + rings
        return zones

    def can_reach(
        self, probes: np.ndarray, thresholds: np.ndarray, zones: np.ndarray
    ) -> np.ndarray:
        """Return a zone-by-probe mask, true where a target could meet the probe's threshold."""
        outer_edges = (
            np.arange(1, _NUM_RINGS + 1)[:, None] * _RING_WIDTH + _ANGLE_MARGIN
        )
        min_cosines = (
            np.cos(np.minimum(outer_edges + _angle(thresholds - MARGIN), math.pi))
            - MARGIN
        )
        cosines, zone_to_cell = self._cell_cosines(probes, zones)
        return (
            cosines[zone_to_cell] >= min_cosines.astype(np.float32)[zones % _NUM_RINGS]
        )

    def is_near(
        self, probes: np.ndarray, cutoffs: np.ndarray, zones: np.ndarray
    ) -> np.ndarray:
        """Return a zone-by-probe mask, true where the centroid's cosine meets the probe's cutoff."""
        cosines, zone_to_cell = self._cell_cosines(probes, zones)
        return (cosines >= (cutoffs - MARGIN).astype(np.float32))[zone_to_cell]

    def cuts(self, probes: np.ndarray, depth: int) -> np.ndarray:
        """Return each probe's cosine to the farthest of its ``depth`` nearest centroids."""
        return np.partition(self._cosines(probes), -depth, axis=1)[:, -depth].astype(
            float
        )

    def depths(self, probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return how many nearest cells each probe must search to find its paired target."""
        cosines = self._cosines(probes)
        target_cells = self.zones(targets) // _NUM_RINGS
        return (
            cosines >= np.take_along_axis(cosines, target_cells[:, None], axis=1)
        ).sum(axis=1)

    def _cosines(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(np.float32) @ self.centres.T

    def _cell_cosines(
        self, probes: np.ndarray, zones: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of cosines per distinct cell in ``zones``, and each zone's row index."""
        cells, zone_to_cell = np.unique(zones // _NUM_RINGS, return_inverse=True)
        return self.centres[cells] @ probes.astype(np.float32).T, zone_to_cell


def collapse_rings(zones: np.ndarray) -> np.ndarray:
    """Map each zone to the first zone of its cell, leaving one zone per cell."""
    return zones - zones % _NUM_RINGS


def chunk_row_slices(
    n_rows: int, n_columns: int, max_size: int = _COSINES_PER_CHUNK
) -> list[slice]:
    """Return row slices that keep a matrix with ``n_columns`` within ``max_size`` elements."""
    step = max(1, max_size // max(1, n_columns))
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
