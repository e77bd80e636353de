"""Score a batch of probes against a block of targets within a single task.

A single-precision matrix product prefilters a whole tile of pairs. Only the few remaining
candidates are rescored in double precision, so the results are exact at about half the cost.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldcensus.vectors.cells import MARGIN, chunk_row_slices
from foldcensus.vectors.embeddings import unit_matrix

SCORE_DECIMALS = 6
TILE_PAIRS = 1 << 19

_TILE_TARGETS = 8192
_GROUPS_PER_TILE = 64

# Above this fraction of a tile's pairs, a full matrix product is cheaper than scoring pair by pair.
_DENSITY_THRESHOLD = 1 / 32


class Matches(NamedTuple):
    """Matches as parallel arrays; ``counts`` is the number of matching targets per entry."""

    rows: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, parts: list["Matches"]) -> "Matches":
        empty = cls(*(np.empty(0, dtype) for dtype in (int, int, float, int)))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(values[selection] for values in self))

    def ranks(self) -> np.ndarray:
        """Return each entry's 1-based rank within its probe. Entries must be sorted by probe."""
        return np.arange(len(self.rows)) - np.searchsorted(self.rows, self.rows) + 1


class Tile:
    """Approximate cosines between the probes in ``rows`` and a slice of the block's targets.

    The targets are split into groups, and ``peaks`` holds each probe's maximum cosine per group.
    Groups whose maximum is below the probe's threshold are pruned.
    """

    def __init__(
        self,
        rows: np.ndarray,
        probes: np.ndarray,
        block: "Block",
        targets: slice,
        excluded_tags: np.ndarray | None,
    ):
        self.rows, self._probes = rows, probes[rows]
        self._start = targets.start
        self._targets = block.vectors[targets]
        n_targets = len(self._targets)
        n_groups = min(n_targets, _GROUPS_PER_TILE)
        approx = np.empty(
            (math.ceil(n_targets / n_groups) * n_groups, len(rows)), np.float32
        )
        np.matmul(
            block.rough[targets],
            self._probes.astype(np.float32).T,
            out=approx[:n_targets],
        )
        approx[n_targets:] = -np.inf
        if excluded_tags is not None:
            np.putmask(
                approx[:n_targets],
                block.tags[targets, None] == excluded_tags[rows],
                -np.inf,
            )
        self._rough = approx.reshape(-1, n_groups, len(rows))
        self.peaks = self._rough.max(axis=0)
        self._highest = self.peaks.max(axis=0)

    def reaching(self, thresholds: np.ndarray) -> np.ndarray:
        """Return the indices into ``rows`` of probes that may meet their threshold in this tile."""
        return np.flatnonzero(self._highest >= thresholds[self.rows] - MARGIN)

    def matches(self, thresholds: np.ndarray, min_score: float) -> Matches:
        """Prune pairs by ``thresholds``, then return those with an exact score >= ``min_score``."""
        active = self.reaching(thresholds)
        cutoffs = thresholds[self.rows[active]] - MARGIN
        group, probe = np.nonzero(self.peaks[:, active] >= cutoffs)
        layer, pair = np.nonzero(self._rough[:, group, active[probe]] >= cutoffs[probe])
        probe = active[probe[pair]]
        target = layer * len(self.peaks) + group[pair]
        if len(pair) > self._rough.size * _DENSITY_THRESHOLD:
            cosines = (self._probes @ self._targets.T)[probe, target]
        else:
            cosines = np.einsum("ij,ij->i", self._probes[probe], self._targets[target])
        scores = cosines.round(SCORE_DECIMALS) + 0.0
        candidates = Matches(
            self.rows[probe], self._start + target, scores, np.ones_like(probe)
        )
        return candidates.take(scores >= min_score)


class Block:
    """A bounded in-memory set of targets, sorted by zone."""

    def __init__(self, targets: pa.Table, zones: np.ndarray | None = None):
        zones = np.zeros(len(targets), int) if zones is None else zones
        order = np.argsort(zones, kind="stable")
        targets = targets.take(order)
        tags = targets["tag"].combine_chunks().dictionary_encode(null_encoding="encode")
        self.ids = targets["target_id"].to_numpy()
        self.vectors = unit_matrix(targets)
        self.rough = self.vectors.astype(np.float32)
        self.tag_names = tags.dictionary
        self.tags = tags.indices.to_numpy()
        self.zones, starts = np.unique(zones[order], return_index=True)
        self._bounds = np.append(starts, len(targets))

    def tiles(
        self,
        probes: np.ndarray,
        probe_masks: np.ndarray,
        excluded_tags: pa.Array | None,
    ) -> Iterator[Tile]:
        """Score each zone against the probes in its mask, ignoring each probe's excluded tag."""
        if excluded_tags is not None:
            excluded_tags = (
                pc.index_in(excluded_tags, self.tag_names).fill_null(-1).to_numpy()
            )
        for probe_mask, zone_start, zone_end in zip(
            probe_masks, self._bounds, self._bounds[1:]
        ):
            probe_rows = np.flatnonzero(probe_mask)
            for start in range(zone_start, zone_end, _TILE_TARGETS):
                stop = min(zone_end, start + _TILE_TARGETS)
                for chunk in chunk_row_slices(
                    len(probe_rows), stop - start, TILE_PAIRS
                ):
                    yield Tile(
                        probe_rows[chunk],
                        probes,
                        self,
                        slice(start, stop),
                        excluded_tags,
                    )
