"""Match selectors that reduce score tiles incrementally, without materializing every pair."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from foldcensus.graphs.components import contract_to_stars
from foldcensus.vectors.blocks import TILE_PAIRS, Block, Matches, Tile
from foldcensus.vectors.cells import MARGIN


@dataclass(frozen=True)
class TopKSelector:
    """Selects each probe's top ``k`` targets by descending score, breaking ties by smallest id."""

    k: int
    min_score: float

    def reduce(
        self, tiles: Iterator[Tile], block: Block, lower_bounds: np.ndarray
    ) -> Matches:
        # Running top-k peak scores per probe. The smallest is its lower bound, which never drops.
        top_scores = np.repeat(lower_bounds[:, None], self.k, axis=1).astype(np.float32)
        lower_bounds = top_scores[:, 0]
        buffered, n_buffered = [], 0
        for tile in tiles:
            active = tile.reaching(lower_bounds)
            if active.size:
                rows = tile.rows[active]
                candidate_scores = np.hstack(
                    [top_scores[rows], tile.peaks[:, active].T]
                )
                top_scores[rows] = np.sort(candidate_scores)[:, -self.k :]
                buffered.append(tile.matches(lower_bounds, self.min_score))
                n_buffered += len(buffered[-1].rows)
            if n_buffered > TILE_PAIRS:
                buffered = [self._best(buffered, lower_bounds, block)]
                n_buffered = 0
        return self._best(buffered, lower_bounds, block)

    def _best(
        self, buffered: list[Matches], lower_bounds: np.ndarray, block: Block
    ) -> Matches:
        matches = Matches.joined(buffered)
        matches = matches.take(matches.scores >= lower_bounds[matches.rows] - MARGIN)
        matches = matches.take(
            np.lexsort((block.ids[matches.targets], -matches.scores, matches.rows))
        )
        return matches.take(matches.ranks() <= self.k)


@dataclass(frozen=True)
class BestPerTagSelector:
    """Selects the best target and counts the matching targets for each probe and tag."""

    min_score: float

    def reduce(
        self, tiles: Iterator[Tile], block: Block, lower_bounds: np.ndarray
    ) -> Matches:
        parts = [
            self._best(part, block)
            for part in _iter_matches(tiles, lower_bounds, self.min_score)
        ]
        return self._best(Matches.joined(parts), block)

    @staticmethod
    def _best(matches: Matches, block: Block) -> Matches:
        group_keys = matches.rows * len(block.tag_names) + block.tags[matches.targets]
        order = np.lexsort((block.ids[matches.targets], -matches.scores, group_keys))
        group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        counts = np.add.reduceat(matches.counts[order], group_starts)
        return matches.take(order[group_starts])._replace(counts=counts)


@dataclass(frozen=True)
class ConnectivitySelector:
    """Selects just enough edges to preserve connectivity, avoiding quadratic output on dense data.

    An output pair is transitively connected but need not be a direct match, and has no score.
    """

    min_score: float

    def reduce(
        self, tiles: Iterator[Tile], block: Block, lower_bounds: np.ndarray
    ) -> Matches:
        n_probes = len(lower_bounds)
        parts = [
            self._span(part, n_probes)
            for part in _iter_matches(tiles, lower_bounds, self.min_score)
        ]
        return self._span(Matches.joined(parts), n_probes)

    @staticmethod
    def _span(matches: Matches, n_probes: int) -> Matches:
        """Link each component's targets to its first probe, and its other probes to one target."""
        nodes, root_probes = contract_to_stars(matches.rows, matches.targets + n_probes)
        is_target = nodes >= n_probes
        target_by_root = np.zeros(n_probes, int)
        target_by_root[root_probes[is_target]] = nodes[is_target]
        rows = np.where(is_target, root_probes, nodes)
        targets = np.where(is_target, nodes, target_by_root[root_probes]) - n_probes
        return Matches(rows, targets, np.full(len(rows), np.nan), np.ones_like(rows))


MatchSelector = TopKSelector | BestPerTagSelector | ConnectivitySelector


def _iter_matches(
    tiles: Iterator[Tile], lower_bounds: np.ndarray, min_score: float
) -> Iterator[Matches]:
    return (
        tile.matches(lower_bounds, min_score)
        for tile in tiles
        if tile.reaching(lower_bounds).size
    )
