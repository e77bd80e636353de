"""Executor-side vector search: route probes to shards and match them against target blocks."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from foldcensus.vectors.blocks import Block, Matches
from foldcensus.vectors.cells import chunk_row_slices
from foldcensus.vectors.embeddings import unit_matrix
from foldcensus.vectors.selections import TopKSelector, MatchSelector

ROUTE_COLUMNS = "bar DOUBLE, shards ARRAY<BIGINT>"
MATCH_COLUMNS = "score DOUBLE, rank BIGINT, n_targets BIGINT"


@dataclass(frozen=True)
class ShardLayout:
    """The sorted non-empty zones, with the first and last shard that each one spans."""

    zones: np.ndarray
    first_shards: np.ndarray
    last_shards: np.ndarray

    @property
    def n_shards(self) -> int:
        return self.last_shards[-1] + 1

    def shards_for(self, zone_mask: np.ndarray) -> pa.ListArray:
        """Return the shards each probe must scan, given a zone-by-probe boolean mask."""
        shards = np.arange(self.n_shards)
        first_zones = np.searchsorted(self.last_shards, shards)
        last_zones = np.searchsorted(self.first_shards, shards, side="right") - 1
        shard_mask = zone_mask[last_zones]
        for shard in np.flatnonzero(first_zones < last_zones):
            shard_mask[shard] |= zone_mask[first_zones[shard] : last_zones[shard]].any(
                axis=0
            )
        offsets = np.append(0, shard_mask.sum(axis=0).cumsum())
        return pa.ListArray.from_arrays(offsets, np.nonzero(shard_mask.T)[1])


@dataclass(frozen=True)
class VectorSearch:
    """A vector search that is brute force without ``cells`` and approximate if ``depth`` is set.

    Each probe has a pruning threshold (the ``bar`` column) that determines which zones it scans.
    In an exact search this is a lower bound on the score of any result. In an approximate search
    it is the minimum cosine similarity between the probe and a cell's centroid.
    """

    selection: MatchSelector
    carried: list[str]
    avoid: str | None = None
    cells: Broadcast | None = None
    depth: int | None = None
    keep_unmatched: bool = False

    def routed(
        self, batch: pa.RecordBatch, layout: ShardLayout, sample: Block
    ) -> Iterator[pa.RecordBatch]:
        """Yield probes with their ``bar`` and ``shards`` to scan, both null for null embeddings."""
        batch, null_probes = _split_missing_embeddings(batch)
        if len(null_probes):
            null_probes = null_probes.append_column(
                "bar", pa.nulls(len(null_probes), pa.float64())
            )
            yield null_probes.append_column(
                "shards", pa.nulls(len(null_probes), pa.list_(pa.int64()))
            )
        for row_slice in chunk_row_slices(
            len(batch), len(layout.zones) + layout.n_shards
        ):
            probes = batch[row_slice]
            vectors = unit_matrix(probes)
            thresholds = self._bars(probes, vectors)
            if self.depth is None and isinstance(self.selection, TopKSelector):
                # The k-th best score in any sample is a lower bound on the k-th best overall.
                sample_matches = self._select(
                    probes, vectors, thresholds, sample, np.ones((1, len(probes)), bool)
                )
                kth_matches = sample_matches.take(
                    sample_matches.ranks() == self.selection.k
                )
                thresholds[kth_matches.rows] = kth_matches.scores
            shards = layout.shards_for(self._visits(vectors, thresholds, layout.zones))
            yield probes.append_column("bar", pa.array(thresholds)).append_column(
                "shards", shards
            )

    def matches(self, batch: pa.RecordBatch, block: Block) -> Iterator[pa.RecordBatch]:
        """Yield the matches in ``block``, each with its probe's passthrough columns."""
        batch, null_probes = _split_missing_embeddings(batch)
        if len(null_probes):
            yield replace(self, keep_unmatched=True)._as_rows(
                null_probes, block, Matches.joined([])
            )
        for row_slice in chunk_row_slices(len(batch), len(block.zones)):
            probes = batch[row_slice]
            vectors = unit_matrix(probes)
            thresholds = self._bars(probes, vectors)
            zone_mask = self._visits(vectors, thresholds, block.zones)
            yield self._as_rows(
                probes,
                block,
                self._select(probes, vectors, thresholds, block, zone_mask),
            )

    def _as_rows(
        self, probes: pa.RecordBatch, block: Block, matches: Matches
    ) -> pa.RecordBatch:
        rows = matches.rows
        match_columns = {
            "target_id": pa.array(block.ids[matches.targets]),
            "tag": block.tag_names.take(block.tags[matches.targets]),
            "score": pa.array(matches.scores),
            "rank": pa.array(matches.ranks()),
            "n_targets": pa.array(matches.counts),
        }
        if self.keep_unmatched:
            rows = np.append(rows, np.setdiff1d(np.arange(len(probes)), rows))
            for name, values in match_columns.items():
                padding = pa.nulls(len(rows) - len(values), values.type)
                match_columns[name] = pa.concat_arrays([values, padding])
        return pa.record_batch(
            {name: probes[name].take(rows) for name in self.carried} | match_columns
        )

    def _select(
        self,
        probes: pa.RecordBatch,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        block: Block,
        zone_mask: np.ndarray,
    ) -> Matches:
        lower_bounds = (
            thresholds
            if self.depth is None
            else np.full(len(probes), self.selection.min_score)
        )
        tiles = block.tiles(
            vectors, zone_mask, probes[self.avoid] if self.avoid else None
        )
        return self.selection.reduce(tiles, block, lower_bounds)

    def _bars(self, probes: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        if "bar" in probes.schema.names:
            return probes["bar"].to_numpy()
        if self.depth is not None:
            return self.cells.value.cuts(vectors, self.depth)
        return np.full(len(probes), self.selection.min_score, float)

    def _visits(
        self, vectors: np.ndarray, thresholds: np.ndarray, zones: np.ndarray
    ) -> np.ndarray:
        if self.cells is None:
            return np.ones((len(zones), len(vectors)), bool)
        cells = self.cells.value
        return (cells.can_reach if self.depth is None else cells.is_near)(
            vectors, thresholds, zones
        )


def _split_missing_embeddings(
    probes: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split probes into those with a non-null ``embedding`` and those with a null one."""
    embeddings = probes["embedding"]
    if not embeddings.null_count:
        return probes, probes[:0]
    return probes.filter(embeddings.is_valid()), probes.filter(embeddings.is_null())
