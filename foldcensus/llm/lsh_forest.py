"""MinHash signatures and candidate pair generation with an LSH forest (Bawa et al., 2005).

Each tree sorts the documents by its own signature. The leading values determine a document's bucket
(``root``), and the remaining values form its ``path`` within that bucket. Buckets are split by
increasingly long path prefixes until each *leaf* holds only a few documents, so dense regions are
searched deeper than sparse ones. A bucket that exceeds the leaf size is a hot bucket (``crowded``).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, min_by, struct, when

from foldcensus.checkpoints import checkpoint_to_parquet
from foldcensus.llm import ragged
from foldcensus.llm.batches import Batches, make_arrow_udf, map_batches
from foldcensus.llm.words import extend_hashes, mix, tokenize_whitespace
from foldcensus.skew import join_aggregates

# A path packs four MinHash values, each truncated to 16 bits.
_PATH_DEPTH = 4
_SHINGLE_BATCH_SIZE = 512
_SIGNATURE_TYPE = (
    "STRUCT<n_shingles LONG, set_digest BINARY, roots ARRAY<LONG>, paths ARRAY<LONG>>"
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes.

    A non-blank text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = tokenize_whitespace(texts)
    lengths = np.diff(words.offsets)
    starts = ragged.lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ragged.concat_ranges(starts[:-1], lengths)] = words.hashes
    shingles = padded
    for offset in range(1, shingle_size):
        shingles = extend_hashes(shingles[:-1], padded[offset:])
    for start, count in zip(
        starts, np.maximum(lengths - shingle_size + 1, lengths > 0)
    ):
        doc_shingles = np.sort(shingles[start : start + count])
        yield doc_shingles[ragged.run_starts(doc_shingles)]


@dataclass(frozen=True)
class LSHForest:
    """A MinHash LSH forest for finding near-duplicate candidates.

    Two sets with Jaccard similarity s share no bucket with probability
    (1 - s ** root_depth) ** trees. With the defaults, that is 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    trees: int = 32
    root_depth: int = 4
    leaf_size: int = 8

    def signature(self, text: Column, shingle_size: int) -> Column:
        """Return the shingle set's size and 128-bit digest, and its root and path in each tree."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return self._signatures(list(shingle_sets(texts, shingle_size)))

        return make_arrow_udf(compute_signatures, _SIGNATURE_TYPE)(text)

    def _signatures(self, doc_shingles: list[np.ndarray]) -> pa.Array:
        n_hashes = self.trees * (self.root_depth + _PATH_DEPTH)
        permutations = (
            mix(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = np.full((len(doc_shingles), n_hashes), 0xFFFFFFFF, np.uint32)
        for doc_minhashes, shingles in zip(minhashes, doc_shingles):
            shingles = shingles.astype(np.uint32) | 1
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                )
                np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
        minhashes = minhashes.reshape(
            len(doc_shingles) * self.trees, self.root_depth + _PATH_DEPTH
        )
        roots = np.tile(
            np.arange(1, self.trees + 1, dtype=np.uint64), len(doc_shingles)
        )
        for level in range(self.root_depth):
            roots = extend_hashes(roots, minhashes[:, level])
        paths = minhashes[:, self.root_depth :].astype(np.uint16).ravel()
        offsets = np.arange(len(doc_shingles) + 1, dtype=np.int32) * self.trees
        fields = {
            "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, doc_shingles), pa.binary()
            ),
            "roots": pa.ListArray.from_arrays(offsets, roots.view(np.int64)),
            "paths": pa.ListArray.from_arrays(offsets, paths.view(np.int64)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Assign documents to buckets, dropping singleton buckets.

        Returns ``root``, ``doc_id``, ``path``, ``size`` and ``crowded`` for each bucket member.
        """
        members = signatures.select(
            "doc_id", inline(arrays_zip("roots", "paths")).alias("root", "path")
        )
        bucket_sizes = (
            members.groupBy("root")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        collisions = join_aggregates(members, bucket_sizes, "root")
        return checkpoint_to_parquet(
            collisions.withColumn("crowded", col("size") > self.leaf_size)
        )

    def candidates(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs (``doc_id``, ``partner``) with their ``votes`` across all trees.

        Each document is paired with the rest of its leaf and with its neighbours in sort order,
        which have the longest common prefix. In a hot bucket it is also paired with the hub: the
        member with the largest total hot bucket size across all trees. In a cluster of edited
        copies, the hub is the one closest to the original.
        """
        is_hot = col("crowded")
        hot_bucket_keys = [when(is_hot, col(name)) for name in ("path", "doc_id")]
        sorted_members = members.repartitionByRange("root", *hot_bucket_keys)
        sorted_members = sorted_members.sortWithinPartitions("root", "path", "doc_id")
        neighbour_pairs = map_batches(
            sorted_members, self._neighbours, "doc_id LONG, partner LONG"
        )

        hot_members = members.filter(is_hot)
        collision_counts = hot_members.groupBy("doc_id").agg(
            F.sum("size").alias("company")
        )
        hub = min_by("doc_id", struct(-col("company"), "doc_id")).alias("partner")
        hubs = checkpoint_to_parquet(
            hot_members.join(collision_counts, "doc_id").groupBy("root").agg(hub)
        )
        hub_pairs = hot_members.join(hubs, "root").select("doc_id", "partner")
        pairs = neighbour_pairs.union(hub_pairs).filter(col("doc_id") != col("partner"))
        return checkpoint_to_parquet(
            pairs.groupBy("doc_id", "partner").agg(F.count("*").alias("votes"))
        )

    def _neighbours(self, batches: Batches) -> Batches:
        previous_tail = []
        for batch in batches:
            batch = pa.concat_batches([*previous_tail, batch])
            previous_tail = [batch[-self.leaf_size :]]
            roots, paths, ids = (
                batch[name].to_numpy() for name in ("root", "path", "doc_id")
            )
            leaves = self._leaves(roots, paths)
            for offset in range(1, max(self.leaf_size, 2)):
                groups = roots if offset == 1 else leaves
                left = np.flatnonzero(groups[offset:] == groups[:-offset])
                pair = ids[left], ids[left + offset]
                yield pa.record_batch(
                    {"doc_id": np.maximum(*pair), "partner": np.minimum(*pair)}
                )

    def _leaves(self, roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """Return the start index of each row's leaf.

        A row's leaf is its largest common-prefix group with at most ``leaf_size`` rows.
        """
        leaves = np.arange(len(roots))
        for depth in range(_PATH_DEPTH, -1, -1):
            prefixes = paths >> 16 * (_PATH_DEPTH - depth) if depth else roots
            starts = ragged.run_starts(roots, prefixes)
            sizes = ragged.run_lengths(starts, len(roots))
            fits_in_leaf = np.repeat(sizes <= self.leaf_size, sizes)
            leaves[fits_in_leaf] = np.repeat(starts, sizes)[fits_in_leaf]
        return leaves
