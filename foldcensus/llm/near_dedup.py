"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are merged first. An LSH forest generates candidate pairs from
the rest, and every match is verified against the actual words. Pairs are checked in three passes:
each document's top candidate, the remaining candidates, and any other possible matches in hot
buckets. Each pass skips pairs that are already connected, so a cluster of n duplicates costs about
n comparisons.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from foldcensus.checkpoints import checkpoint_with_metrics, checkpoint_to_parquet
from foldcensus.graphs.components import connected_components
from foldcensus.llm.batches import make_arrow_udf
from foldcensus.llm.documents import materialize_keys, row_key, exclude_rows
from foldcensus.llm.lsh_forest import LSHForest, shingle_sets
from foldcensus.llm.ragged import concat_ranges
from foldcensus.skew import join_aggregates

_PAIR_KEYS = ["doc_id", "partner"]
_TILE_DOCUMENTS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and Jaccard similarity threshold (``percent``) for a match."""

    words: int = 5
    percent: int = 75

    def reached(self, overlap: Column | int, total_size: Column | int) -> Column | bool:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def links(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        lowercased = (
            pc.ascii_lower(texts).cast(pa.large_binary())
            for texts in (left_texts, right_texts)
        )
        pairs = zip(*(map(self._shingles, texts.to_pylist()) for texts in lowercased))
        return pa.array(
            [self.reached(len(a & b), len(a) + len(b)) for a, b in pairs], pa.bool_()
        )

    def _shingles(self, text: bytes | None) -> set[tuple]:
        words = (text or b"").split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size is a single shingle. A null or blank text has no shingles and never matches. The similarity
    threshold is inclusive. Each connected component is labelled with its smallest id, and that
    document is kept. Rows with the same id are treated as one document, with the matches of all
    their texts. Rows with a null id never match and are kept. Empty input gives an empty result.
    """
    return _flag_near_duplicates(docs, similarity, forest).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as ``kept``."""
    duplicates = _flag_near_duplicates(docs, similarity, forest).filter(~col("kept"))
    return exclude_rows(docs, duplicates)


def _flag_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, forest: LSHForest
) -> DataFrame:
    signature = forest.signature(col("text"), similarity.words).alias("signature")
    signatures = docs.select(
        col("doc_id").cast("long"), row_key(docs).alias("row"), signature
    )
    signatures = checkpoint_to_parquet(
        signatures.select("doc_id", "row", "signature.*")
    )
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    canonical_ids = valid_signatures.groupBy("set_digest").agg(
        F.min("doc_id").alias("partner")
    )
    exact_matches = join_aggregates(
        valid_signatures.select("doc_id", "set_digest"), canonical_ids, "set_digest"
    )
    exact_matches = materialize_keys(
        exact_matches.filter(col("doc_id") != col("partner"))
    )
    members = forest.plant(
        valid_signatures.join(exact_matches, ["doc_id", "set_digest"], "left_anti")
    )
    candidates = forest.candidates(members)
    candidate_ids = materialize_keys(members.select("doc_id").distinct())
    texts = checkpoint_to_parquet(
        docs.select("doc_id", "text").join(candidate_ids, "doc_id", "left_semi")
    )

    components = _Components(texts, similarity)
    top_candidates = min_by("partner", struct(-col("votes"), "partner")).alias(
        "partner"
    )
    top_candidates = candidates.groupBy("doc_id").agg(top_candidates)
    components.connect(
        exact_matches.select(_PAIR_KEYS).union(components.confirmed(top_candidates))
    )
    components.try_pairs(
        candidates.join(top_candidates, _PAIR_KEYS, "left_anti").select(_PAIR_KEYS)
    )
    components.try_pairs(_find_hot_bucket_links(members.filter("crowded"), components))

    component = col("component")
    return components.labelled(signatures).select(
        "row",
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


class _Components:
    """Tracks the connected components of the matches verified so far."""

    def __init__(self, texts: DataFrame, similarity: SimilarityConfig):
        self.texts, self.similarity = texts, similarity
        self._components = None

    def labelled(
        self, df: DataFrame, id_col: str = "doc_id", output_col: str = "component"
    ) -> DataFrame:
        """Add the component id of the document in ``id_col`` as ``output_col``."""
        joined = df.join(self._components.toDF(id_col, output_col), id_col, "left")
        return joined.withColumn(output_col, coalesce(output_col, id_col))

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        similarity = self.similarity

        def is_match(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return similarity.links(left_texts, right_texts)

        text_pairs = pairs.join(self.texts, "doc_id").join(
            self.texts.toDF("partner", "other"), "partner"
        )
        return text_pairs.filter(
            make_arrow_udf(is_match, "BOOLEAN")("text", "other")
        ).select(pairs.columns)

    def connect(self, edges: DataFrame) -> None:
        """Merge the components connected by ``edges``."""
        labels = connected_components(edges.toDF("node", "neighbour"))
        if self._components is not None:
            relabelled = self._components.join(
                labels.toDF("component", "merged"), "component", "left"
            )
            labels = labels.union(
                relabelled.select("node", coalesce("merged", "component"))
            )
        self._components = checkpoint_to_parquet(labels)

    def try_pairs(self, pairs: DataFrame) -> None:
        pairs = self.labelled(self.labelled(pairs), "partner", "partner_component")
        pairs, n_unresolved = checkpoint_with_metrics(
            pairs.filter(col("component") != col("partner_component")), count("*")
        )
        if n_unresolved:
            edges = self.confirmed(pairs).select("component", "partner_component")
            edges, n_edges = checkpoint_with_metrics(edges, count("*"))
            if n_edges:
                self.connect(edges)


def _find_hot_bucket_links(
    hot_members: DataFrame, components: _Components
) -> DataFrame:
    """Find an edge from each document in a hot bucket to every larger component it matches.

    This exact search makes it safe to limit candidates in hot buckets to neighbours. Documents are
    compared against components rather than pairwise, and only when the overlap bound from their
    rarest shared shingle can still meet the threshold (prefix filtering).
    """
    similarity = components.similarity
    doc_shingles = _get_unresolved_shingle_sets(hot_members, components)
    component_sizes = doc_shingles.groupBy("component").agg(count("*").alias("size"))
    prefixes = checkpoint_to_parquet(
        join_aggregates(
            _select_prefix_shingles(doc_shingles, similarity),
            component_sizes,
            "component",
        )
    )
    min_set_sizes = prefixes.groupBy("holders").agg(F.min("n").alias("least_n"))
    can_match_any = similarity.reached(col("room"), col("n") + col("least_n"))
    prefixes = checkpoint_to_parquet(
        join_aggregates(prefixes, min_set_sizes, "holders").filter(can_match_any)
    )
    component_bounds = prefixes.groupBy("holders", "size", "component").agg(
        F.max("room").alias("room"), F.min("n").alias("n")
    )
    component_bounds = component_bounds.select("holders", struct("*").alias("other"))
    is_larger = struct("size", "component") < struct("other.size", "other.component")
    can_match = similarity.reached(
        least("room", "other.room"), col("n") + col("other.n")
    )
    probes = join_aggregates(prefixes, component_bounds, "holders").filter(
        is_larger & can_match
    )
    probes = probes.select(
        "doc_id", col("other.component").alias("target"), "other.size"
    )
    return _find_first_links(
        checkpoint_to_parquet(probes.distinct()), doc_shingles, similarity
    )


def _get_unresolved_shingle_sets(
    hot_members: DataFrame, components: _Components
) -> DataFrame:
    """Return hashed ``shingles`` and their count ``n`` for each unresolved document.

    A document is unresolved if it shares a hot bucket with another component.
    """
    shingle_size = components.similarity.words

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = [
            shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_size)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    hot_members = checkpoint_to_parquet(
        components.labelled(hot_members.select("root", "doc_id"))
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = hot_members.groupBy("root").agg(is_mixed).filter("is_mixed")
    unresolved = (
        join_aggregates(hot_members, mixed_buckets, "root")
        .select("doc_id", "component")
        .distinct()
    )
    doc_shingles = components.texts.join(unresolved, "doc_id").select(
        "doc_id",
        "component",
        make_arrow_udf(hash_shingles, "ARRAY<LONG>")("text").alias("shingles"),
    )
    return checkpoint_to_parquet(
        doc_shingles.withColumn("n", size("shingles").cast("long"))
    )


def _select_prefix_shingles(
    doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each document's shingles that could be the rarest shared in a cross-component match.

    Shingles that occur in the same set of components are grouped under one ``holders`` key.
    ``room`` counts the document's shingles that are at least as frequent, which is an upper bound
    on the overlap of such a match. Boilerplate sorts last by rarity, so it generates no candidates
    unless it makes up most of the document.
    """
    shingles = doc_shingles.select(
        "doc_id", "component", "n", explode("shingles").alias("shingle")
    )
    shingle_freqs = (
        shingles.select("shingle", "component")
        .distinct()
        .groupBy("shingle")
        .agg(
            count("*").alias("n_holders"),
            bit_xor(xxhash64("component")).alias("holders"),
        )
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("n_holders"), "holders"
    )
    return (
        join_aggregates(shingles, shingle_freqs.filter(col("n_holders") > 1), "shingle")
        .groupBy("doc_id", "component", "n", "n_holders", "holders")
        .count()
        .withColumn("room", F.sum("count").over(frequency_window))
        .filter(similarity.reached(col("room"), col("n") + col("room")))
    )


def _find_first_links(
    probes: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match each probe document against its ``target`` component with a tiled similarity join."""

    def match_tile(probe_docs: pa.Table, target_docs: pa.Table) -> pa.Table:
        sizes = target_docs["n"].to_numpy()
        ids = target_docs["doc_id"].to_numpy()
        shingles = target_docs["shingles"].combine_chunks().flatten().to_numpy()
        order = np.argsort(shingles)
        shingles, doc_indices = (
            shingles[order],
            np.repeat(np.arange(len(ids)), sizes)[order],
        )
        match_ids = []
        for probe_shingles in (
            probe.values.to_numpy() for probe in probe_docs["shingles"]
        ):
            starts, ends = (
                shingles.searchsorted(probe_shingles, side)
                for side in ("left", "right")
            )
            overlap = np.bincount(
                doc_indices[concat_ranges(starts, ends - starts)], minlength=len(ids)
            )
            match_ids.append(
                min(
                    ids[similarity.reached(overlap, sizes + len(probe_shingles))],
                    default=None,
                )
            )
        edges = {
            "doc_id": probe_docs["doc_id"],
            "partner": pa.array(match_ids, pa.int64()),
        }
        return pa.table(edges).drop_null()

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), ceil(col(count_col) / _TILE_DOCUMENTS))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / _TILE_DOCUMENTS) - 1))

    def group_by_tile(df: DataFrame) -> GroupedData:
        columns = "target", "lane", "block", "doc_id", "n", "shingles"
        return df.select(*columns).toDF(*columns).groupBy(*columns[:3])

    targets = checkpoint_to_parquet(probes.groupBy("target", "size").count())
    probe_docs = (
        probes.drop("size").join(doc_shingles, "doc_id").join(targets, "target")
    )
    target_docs = doc_shingles.join(targets, col("component") == col("target"))
    probe_docs = probe_docs.withColumn("lane", assign_tile("count")).withColumn(
        "block", explode_tiles("size")
    )
    target_docs = target_docs.withColumn("block", assign_tile("size")).withColumn(
        "lane", explode_tiles("count")
    )
    tiles = group_by_tile(probe_docs).cogroup(group_by_tile(target_docs))
    return tiles.applyInArrow(match_tile, "doc_id LONG, partner LONG")
