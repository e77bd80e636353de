"""Classify domains into CATH architectures with a mixture of family prototypes.

An architecture contains families that are far apart in embedding space, so no single direction or
linear boundary fits it well. Each family is instead modelled as a von Mises-Fisher component centred
on the mean direction of its members. An architecture's probability is the sum over its families.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod

from foldcensus.functions.values import cath_node
from foldcensus.operators.families import classified
from foldcensus.operators.library_search import sum_family_vectors
from foldcensus.tasks import broadcast, task_count
from foldcensus.vectors.blocks import SCORE_DECIMALS, TILE_PAIRS
from foldcensus.vectors.cells import chunk_row_slices
from foldcensus.vectors.embeddings import (
    as_matrix,
    unit_matrix,
    filter_valid_embeddings,
)

_ARCHITECTURE_LEVEL = 2

# Controls how quickly a component's density decays as cosine similarity decreases.
_CONCENTRATION = 30

_HOLDOUT_FOLDS = 5


def fit(library: DataFrame) -> DataFrame:
    """Fit one component per family, with its ``architecture`` and direction (``embedding``)."""
    return sum_family_vectors(library).select(
        "cath_id",
        cath_node("cath_id", _ARCHITECTURE_LEVEL).alias("architecture"),
        "n_members",
        col("total").alias("embedding"),
    )


def predict(
    domains: DataFrame,
    model: DataFrame,
    components_per_block: int = 50_000,
    domains_per_task: int = 100_000,
) -> DataFrame:
    """Return each valid domain's most probable architecture (``predicted``) and ``confidence``.

    The model is counted eagerly and broadcast in blocks of about ``components_per_block``. Each
    block yields one row per domain, and each task sums them for about ``domains_per_task`` domains.
    """
    vectors = filter_valid_embeddings(domains).select("domain_id", "embedding")
    components = filter_valid_embeddings(model).select(
        "cath_id", "architecture", "embedding"
    )
    component_counts = dict(components.groupBy("architecture").count().collect())
    labels = sorted(component_counts)
    n_blocks = max(1, math.ceil(sum(component_counts.values()) / components_per_block))
    blocks = (
        components.filter(pmod(F.hash("cath_id"), n_blocks) == i)
        for i in range(n_blocks)
    )
    n_tasks = max(
        task_count(domains.sparkSession), math.ceil(domains.count() / domains_per_task)
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_densities_by_domain(batches, len(labels)):
            # Break ties in favour of the architecture whose name sorts last.
            predicted = pa.array(labels[::-1], pa.string()).take(
                sums[:, ::-1].argmax(axis=1)
            )
            confidence = sums.max(axis=1) / sums.sum(axis=1)
            yield pa.record_batch(
                {"domain_id": ids, "predicted": predicted, "confidence": confidence}
            )

    return (
        reduce(
            DataFrame.union,
            (_compute_densities(vectors, block.toArrow(), labels) for block in blocks),
        )
        .repartition(n_tasks, "domain_id")
        .sortWithinPartitions("domain_id")
        .mapInArrow(
            classify_batches, "domain_id BIGINT, predicted STRING, confidence DOUBLE"
        )
        .withColumn("confidence", F.round("confidence", 9))
    )


def _compute_densities(
    vectors: DataFrame, components: pa.Table, labels: list[str]
) -> DataFrame:
    """Compute each domain's component ``densities``, summed per architecture in ``labels``."""
    components = components.sort_by(
        [("architecture", "ascending"), ("cath_id", "ascending")]
    )
    component_labels = pc.index_in(
        components["architecture"], pa.array(labels, pa.string())
    )
    label_indices, offsets = np.unique(component_labels.to_numpy(), return_index=True)
    directions = broadcast(vectors.sparkSession, unit_matrix(components))

    def sum_densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_row_slices(
                len(batch), max(len(directions.value), len(labels)), TILE_PAIRS
            ):
                cosines = (unit_matrix(batch[chunk]) @ directions.value.T).round(
                    SCORE_DECIMALS
                )
                sums = np.zeros((len(cosines), len(labels)))
                sums[:, label_indices] = np.add.reduceat(
                    np.exp(_CONCENTRATION * cosines), offsets, axis=1
                )
                densities = pa.ListArray.from_arrays(
                    range(0, sums.size + 1, len(labels)), sums.ravel()
                )
                yield pa.record_batch(
                    {"domain_id": batch["domain_id"][chunk], "densities": densities}
                )

    vectors_to_score = vectors if len(components) else vectors.limit(0)
    return vectors_to_score.mapInArrow(
        sum_densities, "domain_id BIGINT, densities ARRAY<DOUBLE>"
    )


def _sum_densities_by_domain(
    batches: Iterator[pa.RecordBatch], n_labels: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of domain ids and their summed ``densities``. Input must be sorted by id."""
    ids = np.zeros(0, np.int64)
    sums = np.zeros((0, n_labels))
    for batch in filter(len, batches):
        # Carry over the last id, since its rows may continue in the next batch.
        ids, offsets = np.unique(
            np.append(ids[-1:], batch["domain_id"]), return_index=True
        )
        sums = np.add.reduceat(
            np.vstack([sums[-1:], as_matrix(batch["densities"], n_labels)]), offsets
        )
        yield ids[:-1], sums[:-1]
    if len(ids):
        yield ids[-1:], sums[-1:]


def compute_holdout_accuracy(library: DataFrame) -> DataFrame:
    """Compute accuracy on a 20% holdout of the library, using a model fitted on the rest."""
    is_held_out = pmod(F.hash("target_id"), lit(_HOLDOUT_FOLDS)) == 0
    held_out = classified(library.filter(is_held_out)).withColumnRenamed(
        "target_id", "domain_id"
    )
    is_correct = col("predicted") == cath_node("cath_id", _ARCHITECTURE_LEVEL)
    return (
        predict(held_out, fit(library.filter(~is_held_out)))
        .join(held_out, "domain_id")
        .agg(
            count("*").alias("n_held_out"),
            avg(is_correct.cast("int")).alias("accuracy"),
        )
    )
