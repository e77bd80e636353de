"""k-means clustering and 2D PCA projection of all query domains. Neither requires a library."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    zip_with,
)

from foldcensus.checkpoints import checkpoint_with_metrics
from foldcensus.learning import k_means
from foldcensus.learning.moments import gram_matrices
from foldcensus.vectors.embeddings import (
    DIMENSIONS,
    unit_matrix,
    unit_vector,
    filter_valid_embeddings,
)


def assign_clusters(domains: DataFrame, k: int) -> DataFrame:
    """Return the ``unit`` vector and k-means ``cluster`` of each domain with a valid embedding.

    At least 99% of the domains are nearest to the mean of their own cluster. The result is
    deterministic regardless of input partitioning, row order or core count.
    """
    vectors = filter_valid_embeddings(domains).select("domain_id", "embedding")
    vectors, n_vectors = checkpoint_with_metrics(vectors, count("*"))
    centres = k_means.fit_centres(vectors, n_vectors, k)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters = k_means.nearest(unit_matrix(batch), centres)
            yield batch.append_column("cluster", pa.array(clusters))

    assigned = vectors.mapInArrow(
        assign_batches, vectors.withColumn("cluster", lit(0)).schema
    )
    return assigned.select(
        "domain_id", array_to_vector(unit_vector()).alias("unit"), "cluster"
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Compute the size and mean vector of each cluster."""
    centre = vector_to_array(Summarizer.mean(col("unit")))
    return clustered.groupBy("cluster").agg(
        count("*").alias("n_members"), centre.alias("centre")
    )


def distances_to_centres(clustered: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each domain's Euclidean distance to its cluster centre.

    ``centres`` has at most k rows, so it is broadcast.
    """
    diffs = zip_with(vector_to_array(col("unit")), "centre", lambda x, y: x - y)
    squared_distance = aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x)
    return clustered.join(broadcast(centres), "cluster").select(
        "domain_id", "cluster", sqrt(squared_distance).alias("distance")
    )


def fit_pca(domains: DataFrame) -> DataFrame:
    """Fit PCA on the unit vectors and return one row with their ``mean``, ``pc1`` and ``pc2``."""
    (gram,) = gram_matrices(
        filter_valid_embeddings(domains),
        array_append(unit_vector(), 1.0),
        DIMENSIONS + 1,
    )
    n_vectors = max(gram[-1, -1], 1)
    mean = gram[-1, :-1] / n_vectors
    _, eigenvectors = np.linalg.eigh(gram[:-1, :-1] / n_vectors - np.outer(mean, mean))
    # Eigenvector signs are arbitrary; fixing them keeps projections comparable across runs.
    pc2, pc1 = (
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[-2:]
    )
    pca_model = pa.table({"mean": [mean], "pc1": [pc1], "pc2": [pc2]})
    return domains.sparkSession.createDataFrame(pca_model).coalesce(1)


def project_domains(domains: DataFrame, pca_model: DataFrame) -> DataFrame:
    """Project each valid domain embedding onto the principal components from :func:`fit_pca`."""
    mean, *components = np.array(pca_model.select("mean", "pc1", "pc2").first())

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = unit_matrix(batch) - mean
            pc1, pc2 = (
                np.einsum("ij,j->i", centred, component) for component in components
            )
            yield pa.record_batch(
                {"domain_id": batch["domain_id"], "pc1": pc1, "pc2": pc2}
            )

    vectors = filter_valid_embeddings(domains).select("domain_id", "embedding")
    return vectors.mapInArrow(
        project_batches, "domain_id BIGINT, pc1 DOUBLE, pc2 DOUBLE"
    )
