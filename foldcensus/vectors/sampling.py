"""Bounded sampling. Samples only guide a search and never exclude rows from its results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from foldcensus.vectors.embeddings import unit_matrix

# Smaller groups of similar vectors can appear in a sample by chance.
_MIN_DENSE_CLUSTER_SAMPLES = 20


def downsample(df: DataFrame, n_rows: int, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of approximately ``size`` of the ``n_rows`` rows."""
    return df.filter(pmod(xxhash64(key, lit("sample")), lit(max(n_rows, 1))) < size)


def hash_sample(df: DataFrame, n_rows: int, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` of the ``n_rows`` rows.

    Downsamples to about ``2 * size`` rows first, so little data reaches the single-partition limit.
    """
    return downsample(df, n_rows, key, 2 * size).orderBy(F.hash(key), key).limit(size)


def find_dense_cluster_center(
    domains: DataFrame,
    n_domains: int,
    min_score: float,
    min_size: int,
    sample_size: int,
) -> int | None:
    """Return the id of a domain with an estimated ``min_size`` or more neighbours, or None.

    A neighbour is a domain with a cosine similarity of at least ``min_score``.
    """
    if n_domains < min_size:
        return None
    sample = hash_sample(domains, n_domains, "domain_id", sample_size).toArrow()
    vectors = unit_matrix(sample)
    n_neighbours = (vectors @ vectors.T >= min_score).sum(axis=1)
    if n_neighbours.max(initial=0) < max(
        _MIN_DENSE_CLUSTER_SAMPLES, min_size / n_domains * len(sample)
    ):
        return None
    return sample["domain_id"][n_neighbours.argmax()].as_py()
