"""Pairwise organism similarity, computed by block matrix multiplication.

Self-joining profiles on family would emit each pair of organisms once per shared family. Instead,
each task takes two bounded-size blocks of organisms and emits only their cells of the matrix.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from foldcensus.checkpoints import checkpoint_with_metrics
from foldcensus.operators.families import count_family_hits
from foldcensus.tasks import task_count

_ORGANISMS_PER_BLOCK = 256
_FAMILIES_PER_PRODUCT = 8192
_RESULT_SCHEMA = "organism_a STRING, organism_b STRING, n_shared BIGINT, jaccard DOUBLE, cosine DOUBLE"


def compute_similarity_matrix(hits: DataFrame) -> DataFrame:
    """Compute shared family count, Jaccard index and profile cosine similarity per organism pair."""
    counts, n_organisms = checkpoint_with_metrics(
        count_family_hits(hits), approx_count_distinct("organism")
    )
    n_tasks = task_count(hits.sparkSession)
    n_blocks = max(
        math.ceil(n_organisms / _ORGANISMS_PER_BLOCK), math.isqrt(2 * n_tasks)
    )
    block = pmod(F.hash("organism"), lit(n_blocks))
    other_block = col("other_block")
    return (
        counts.withColumn("other_block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {
                "block": block,
                "low": least(block, other_block),
                "high": greatest(block, other_block),
            }
        )
        .repartition(n_tasks, "low", "high")
        .groupBy("low", "high")
        .applyInPandas(_compare_blocks, _RESULT_SCHEMA)
    )


def _compare_blocks(blocks: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    organism_idx, organisms = pd.factorize(counts["organism"], sort=True)
    chunk_idx, family_idx = np.divmod(
        pd.factorize(counts["cath_id"])[0], _FAMILIES_PER_PRODUCT
    )
    dot_products, n_shared = np.zeros((2, len(organisms), len(organisms)))
    for rows in counts.groupby(chunk_idx).indices.values():
        matrix = np.zeros((len(organisms), family_idx[rows].max() + 1))
        matrix[organism_idx[rows], family_idx[rows]] = counts["n_hits"].to_numpy()[rows]
        dot_products += matrix @ matrix.T
        n_shared += np.sign(matrix) @ np.sign(matrix).T

    a, b = np.triu_indices(len(organisms), k=1)
    if blocks[0] != blocks[1]:
        block_ids = counts.groupby(organism_idx)["block"].first().to_numpy()
        is_cross_block = block_ids[a] != block_ids[b]
        a, b = a[is_cross_block], b[is_cross_block]
    return pd.DataFrame(
        {
            "organism_a": organisms[a],
            "organism_b": organisms[b],
            "n_shared": n_shared[a, b].astype("int64"),
            "jaccard": n_shared[a, b]
            / (n_shared[a, a] + n_shared[b, b] - n_shared[a, b]),
            "cosine": dot_products[a, b]
            / np.sqrt(dot_products[a, a] * dot_products[b, b]),
        }
    )
