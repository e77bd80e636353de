"""Gram matrices: the sufficient statistics for least squares and PCA."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from foldcensus.vectors.embeddings import as_matrix


def gram_matrices(
    df: DataFrame,
    values: Column,
    n_cols: int,
    group: Column | None = None,
    n_groups: int = 1,
) -> np.ndarray:
    """Compute ``X.T @ X`` for each group from 0 to ``n_groups - 1``; ``values`` is a row of X.

    Runs in a single pass. Partial sums are computed per partition and then aggregated by Spark, so
    only ``n_groups * n_cols**2`` numbers are collected to the driver.
    """
    shape = (n_groups, n_cols, n_cols)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            matrix = as_matrix(batch["values"], n_cols)
            groups = batch["group"].to_numpy()
            for group_id in range(n_groups):
                group_rows = matrix[groups == group_id]
                sums[group_id] += group_rows.T @ group_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    totals = (
        df.select(
            (lit(0) if group is None else group).alias("group"), values.alias("values")
        )
        .mapInArrow(compute_partial_sums, "cell BIGINT, total DOUBLE")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    matrices = np.zeros(shape)
    matrices.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return matrices
