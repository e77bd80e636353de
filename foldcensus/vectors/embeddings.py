"""Embedding validation, normalization and conversion to NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    col,
    lit,
    size,
    sqrt,
    transform,
)

from foldcensus.functions.arrays import bind

DIMENSIONS = 64


def is_valid_embedding() -> Column:
    """Check that ``embedding`` has exactly ``DIMENSIONS`` values, all finite and not all zero."""
    infinity = float("inf")
    low = array_min("embedding")
    high = array_max("embedding")
    # array_contains returns null, not false, if the value is absent and any element is null.
    has_no_nulls = array_contains("embedding", lit(infinity).cast("float")).eqNullSafe(
        False
    )
    is_finite = (low > -infinity) & (high < infinity)
    return (
        has_no_nulls
        & (size("embedding") == DIMENSIONS)
        & is_finite
        & ((low < 0) | (high > 0))
    )


def filter_valid_embeddings(domains: DataFrame) -> DataFrame:
    return domains.filter(is_valid_embedding())


def unit_vector() -> Column:
    """L2-normalize a valid ``embedding`` in double precision."""
    values = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
    return bind(norm, lambda divisor: transform(values, lambda x: x / divisor))


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, n_columns: int = DIMENSIONS
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix of doubles, one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=float).reshape(-1, n_columns)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def unit_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``embedding`` column as a matrix of unit vectors. Embeddings must be valid."""
    return normalize_rows(as_matrix(rows["embedding"]))
