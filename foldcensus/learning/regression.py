"""Cross-fitted least squares with out-of-fold predictions, using folds grouped by structure."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod

from foldcensus.learning.moments import gram_matrices
from foldcensus.schemas import STRUCTURE_KEY

N_FOLDS = 5

# Minimal regularisation to keep constant or duplicate features solvable at any row count.
_RIDGE = 1e-3
_RELATIVE_RIDGE = 1e-10


def assign_fold() -> Column:
    """Assign cross-validation folds by structure to prevent data leakage between folds."""
    return pmod(F.hash(*STRUCTURE_KEY), lit(N_FOLDS))


@dataclass(frozen=True)
class LinearModel:
    """Cross-fitted linear regression model.

    Each feature has one weight per held-out fold, followed by its weight fitted on all rows.
    """

    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: dict[str, Column], target: Column
    ) -> "LinearModel":
        """Fit the per-fold and full models in one pass over rows with a non-null ``target``."""
        values = array(*features.values(), target).cast("array<double>")
        train_df = df.filter(target.isNotNull())
        fold_grams = gram_matrices(
            train_df, values, len(features) + 1, assign_fold(), N_FOLDS
        )
        total_gram = fold_grams.sum(axis=0, keepdims=True)
        grams = np.concatenate([total_gram - fold_grams, total_gram])
        xtx, xty = grams[:, :-1, :-1], grams[:, :-1, -1:]
        ridge = np.eye(len(features)) * (_RIDGE + _RELATIVE_RIDGE * xtx)
        weights = np.linalg.solve(xtx + ridge, xty)[:, :, 0]
        return cls(dict(zip(features, weights.T.tolist())))

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        return cls({row.feature: row.weights for row in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "feature": list(self.weights),
            "weights": list(self.weights.values()),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def predict(self, features: dict[str, Column]) -> Column:
        """Predict new rows with the model fitted on all training data."""
        return sum(value * self.weights[name][-1] for name, value in features.items())

    def predict_held_out(self, features: dict[str, Column]) -> Column:
        """Predict each row with the model fitted without that row's fold."""
        fold_id = assign_fold()
        return sum(
            value * lit(self.weights[name])[fold_id] for name, value in features.items()
        )
