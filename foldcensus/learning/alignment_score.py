"""Predict alignment quality (TM-score) for hits where the expensive alignment was skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from foldcensus.functions.values import clip, is_finite, finite_or_null
from foldcensus.learning.regression import LinearModel
from foldcensus.schemas import HIT_KEY

_TYPICAL_PLDDT = 75
_TYPICAL_RESIDUES = 120


def features() -> dict[str, Column]:
    """Build feature columns from the hit values that are cheap to compute.

    A missing or implausible pLDDT or residue count is flagged and imputed with a typical value.
    """
    plddt = col("plddt")
    score = clip(col("score"), -1, 1)
    confidence = when((plddt > 1) & (plddt <= 100), (plddt - _TYPICAL_PLDDT) / 100)
    n_residues = F.abs(col("res_end").cast("long") - col("res_start")) + 1
    log_size = log(n_residues / _TYPICAL_RESIDUES)
    return {
        "intercept": lit(1.0),
        "raw_score": col("score"),
        "score": score,
        "score_squared": score * score,
        "confidence": zeroifnull(confidence),
        "confidence_by_score": zeroifnull(confidence) * score,
        "confidence_missing": confidence.isNull().cast("double"),
        "size": zeroifnull(log_size),
        "size_by_score": zeroifnull(log_size) * score,
        "size_missing": log_size.isNull().cast("double"),
    }


def get_scored_hits(hits: DataFrame) -> DataFrame:
    """Return deduplicated hits with a finite score; a missing or non-finite ``tm_score`` is null."""
    input_cols = [
        "score",
        "plddt",
        "res_start",
        "res_end",
        finite_or_null("tm_score").alias("tm_score"),
    ]
    return (
        hits.filter(is_finite("score"))
        .select(*HIT_KEY, *input_cols)
        .dropDuplicates(HIT_KEY)
    )


def fit(scored_hits: DataFrame) -> LinearModel:
    return LinearModel.fit(scored_hits, features(), col("tm_score"))


def predict(hits: DataFrame, model: LinearModel, held_out: bool = False) -> DataFrame:
    """Return the observed and ``predicted`` TM-score for each hit."""
    prediction = (model.predict_held_out if held_out else model.predict)(features())
    return hits.select(*HIT_KEY, "tm_score", clip(prediction, 0, 1).alias("predicted"))


def errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the mean."""
    return predictions.agg(
        count("tm_score").alias("n_hits"),
        sqrt(avg((col("predicted") - col("tm_score")) ** 2)).alias("rmse"),
        stddev_pop("tm_score").alias("rmse_of_mean"),
    )
