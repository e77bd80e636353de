"""Predict a structure's search time from its file alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    regexp_count,
    sqrt,
    zeroifnull,
)

from foldcensus.functions.values import clip
from foldcensus.learning.regression import LinearModel
from foldcensus.operators import attempts, structures
from foldcensus.schemas import STRUCTURE_KEY
from foldcensus.skew import join_aggregates

# Keeps predictions positive and finite, even under extreme extrapolation.
_MAX_LOG_SECONDS = 20


def features() -> dict[str, Column]:
    """Build features for a log-log model, since search time follows a power law in size."""
    log_size = log1p("n_atoms")
    return {
        "intercept": lit(1.0),
        "size": log_size,
        "root_of_size": sqrt(log_size),
        "has_no_atoms": (col("n_atoms") == 0).cast("double"),
    }


def join_search_times(
    structure_files: DataFrame, search_attempts: DataFrame
) -> DataFrame:
    """Return each structure file's ``n_atoms`` and ``observed_seconds`` (null until searched)."""
    n_atoms = zeroifnull(regexp_count("content", lit(r"ATOM(?<![^\r\n]ATOM)"))).cast(
        "long"
    )
    files = structures.filter_structure_files(structure_files)
    atom_counts = files.select(*STRUCTURE_KEY, "file_name", n_atoms.alias("n_atoms"))
    return join_aggregates(
        atom_counts,
        attempts.compute_mean_durations(search_attempts),
        STRUCTURE_KEY,
        "left",
    )


def fit(files: DataFrame) -> LinearModel:
    return LinearModel.fit(files, features(), log("observed_seconds"))


def predict(files: DataFrame, model: LinearModel, held_out: bool = False) -> DataFrame:
    """Return ``predicted_seconds`` for each file from :func:`join_search_times`."""
    log_seconds = (model.predict_held_out if held_out else model.predict)(features())
    seconds = exp(clip(log_seconds, -_MAX_LOG_SECONDS, _MAX_LOG_SECONDS))
    return files.select(
        "organism",
        "file_name",
        "n_atoms",
        "observed_seconds",
        seconds.alias("predicted_seconds"),
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error and the mean observed search time, in seconds."""
    abs_error = F.abs(col("predicted_seconds") - col("observed_seconds"))
    return predictions.agg(
        count("observed_seconds").alias("n_files"),
        avg(abs_error).alias("mean_absolute_error"),
        avg("observed_seconds").alias("mean_seconds"),
    )
