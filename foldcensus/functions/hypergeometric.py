"""Hypergeometric probabilities (sampling without replacement), which Spark does not provide.

The population can reach billions of structures, where subtracting log-factorials causes severe
precision loss. The PMF therefore uses the saddle-point expansion from Loader (2000), "Fast and
accurate computation of binomial probabilities".
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_STIRLING_SERIES_MIN_N = 16
_SMALL_STIRLING_ERRORS = np.array(
    [0.0]
    + [
        math.lgamma(n + 1) - n * math.log(n) + n - math.log(2 * math.pi * n) / 2
        for n in range(1, _STIRLING_SERIES_MIN_N)
    ]
)


def prob_at_least(
    found: str, marked: str, drawn: str, population: Column | str
) -> Column:
    """Return ``P(X >= found)`` for ``drawn`` draws from ``population`` with ``marked`` successes."""
    return _apply_arrow_udf(upper_tail, found, marked, drawn, population)


def prob_at_least_one(marked: str, drawn: str, population: str) -> Column:
    """Return ``P(X >= 1)`` for ``drawn`` draws from ``population`` with ``marked`` successes."""
    return _apply_arrow_udf(_prob_at_least_one, marked, drawn, population)


def _prob_at_least_one(marked, drawn, population) -> np.ndarray:
    return -np.expm1(log_pmf(np.zeros_like(marked), marked, drawn, population))


def _apply_arrow_udf(func, *columns: Column | str) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*(np.asarray(array, dtype=float) for array in arrays)))

    return arrow_udf(apply, "double")(*columns)


def log_pmf(found, marked, drawn, population) -> np.ndarray:
    """Return ``log P(X = found)``, or negative infinity outside the support."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p = drawn / population
        q = (population - drawn) / population
        log_prob = (
            _log_binomial(found, marked, p, q)
            + _log_binomial(drawn - found, population - marked, p, q)
            - _log_binomial(drawn, population, p, q)
        )
    min_found = np.maximum(0, drawn + marked - population)
    return np.where(
        (min_found <= found) & (found <= np.minimum(marked, drawn)), log_prob, -np.inf
    )


def upper_tail(found, marked, drawn, population) -> np.ndarray:
    """Compute ``P(X >= found)`` by summing whichever tail lies away from the mode."""
    is_upper = found > np.floor((drawn + 1) * (marked + 1) / (population + 2))
    # The lower tail for successes equals an upper tail for failures.
    found = np.where(is_upper, found, drawn - found + 1)
    marked = np.where(is_upper, marked, population - marked)

    tail_prob = np.exp(log_pmf(found, marked, drawn, population))
    active = np.flatnonzero(tail_prob > 0)
    term, count = tail_prob[active], found[active]
    while active.size:
        m = marked[active]
        n = drawn[active]
        size = population[active]
        term = (
            term
            * (m - count)
            * (n - count)
            / ((count + 1) * (size - m - n + count + 1))
        )
        tail_prob[active] += term
        unconverged = term > tail_prob[active] * 1e-18
        active = active[unconverged]
        term = term[unconverged]
        count = count[unconverged] + 1
    return np.clip(np.where(is_upper, tail_prob, 1 - tail_prob), 0, 1)


def _log_binomial(successes, trials, p, q) -> np.ndarray:
    failures = trials - successes
    log_prefactor = (
        _stirling_error(trials)
        - _stirling_error(successes)
        - _stirling_error(failures)
        - np.log(2 * np.pi * successes * failures / trials) / 2
    )
    deviance = _deviance(successes, trials * p) + _deviance(failures, trials * q)
    return np.where((successes > 0) & (failures > 0), log_prefactor, 0) - deviance


def _deviance(observed, expected) -> np.ndarray:
    residual = observed - expected
    return (
        np.where(observed > 0, observed * np.log1p(residual / expected), 0) - residual
    )


def _stirling_error(n) -> np.ndarray:
    """Return ``log(n!)`` minus its Stirling approximation."""
    inverse_square = 1 / n**2
    series = (
        np.polyval([1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12], inverse_square)
        / n
    )
    precomputed = _SMALL_STIRLING_ERRORS[
        np.clip(n, 0, _STIRLING_SERIES_MIN_N - 1).astype(int)
    ]
    return np.where(n < _STIRLING_SERIES_MIN_N, precomputed, series)
