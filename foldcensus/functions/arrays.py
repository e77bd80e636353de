"""Array expressions that aggregate a file's contents within a single row, avoiding a shuffle."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    col,
    concat,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

# Scaling by a power of two is exact, and this factor prevents overflow when summing any array.
_HEADROOM = 2.0**32


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` evaluated once; array lambdas lack subexpression elimination."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so downstream filters do not recompute it."""
    return explode(array(value))


def count_leading_true(flags: Column) -> Column:
    """Count the elements before the first false value."""
    return array_position(concat(flags, array(lit(False))), False) - 1


@cache
def array_mean(values: str) -> Column:
    """Return the mean, or null for an empty array. A second pass corrects rounding error."""

    def two_pass_mean(numbers: Column) -> Column:
        def sum_by(func: Callable[[Column], Column]) -> Column:
            return aggregate(numbers, lit(0.0), lambda acc, x: acc + func(x))

        size = F.size(numbers)
        return bind(
            try_divide(sum_by(lambda x: x / _HEADROOM), size) * _HEADROOM,
            lambda estimate: estimate
            + try_divide(sum_by(lambda x: x - estimate), size),
        )

    return bind(col(values), two_pass_mean)


@cache
def first_seen_counts(labels: str) -> Column:
    """``(cath_id, count)`` for each distinct label, in order of first appearance.

    Sorting makes equal labels neighbours, which keeps long files with many labels at n log n.
    """

    def run_length_encode(sorted_labels: Column) -> Column:
        def label_at(index: Column) -> Column:
            return get(sorted_labels, index)["label"]

        def build_run(boundaries: Column, start: Column, index: Column) -> Column:
            return struct(
                sorted_labels[start]["seen"].alias("seen"),
                label_at(start).alias("cath_id"),
                (boundaries[index + 1] - start).cast("long").alias("count"),
            )

        indexes = sequence(lit(0), F.size(sorted_labels))
        return bind(
            F.filter(
                indexes, lambda index: ~label_at(index).eqNullSafe(label_at(index - 1))
            ),
            lambda boundaries: transform(
                array_remove(boundaries, F.size(sorted_labels)),
                lambda start, index: build_run(boundaries, start, index),
            ),
        )

    indexed_labels = transform(
        labels, lambda label, index: struct(label.alias("label"), index.alias("seen"))
    )
    runs = sort_array(bind(sort_array(indexed_labels), run_length_encode))
    return transform(runs, lambda run: run.dropFields("seen"))
