"""Check that sketches, bootstrap intervals and exact tests stay within their error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from foldcensus.functions import hypergeometric
from foldcensus.operators.confidence import generate_poisson_weights
from foldcensus.operators.families import (
    estimate_structure_counts,
    build_structure_sketches,
)
from foldcensus.operators.hit_store import find_frequent_targets
from foldcensus.queries import confidence, families, stores
from tests.support import is_family_code, is_present, read_table_rows


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    for hit in read_table_rows(data_dir, "stored_hits"):
        if is_present(hit["plddt"]):
            values[hit["organism"]].append(hit["plddt"])
    rows = sorted(confidence.approx_plddt_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(values), (5, 25, 50, 75, 95))
    )
    for organism, percent, n_hits, plddt in rows:
        sorted_values = sorted(values[organism])
        ranks = range(
            bisect_left(sorted_values, plddt) + 1,
            bisect_right(sorted_values, plddt) + 1,
        )
        assert n_hits == len(sorted_values)
        assert (
            min(abs(rank - n_hits * percent / 100) for rank in ranks)
            <= 1 + n_hits / 1000
        )


def test_approx_family_reach_is_close_to_exact_distinct_count(spark, data_dir):
    hits_by_node = defaultdict(list)
    for hit in read_table_rows(data_dir, "stored_hits"):
        for level in range(1, 5) if is_family_code(hit["cath_id"]) else ():
            node = ".".join(hit["cath_id"].split(".")[:level])
            hits_by_node[node, level].append((hit["organism"], hit["structure_id"]))
    assert sorted(families.approx_family_reach(spark, data_dir).collect()) == [
        (*key, len(hits), pytest.approx(len(set(hits)), rel=0.05, abs=2))
        for key, hits in sorted(hits_by_node.items())
    ]


def test_merges_sketches_from_overlapping_batches(spark):
    def build_batch_sketches(start, end):
        columns = "'human' organism", "string(id) structure_id", "'1.2.3.4' cath_id"
        return build_structure_sketches(spark.range(start, end).selectExpr(*columns))

    sketches = build_batch_sketches(0, 200_000).union(
        build_batch_sketches(100_000, 300_000)
    )
    assert sketches.agg(F.max(length("structures"))).first()[0] < 20_000
    for node in estimate_structure_counts(sketches).collect():
        assert node[2:] == (400_000, pytest.approx(300_000, rel=0.03))


def check_frequent_targets(estimates, targets):
    counts = Counter(target for target in targets if target is not None)
    total = counts.total()
    required = {target for target, count in counts.items() if count >= 0.002 * total}
    assert required <= set(dict(estimates))
    for target, estimate in estimates:
        assert counts[target] >= 0.001 * total
        assert abs(estimate - counts[target]) <= 0.0005 * total


def test_frequent_targets_are_within_error_bounds(spark, data_dir):
    targets = [hit["target_id"] for hit in read_table_rows(data_dir, "stored_hits")]
    check_frequent_targets(
        stores.approx_frequent_targets(spark, data_dir).collect(), targets
    )


def test_frequent_targets_when_cardinality_exceeds_sketch_capacity(spark):
    hits = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, -id, floor(sqrt(id))) AS target_id"
    )
    hits = hits.union(spark.range(100_000).selectExpr("floor(sqrt(id) / 3)"))
    estimates = find_frequent_targets(hits, 0.002).collect()
    assert estimates
    check_frequent_targets(estimates, hits.toArrow()["target_id"].to_pylist())


def test_bootstrap_intervals_match_theoretical_width(spark, data_dir, settings):
    values = defaultdict(lambda: defaultdict(list))
    for hit in read_table_rows(data_dir, "stored_hits"):
        if is_present(hit["plddt"]):
            values[hit["organism"]][hit["structure_id"]].append(hit["plddt"])
    rows = sorted(confidence.bootstrap_plddt_interval(spark, data_dir).collect())
    assert [row.organism for row in rows] == sorted(values)
    for organism, n_structures, mean, low, high in rows:
        means = [statistics.mean(plddts) for plddts in values[organism].values()]
        assert (n_structures, mean) == (
            len(means),
            pytest.approx(statistics.mean(means)),
        )
        assert min(means) - 1e-9 <= low <= high <= max(means) + 1e-9
        if n_structures >= 20:
            standard_error = statistics.stdev(means) / math.sqrt(n_structures)
            assert 1.3 < (mean - low) / standard_error < 2.7
            assert 1.3 < (high - mean) / standard_error < 2.7

    settings({"spark.sql.shuffle.partitions": "13"})
    rerun_rows = sorted(confidence.bootstrap_plddt_interval(spark, data_dir).collect())
    assert [row[3:] for row in rerun_rows] == [
        pytest.approx(row[3:], abs=1e-8) for row in rows
    ]


def test_resampling_weights_are_independent_poisson_samples():
    weights = generate_poisson_weights(np.arange(-500, 500), 1001)
    assert weights.shape == (1000, 1001)
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.01)
    assert (weights == 0).mean() == pytest.approx(1 / math.e, abs=0.01)
    assert weights.sum(axis=0).var() == pytest.approx(1000, rel=0.15)


def test_hypergeometric_upper_tail_matches_exact_fractions():
    def exact_upper_tail(observed, successes, draws, population):
        n_combinations = sum(
            math.comb(successes, count)
            * math.comb(population - successes, draws - count)
            for count in range(observed, min(successes, draws) + 1)
        )
        return float(Fraction(n_combinations, math.comb(population, draws)))

    cases = [
        (observed, successes, draws, population)
        for population in (1, 2, 7, 20)
        for successes in range(population + 1)
        for draws in range(population + 1)
        for observed in range(min(successes, draws) + 1)
    ]
    cases += [(observed, 10**10, 300, 10**11) for observed in (1, 20, 30, 31, 60, 250)]
    cases += [(1, 3, 500, 10**12), (400, 500, 450, 3000), (1000, 2000, 2000, 4000)]
    actual = hypergeometric.upper_tail(*np.array(cases, dtype=float).T)
    assert actual == pytest.approx(
        [exact_upper_tail(*case) for case in cases], rel=1e-10, abs=0
    )
